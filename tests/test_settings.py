"""Tests for job parameter validation and scratch directory handling."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reeltally import session
from reeltally.settings import (
    CREDENTIAL_SETTING,
    Limits,
    Quota,
    validate_run_id,
    get_session_credential,
)


@pytest.mark.parametrize(
    ("name", "least", "most"),
    [("batch_size", 1, 100), ("daily_budget", 2, 1000), ("run_budget", 2, 900)],
)
def test_limits_are_validated_against_quota(name, least, most):
    Limits(**{name: least})
    Limits(**{name: most})
    Limits(**{name: most + 1}, quota=Quota(**{name: most + 1}))
    for value in (least - 1, most + 1):
        with pytest.raises(ValueError, match=name):
            Limits(**{name: value})


@pytest.mark.parametrize("run_id", ["", "a-b", "a/b", "é", "run\n", "x" * 61])
def test_rejects_unsafe_run_ids(run_id):
    with pytest.raises(ValueError, match="run id"):
        validate_run_id(run_id)


def test_rejects_empty_credential_even_with_default(spark, set_conf):
    set_conf(CREDENTIAL_SETTING, "")
    with pytest.raises(ValueError, match="credential"):
        get_session_credential(spark, default="made-up")


def test_scratch_uses_checkpoint_dir_and_cleanup_is_scoped_to_context(spark):
    def get_input_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_input_dir(session.materialize(spark.range(3), "kept"))
    with session.temporary_scratch():
        temp_dir = get_input_dir(session.materialize(spark.range(3), "passing"))
        assert temp_dir.exists()
    assert outer_dir.is_relative_to(spark.conf.get(session.CHECKPOINT_SETTING))
    assert outer_dir.exists()
    assert not temp_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.create_scratch_folder(cluster_session, "anything")
