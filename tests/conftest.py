"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from reeltally.session import build_session
from reeltally.sources.warehouse import Warehouse
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample data at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.ROWS_BY_TABLE)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the hand-written edge cases and the sample data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory for empty warehouses layered over a directory or a dict of rows by table."""

    def make_warehouse(source):
        if isinstance(source, dict):
            source = write_tables(tmp_path_factory.mktemp("input"), source)
        return Warehouse(
            spark, str(tmp_path_factory.mktemp("warehouse")), Warehouse(spark, source)
        )

    return make_warehouse


@pytest.fixture
def set_conf(spark):
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_conf):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
