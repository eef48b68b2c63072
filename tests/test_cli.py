"""Tests for the command-line interface."""

import os

import pyarrow.parquet as pq
import pytest

from reeltally.cli import main
from reeltally.sources.tables import LOOKUP_RESPONSES


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["query", "anywhere", "movie_rankings"])
    assert "no query named 'movie_rankings'" in capsys.readouterr().err
