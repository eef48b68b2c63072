"""Tests for the Feistel permutation of row numbers and the resulting shards."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reeltally.llm.queries import read_table, shuffled_shards
from reeltally.llm.sharding import FeistelPermutation, shuffle_into_shards, write_shards
from tests.llm.corpora import count_rows_by, documents, make_edge_case_documents
from tests.support import index_by_key, collect_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_001])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    row_numbers = np.arange(size)
    positions = permutation.positions(row_numbers)
    assert sorted(positions) == list(row_numbers)
    assert list(permutation.numbers(positions)) == list(row_numbers)


def test_permutation_decorrelates_adjacent_rows_without_lookup_table():
    row_numbers = np.arange(10_000)
    positions, other_positions = (
        FeistelPermutation(10**15, seed).positions(row_numbers) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [row_numbers, positions, np.roll(positions, 1), other_positions]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.04
    with pytest.raises(ValueError, match="below 5"):
        FeistelPermutation(5).positions(np.array([5]))


@pytest.mark.parametrize("partitions", [1, 7])
def test_shard_and_slot_are_derived_from_row_number(spark, as_if_large, partitions):
    docs = documents(
        spark, [(10 * n, "text") for n in reversed(range(500))], partitions
    )
    positions = FeistelPermutation(500, seed=9).positions(np.arange(500))
    assert count_rows_by(
        shuffle_into_shards(docs, 3, seed=9), "doc_id", "slot", "shard"
    ) == {(10 * n, *divmod(position, 3)): 1 for n, position in enumerate(positions)}


def test_shard_files_contain_each_row_once_in_slot_order(spark, tmp_path):
    rows = make_edge_case_documents() + [(n, "filler") for n in range(100, 200)]
    docs = documents(spark, rows).selectExpr("*", "'old' AS shard", "'old' AS slot")
    stored = write_shards(docs, str(tmp_path / "out"), shards=4, file_bytes=50_000)

    assert stored.columns == docs.columns
    assert count_rows_by(stored, "doc_id", "text") == Counter(rows)
    for shard in range(4):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1
        assert slots == list(range(len(rows[shard::4])))


def test_empty_input_writes_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            write_shards(documents(spark, []), str(tmp_path / "out"), shards=8)
        )
        == []
    )


def test_sample_corpus_is_evenly_sharded(spark, sample_dir):
    texts = index_by_key(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    result = shuffled_shards(spark, sample_dir)
    expected_sizes = {doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()}
    assert index_by_key(result, "doc_id", "size") == expected_sizes
    assert count_rows_by(result, "slot", "shard") == {
        divmod(n, 8): 1 for n in range(len(texts))
    }
