"""Tests for the jobs' shuffle volume, compression and output file layout."""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reeltally.operators import similarity
from reeltally.plans import ingest, maintenance, registration
from reeltally.plans.marts import build_mart_write
from reeltally.sources.tables import (
    BRONZE_REVENUE,
    FACT_DAILY_REVENUE,
    REVENUE_FILES,
    SILVER_REVENUE,
)
from reeltally.sources.warehouse import Write
from reeltally.streaming.deliveries import start_file_ingest
from reeltally.streaming.runner import stream_table
from tests.make import CSV_HEADER, make_movie_key, revenue, upload
from tests.support import index_by_key, column, make_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 6000
TITLES = [f"Title {n}" for n in range(5)]
MOVIE_KEYS_BY_RECORD_ID = {
    str(n): make_movie_key(TITLES[n % 5]) for n in range(ROW_COUNT)
}


@pytest.fixture
def warehouse(warehouse_of):
    """Create a warehouse with one month of revenue and an upload that corrects one row.

    Ten of the revenue rows have a null movie key.
    """
    rows = [
        revenue(
            n,
            "2020-01-01",
            TITLES[n % 5],
            source_movie_id=MOVIE_KEYS_BY_RECORD_ID[str(n)] if n >= 10 else None,
        )
        for n in range(ROW_COUNT)
    ]
    correction = upload("late.csv", CSV_HEADER + "77,2020-01-02,Title 2,12345,1,Acme\n")
    return warehouse_of({BRONZE_REVENUE: rows, REVENUE_FILES: [correction]})


@contextmanager
def shuffled(spark):
    """Measure the shuffle writes of the jobs run inside the block.

    Yields a dict that is populated with ``rows`` and ``bytes`` when the block exits.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = {}

    def run_marker_stage():
        spark.sparkContext.setJobGroup(group := f"mark-{random.random()}", "")
        spark.range(1).collect()
        context.clearJobGroup()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup(group))).stageIds)

    first_stage_id = run_marker_stage()
    yield metrics
    stages = [
        context.statusStore().lastStageAttempt(n)
        for n in range(first_stage_id, run_marker_stage())
    ]
    metrics["rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)


def get_parquet_files(warehouse, table):
    folders = (
        Path(warehouse.folder.root, table.name, name)
        for name in warehouse.folders(table)
    )
    return [
        pq.ParquetFile(file)
        for folder in folders
        for file in sorted(folder.glob("*.parquet"))
    ]


def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse):
    ingest.stage_files(warehouse, "run", ingest.read_pending_uploads(warehouse))
    with shuffled(spark) as metrics:
        ingest.merge_staged_files(warehouse, "run")
    assert metrics["rows"] < ROW_COUNT / 10
    expected_revenue = index_by_key(
        warehouse.base.read(BRONZE_REVENUE), "id", "revenue"
    ) | {"77": 12345}
    assert (
        index_by_key(warehouse.read(BRONZE_REVENUE), "id", "revenue")
        == expected_revenue
    )
    for file in get_parquet_files(warehouse, BRONZE_REVENUE):
        ids = file.read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_patch_reclusters_fragmented_partition(warehouse, monkeypatch):
    monkeypatch.setattr("reeltally.sources.warehouse._MOST_SCATTER", 0)
    ingest.stage_files(warehouse, "run", ingest.read_pending_uploads(warehouse))
    ingest.merge_staged_files(warehouse, "run")
    files = get_parquet_files(warehouse, BRONZE_REVENUE)
    assert [
        record_id for file in files for record_id in file.read()["id"].to_pylist()
    ] == sorted(MOVIE_KEYS_BY_RECORD_ID)


def test_fact_table_inherits_silver_layout_without_shuffle(spark, warehouse):
    warehouse.publish("clean", build_mart_write(warehouse, SILVER_REVENUE))
    with shuffled(spark) as metrics:
        warehouse.publish("facts", build_mart_write(warehouse, FACT_DAILY_REVENUE))
    assert metrics["rows"] == 0
    assert sorted(column(warehouse.read(FACT_DAILY_REVENUE), "revenue_id")) == sorted(
        MOVIE_KEYS_BY_RECORD_ID
    )
    for file in get_parquet_files(warehouse, FACT_DAILY_REVENUE):
        keys = file.read()["movie_key"].drop_null().to_pylist()
        assert keys == sorted(keys)


def test_write_shuffle_size_is_comparable_for_interleaved_and_clustered_movies(
    spark, warehouse_of
):
    def measure_shuffle_bytes(movie_expr):
        revenue_df = spark.range(100_000, numPartitions=1).selectExpr(
            "string(id) AS revenue_id",
            f"xxhash64({movie_expr}) AS source_movie_id",
            "date'2020-01-01' AS revenue_date",
            f"sha2(string({movie_expr}), 512) AS source_title",
            "1 AS revenue",
            "1 AS theaters",
            "'Acme' AS distributor",
        )
        with shuffled(spark) as metrics:
            warehouse_of({}).publish("clean", Write(SILVER_REVENUE, revenue_df))
        return metrics["bytes"]

    assert measure_shuffle_bytes("id % 5000") < 1.5 * measure_shuffle_bytes("id div 20")


def test_similarity_join_prunes_candidate_pairs_for_long_texts_with_common_words(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(40)]
    texts = [" ".join(rng.choices(words, k=50)) for _ in range(200)]
    texts.append(texts[0] + " 2")
    texts_df = make_dataframe(spark, "id bigint, text string", enumerate(texts))
    assert similarity._find_candidate_pairs(texts_df, 4, 5).count() < len(texts)
    similar_pairs = similarity.find_similar_texts(texts_df, 0.8).collect()
    assert [{row.text_a, row.text_b} for row in similar_pairs] == [
        {texts[0], texts[-1]}
    ]


@pytest.mark.parametrize(
    "table", [BRONZE_REVENUE, REVENUE_FILES], ids=lambda table: table.name
)
def test_tables_are_written_with_zstd_compression(warehouse, table):
    warehouse.publish("copy", Write(table, warehouse.read(table)))
    nonempty_file_metadata = [
        file.metadata
        for file in get_parquet_files(warehouse, table)
        if file.metadata.num_rows
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in nonempty_file_metadata
    } == {"ZSTD"}


def test_streaming_ingest_registers_movies_without_shuffling_keyed_rows(
    spark, warehouse
):
    with shuffled(spark) as metrics:
        uploads_df = stream_table(warehouse.base, REVENUE_FILES)
        start_file_ingest(warehouse, uploads_df, "run").awaitTermination()
    assert metrics["rows"] < ROW_COUNT / 10
    assert (
        index_by_key(warehouse.read(BRONZE_REVENUE), "id", "source_movie_id")
        == MOVIE_KEYS_BY_RECORD_ID
    )


@pytest.mark.parametrize(
    "job", [registration.register_movies, maintenance.backfill_movie_keys]
)
def test_key_assignment_shuffles_only_rows_with_missing_keys(spark, warehouse, job):
    with shuffled(spark) as metrics:
        job(warehouse)
    assert metrics["rows"] < ROW_COUNT / 10
    assert (
        index_by_key(warehouse.read(BRONZE_REVENUE), "id", "source_movie_id")
        == MOVIE_KEYS_BY_RECORD_ID
    )
