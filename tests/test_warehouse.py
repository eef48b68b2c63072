"""Tests for publishing tables: atomic commits, partitioned writes and immutable data files."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from reeltally.functions.periods import DateRange
from reeltally.queries.snapshot import open_tables
from reeltally.sources.tables import BRONZE_REVENUE, MOVIE_CONTROL, Table
from reeltally.sources.warehouse import Write
from tests.make import revenue
from tests.support import assert_same_rows, column, make_dataframe, reopen_warehouse

NUMBERS = Table("numbers", "id bigint NOT NULL", key=("id",))
OTHERS = Table("others", "id bigint NOT NULL")
ROWS = [
    revenue(record_id, day, "Title")
    for record_id, day in enumerate(
        ["2020-01-31", "2020-02-20", "2020-02-01", "2020-03-01"]
    )
]


@pytest.fixture
def laid_out(warehouse_of):
    warehouse = warehouse_of({BRONZE_REVENUE: ROWS[::-1]})
    warehouse.publish("lay_out", Write(BRONZE_REVENUE, warehouse.read(BRONZE_REVENUE)))
    return warehouse


def test_missing_table_reads_as_empty_with_declared_schema(warehouse_of):
    warehouse = warehouse_of({})
    queue_df = warehouse.read(MOVIE_CONTROL)
    assert not warehouse.has(MOVIE_CONTROL)
    assert queue_df.isEmpty()
    assert queue_df.schema.simpleString() == MOVIE_CONTROL.schema.simpleString()


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_tables(spark, str(tmp_path / "missing"))


def test_not_null_violation_aborts_publish_for_all_tables(spark, warehouse_of):
    warehouse = warehouse_of({})
    warehouse.publish("first", Write(NUMBERS, spark.range(1)))
    invalid_df = spark.range(2).selectExpr("nullif(id, 1) AS id")
    with pytest.raises(PySparkException, match="others.id must not be null"):
        warehouse.publish(
            "second", Write(NUMBERS, spark.range(5)), Write(OTHERS, invalid_df)
        )
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert column(reader.read(NUMBERS), "id") == [0]
        assert not reader.has(OTHERS)


def test_readers_keep_their_snapshot_and_conflicting_writes_are_rejected(
    spark, warehouse_of
):
    warehouse = warehouse_of({})
    warehouse.publish("first", Write(NUMBERS, spark.range(1)))
    stale_warehouse = reopen_warehouse(warehouse)
    warehouse.publish("second", Write(NUMBERS, spark.range(7, 8)))

    assert column(stale_warehouse.read(NUMBERS), "id") == [0]
    assert warehouse.unused_folders() == [
        stale_warehouse.folder.uri(f"numbers/{stale_warehouse.folders(NUMBERS)[0]}")
    ]
    with pytest.raises(FileExistsError):
        stale_warehouse.publish("late", Write(NUMBERS, spark.range(3)))
    assert column(reopen_warehouse(warehouse).read(NUMBERS), "id") == [7]


def test_first_append_includes_base_rows_and_later_appends_are_incremental(
    spark, warehouse_of
):
    warehouse = warehouse_of({NUMBERS: [(9,)]})
    warehouse.publish("one", warehouse.appending(NUMBERS, spark.range(1)))
    initial_folders = warehouse.folders(NUMBERS)
    warehouse.publish("two", warehouse.appending(NUMBERS, spark.range(1, 2)))
    assert sorted(column(warehouse.read(NUMBERS), "id")) == [0, 1, 9]
    assert warehouse.folders(NUMBERS)[:-1] == initial_folders
    assert column(warehouse.base.read(NUMBERS), "id") == [9]


def test_scoped_write_replaces_only_matching_rows_while_readers_see_full_table(
    warehouse_of,
):
    warehouse = warehouse_of({NUMBERS: [(1,), (2,), (3,)]})
    with warehouse.focused(NUMBERS, expr("nullif(id, 3) < 2")):
        for _ in range(2):
            scaled_df = warehouse.read(NUMBERS).selectExpr("id * 9 AS id")
            warehouse.publish("grow", Write(NUMBERS, scaled_df))
        assert sorted(column(reopen_warehouse(warehouse).read(NUMBERS), "id")) == [
            2,
            3,
            81,
        ]
    assert sorted(column(warehouse.read(NUMBERS), "id")) == [2, 3, 81]


def test_rows_are_partitioned_by_month_and_sorted_by_cluster_key(laid_out):
    files = sorted(Path(laid_out.folder.root).glob("bronze_revenue/*/*/*.parquet"))
    assert {
        file.parent.name: pq.ParquetFile(file).read()["id"].to_pylist()
        for file in files
    } == {
        "revenue_month=2020-01-01": ["0"],
        "revenue_month=2020-02-01": ["1", "2"],
        "revenue_month=2020-03-01": ["3"],
    }
    assert_same_rows(laid_out.read(BRONZE_REVENUE), ROWS)


def test_files_within_a_partition_have_disjoint_key_ranges(
    spark, warehouse_of, as_if_large
):
    rows = [revenue(n * 7919 % 1000, "2020-01-01", "Title") for n in range(1000)]
    warehouse = warehouse_of({})
    warehouse.publish(
        "lay_out",
        Write(BRONZE_REVENUE, make_dataframe(spark, BRONZE_REVENUE.ddl, rows)),
    )
    files = sorted(Path(warehouse.folder.root).rglob("*.parquet"))
    ids = [
        record_id
        for file in files
        for record_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert len(files) > 3
    assert ids == sorted(row["id"] for row in rows)


def test_date_range_read_prunes_partitions(laid_out):
    # Corrupt the files in the other partitions to verify that they are not read.
    for file in Path(laid_out.folder.root).glob(
        "bronze_revenue/*/*=2020-0[13]-01/*.parquet"
    ):
        file.write_text("ruined")
    in_range_df = laid_out.read(
        BRONZE_REVENUE, DateRange(date(2020, 2, 2), date(2020, 2, 20))
    )
    assert_same_rows(in_range_df, [ROWS[1]])


def test_editing_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, laid_out
):
    january_partition, _, _ = laid_out.folders(BRONZE_REVENUE)
    affected_dates_df = make_dataframe(
        spark, "revenue_date date", [(date(2020, 2, 9),), (date(2020, 3, 9),)]
    )
    edit = laid_out.editing(
        BRONZE_REVENUE, affected_dates_df, lambda df: df.filter(col("id") == "1")
    )
    laid_out.publish("edit", edit)

    unchanged_partition, rewritten_partition = laid_out.folders(BRONZE_REVENUE)
    assert unchanged_partition == january_partition
    assert rewritten_partition.endswith("=2020-02-01")
    assert_same_rows(laid_out.read(BRONZE_REVENUE), ROWS[:2])
    assert_same_rows(
        laid_out.read(BRONZE_REVENUE, DateRange(date(2020, 1, 31))), ROWS[:2]
    )
