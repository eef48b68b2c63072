"""Queries for loading, validating and merging revenue deliveries."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import deliveries
from reeltally.operators.revenue_merge import flatten_changes
from reeltally.plans import daily, ingest, maintenance
from reeltally.plans.ingest import Deliveries, Merge
from reeltally.queries.snapshot import RUN_ID, open_tables, create_working_copy
from reeltally.sources import tables


def load_revenue_csv(
    spark: SparkSession, data_dir: str, *, run_id: str = RUN_ID
) -> DataFrame:
    """Stage the uploaded CSV files and return the records from readable files as raw strings."""
    warehouse = create_working_copy(spark, data_dir)
    ingest.stage_files(warehouse, run_id, ingest.read_pending_uploads(warehouse))
    return warehouse.read(tables.staged_records(run_id))


def ingest_revenue_files(
    spark: SparkSession, data_dir: str, *, run_id: str = RUN_ID
) -> DataFrame:
    """Validate and merge the uploaded files, register movies and return the revenue table."""
    warehouse = create_working_copy(spark, data_dir)
    daily.ingest_files(warehouse, run_id)
    return warehouse.read(tables.BRONZE_REVENUE)


def inbox_verdicts(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Validate each CSV file in a directory as the daily job would, with rejection reasons."""
    return ingest.validate_inbox(spark, inbox_dir)


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each staged delivery can be merged, with any rejection reason."""
    pending = Deliveries.waiting_in(open_tables(spark, data_dir))
    return deliveries.check_deliveries(pending.manifest, pending.records).selectExpr(
        "run_id",
        "source_file",
        "row_count",
        "invalid_rows",
        "surplus_ids",
        "error",
        "error IS NULL AS accepted",
    )


def invalid_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records that fail validation, flagging every violated rule."""
    return deliveries.find_invalid_records(
        open_tables(spark, data_dir).read(tables.REVENUE_STAGING)
    )


def duplicate_revenue_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs per delivery. One version means exact duplicates; more mean a conflict."""
    staging_df = open_tables(spark, data_dir).read(tables.REVENUE_STAGING)
    return deliveries.find_duplicate_ids(staging_df, delivery="run_id")


def merge_revenue_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid staged deliveries in order and return the revenue table."""
    warehouse = create_working_copy(spark, data_dir)
    ingest.merge_deliveries(warehouse, Deliveries.waiting_in(warehouse))
    return warehouse.read(tables.BRONZE_REVENUE)


def merge_revenue_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid records, quarantine the rest and return a summary per delivery."""
    warehouse = create_working_copy(spark, data_dir)
    return ingest.merge_with_quarantine(warehouse, Deliveries.waiting_in(warehouse))


def revenue_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates pending deliveries would apply, with old and new values."""
    warehouse = open_tables(spark, data_dir)
    return flatten_changes(
        Merge.prepare(warehouse, Deliveries.waiting_in(warehouse)).changes
    )


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, rewrite only changed months of the cleaned table and return a summary per month."""
    warehouse = create_working_copy(spark, data_dir)
    return maintenance.merge_and_refresh(warehouse, Deliveries.waiting_in(warehouse))
