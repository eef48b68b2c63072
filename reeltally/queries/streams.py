"""Queries that run each streaming job until it has processed all available input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reeltally.queries.batches import with_imdb_id
from reeltally.queries.snapshot import AS_OF, RUN_ID, create_working_copy
from reeltally.sources import tables
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming import attempts, deliveries, monitors
from reeltally.streaming.runner import stream_table


def stream_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming deliveries, keeping movie keys up to date, and return the revenue table."""
    return _ingest_deliveries(spark, data_dir).read(tables.BRONZE_REVENUE)


def stream_revenue_files(
    spark: SparkSession, data_dir: str, *, run_id: str = RUN_ID
) -> DataFrame:
    """Validate, merge and register incoming CSV uploads and return the revenue table."""
    warehouse = create_working_copy(spark, data_dir)
    upload_stream = stream_table(warehouse.base, tables.REVENUE_FILES)
    deliveries.start_file_ingest(warehouse, upload_stream, run_id).awaitTermination()
    return warehouse.read(tables.BRONZE_REVENUE)


def stream_movie_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register movies per delivery and return the queue with ``registered_by`` for new keys."""
    warehouse = _ingest_deliveries(spark, data_dir)
    return (
        warehouse.read(tables.MOVIE_CONTROL)
        .join(warehouse.read(tables.MOVIE_REGISTRATIONS), "source_movie_id", "left")
        .select(
            "source_movie_id",
            "source_title",
            "first_revenue_date",
            "first_distributor",
            "estimated_release_year",
            "status",
            "attempt_count",
            "registered_by",
        )
    )


def stream_daily_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue totals as inserts and corrections arrive and return the totals."""
    warehouse = create_working_copy(spark, data_dir)
    manifest_stream = stream_table(warehouse.base, tables.REVENUE_DELIVERIES)
    deliveries.start_daily_totals(warehouse, manifest_stream).awaitTermination()
    return warehouse.read(deliveries.DAILY_TOTALS)


def stream_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming batch file to the attempt log exactly once and return the log."""
    warehouse = create_working_copy(spark, data_dir)
    file_stream = stream_table(warehouse.base, tables.ATTEMPT_FILES)
    attempts.start_attempt_log(warehouse, file_stream).awaitTermination()
    return with_imdb_id(warehouse.read(tables.ATTEMPT_LOG))


def stream_latest_movie_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the metadata from each movie's latest successful lookup."""
    warehouse = create_working_copy(spark, data_dir)
    log_stream = stream_table(warehouse.base, tables.ATTEMPT_LOG)
    attempts.start_latest_metadata(warehouse, log_stream).awaitTermination()
    return warehouse.read(attempts.LATEST_METADATA).select(tables.SILVER_MOVIES.columns)


def stream_request_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and outcomes per day against the daily budget and return the counts."""
    warehouse = create_working_copy(spark, data_dir)
    log_stream = stream_table(warehouse.base, tables.ATTEMPT_LOG)
    monitors.start_request_usage(warehouse, log_stream).awaitTermination()
    return warehouse.read(monitors.REQUEST_USAGE)


def stream_service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and return metadata service outages (periods of repeated request failures)."""
    warehouse = create_working_copy(spark, data_dir)
    log_stream = stream_table(warehouse.base, tables.ATTEMPT_LOG)
    monitors.start_outage_watch(warehouse, log_stream).awaitTermination()
    return warehouse.read(monitors.SERVICE_OUTAGES)


def stream_overdue_batches(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return alerts for claimed batches that are not published within an hour."""
    warehouse = create_working_copy(spark, data_dir)
    batch_stream = stream_table(warehouse.base, tables.FETCH_BATCHES)
    log_stream = stream_table(warehouse.base, tables.ATTEMPT_LOG)
    monitors.start_overdue_monitor(
        warehouse, batch_stream, log_stream, lambda: now
    ).awaitTermination()
    return warehouse.read(monitors.OVERDUE_BATCHES)


def _ingest_deliveries(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_working_copy(spark, data_dir)
    manifest_stream = stream_table(warehouse.base, tables.REVENUE_DELIVERIES)
    deliveries.start_revenue_ingest(warehouse, manifest_stream).awaitTermination()
    return warehouse
