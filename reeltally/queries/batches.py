"""Queries for lookup batches: file I/O, validation, publishing and recovery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally import states
from reeltally.analytics.audits import held_movies
from reeltally.functions.payloads import parse_json_object, get_scalar_text
from reeltally.plans import attempt_files, batches
from reeltally.queries.snapshot import (
    AS_OF,
    open_tables,
    load_recorded_service,
    create_working_copy,
)
from reeltally.sources import attempt_lines, tables
from reeltally.sources.live_service import LiveService


def with_imdb_id(attempts: DataFrame) -> DataFrame:
    """Add an ``imdb_id`` column extracted from each attempt's payload."""
    return (
        attempts.withColumn("document", parse_json_object("payload"))
        .withColumn("imdb_id", get_scalar_text("document", "imdbID"))
        .drop("document")
    )


def validate_attempt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved batch file's malformed and incomplete lines, and whether it is loadable."""
    files = open_tables(spark, data_dir).read(tables.ATTEMPT_FILES)
    return attempt_lines.validate_files(files, attempt_files.parse_attempt_files(files))


def load_attempt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readable batch files into typed staging and return their attempts."""
    warehouse = create_working_copy(spark, data_dir)
    attempt_files.load_attempt_files(warehouse)
    loaded = warehouse.read(attempt_files.LOADED_ATTEMPT_FILES)
    return with_imdb_id(loaded.select("file_uri", *tables.ATTEMPT.columns))


def export_attempt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch's staged attempts as JSON Lines and return the reloaded attempts."""
    warehouse = create_working_copy(spark, data_dir)
    archive = batches.get_batch_archive(warehouse)
    staged = warehouse.read(tables.STAGED_ATTEMPTS)
    archive.save(staged)
    loaded = attempt_lines.parse_lines(
        archive.lines(staged.select("staged_batch_id").distinct())
    )
    return with_imdb_id(loaded.select(tables.STAGED_ATTEMPTS.columns))


def record_batch_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update request counts and stop flags from the saved files and return the ledger."""
    warehouse = create_working_copy(spark, data_dir)
    attempt_files.record_file_usage(warehouse)
    return warehouse.read(tables.FETCH_BATCHES).select(
        "batch_id", "status", "requests_used", "reserved_requests", "stop_requested"
    )


def fetch_batch_attempts(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Replay or fetch all open batches and return their attempts, saving any new ones."""
    warehouse = create_working_copy(spark, data_dir)
    return batches.fetch_batches(
        warehouse, load_recorded_service(warehouse), now
    ).selectExpr(
        "staged_batch_id AS batch_id",
        "source_movie_id",
        "requested_title",
        "requested_year",
        "http_status",
        "outcome",
        "error_message",
        "is_final",
        "replayed",
    )


def fetch_live_responses(
    spark: SparkSession, data_dir: str, *, service: LiveService, now: datetime = AS_OF
) -> DataFrame:
    """Call the live service for every claimed batch that has not been saved yet.

    Returns each request made, joined to its batch's updated usage in the ledger.
    """
    warehouse = create_working_copy(spark, data_dir)
    attempts = batches.fetch_batches(warehouse, service, now)
    usage = warehouse.read(tables.FETCH_BATCHES).drop("run_id")
    return (
        attempts.filter("NOT replayed")
        .join(usage, "batch_id")
        .select(*tables.ATTEMPT.columns, "requests_used", "stop_requested")
    )


def validate_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loading batch against its manifest, its movies and the one-final-attempt rule."""
    return batches.validate_staging(open_tables(spark, data_dir)).drop("file_uri")


def append_attempt_log(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Append attempts from valid batches to the log without duplicates and return the full log."""
    warehouse = create_working_copy(spark, data_dir)
    batches.log_checked_attempts(warehouse, now)
    partitioning = tables.ATTEMPT_LOG.partitioning
    return warehouse.read(tables.ATTEMPT_LOG).withColumn(
        partitioning.column, partitioning.value()
    )


def finalize_batches(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Publish every loading batch that passes validation and return the queue."""
    warehouse = create_working_copy(spark, data_dir)
    batches.finalize_batches(warehouse, now)
    return warehouse.read(tables.MOVIE_CONTROL)


def recover_unfinished_batches(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Resume batches left unfinished by a crash and return the resulting state of each."""
    warehouse = create_working_copy(spark, data_dir)
    unfinished = warehouse.read(tables.FETCH_BATCHES).filter(
        col("status").isin(states.CREATING, states.READY, states.LOADING)
    )
    batches.resume_batches(warehouse, load_recorded_service(warehouse), now)
    return (
        warehouse.read(tables.FETCH_BATCHES)
        .join(unfinished, "batch_id", "left_semi")
        .join(warehouse.read(tables.BATCH_PROBLEMS), "batch_id", "left")
        .join(held_movies(warehouse.read(tables.MOVIE_CONTROL)), "batch_id", "left")
        .selectExpr(
            "batch_id",
            "status",
            "requests_used",
            "reserved_requests",
            "stop_requested",
            "loaded_at",
            "problem",
            "coalesce(held_movies, 0) AS held_movies",
        )
    )


def release_stuck_movies(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Release movies that no batch can finish; return the queue with the reason each was stuck."""
    return batches.release_stuck_movies(
        create_working_copy(spark, data_dir), now
    ).select(
        "source_movie_id",
        "finding",
        "status",
        "attempt_count",
        "next_retry_at",
        "active_batch_id",
        "claimed_at",
    )
