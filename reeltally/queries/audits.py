"""Audits and worklists for pipeline operations."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import audits, coverage, movies, profiles
from reeltally.operators.keyed import stack
from reeltally.queries.snapshot import read_tables
from reeltally.sources.tables import (
    ATTEMPT_LOG,
    BRONZE_REVENUE,
    FETCH_BATCHES,
    INGEST_RUNS,
    MOVIE_CONTROL,
)


def table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with missing required values or duplicate keys in each raw and state table."""
    tables = (BRONZE_REVENUE, ATTEMPT_LOG, MOVIE_CONTROL, FETCH_BATCHES, INGEST_RUNS)
    return stack(
        *map(audits.declared_rules, read_tables(spark, data_dir, *tables), tables)
    )


def control_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies whose queue row does not match a replay of the attempt log."""
    return audits.find_queue_log_mismatches(
        *read_tables(spark, data_dir, MOVIE_CONTROL, ATTEMPT_LOG)
    )


def batch_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch across the ledger, attempt log and queue."""
    inputs = read_tables(spark, data_dir, FETCH_BATCHES, ATTEMPT_LOG, MOVIE_CONTROL)
    return audits.audit_ledger(*inputs)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's duration, revenue rows, batches, requests and matches."""
    inputs = read_tables(
        spark, data_dir, INGEST_RUNS, FETCH_BATCHES, ATTEMPT_LOG, BRONZE_REVENUE
    )
    return audits.run_history(*inputs)


def revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose revenue far exceeds that of the same title on neighboring days."""
    return profiles.detect_revenue_spikes(*read_tables(spark, data_dir, BRONZE_REVENUE))


def late_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving and corrected revenue by month."""
    return profiles.profile_load_lag(*read_tables(spark, data_dir, BRONZE_REVENUE))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stored payloads by field and JSON type to detect schema drift in API responses."""
    return profiles.profile_payload_fields(*read_tables(spark, data_dir, ATTEMPT_LOG))


def unmatched_movie_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies without metadata by total revenue."""
    inputs = read_tables(spark, data_dir, BRONZE_REVENUE, ATTEMPT_LOG, MOVIE_CONTROL)
    return coverage.rank_unmatched_movies(*inputs)


def match_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies that need manual review, with their candidate match and total revenue."""
    inputs = read_tables(spark, data_dir, MOVIE_CONTROL, ATTEMPT_LOG, BRONZE_REVENUE)
    return coverage.find_matches_needing_review(*inputs)


def match_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative metadata match rate and matched revenue by day."""
    return coverage.match_rate_history(
        *read_tables(spark, data_dir, BRONZE_REVENUE, ATTEMPT_LOG)
    )


def movie_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each movie's identity, rating and vote history from the attempt log."""
    return movies.attribute_history(*read_tables(spark, data_dir, ATTEMPT_LOG))
