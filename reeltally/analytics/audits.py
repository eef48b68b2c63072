"""Consistency audits across the queue, batch ledger, attempt log and run table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from reeltally import states
from reeltally.functions.conditions import charged_requests, is_match, is_unfinished
from reeltally.sources.tables import Table


def declared_rules(rows: DataFrame, table: Table) -> DataFrame:
    """Return a one-row summary of a table's not-null and unique key violations.

    Parquet enforces neither constraint, so tables written by other systems should be validated
    before the jobs rely on them.
    """
    null_checks = [
        f"{field.name} IS NULL" for field in table.schema if not field.nullable
    ]
    distinct_keys = count_distinct(struct(*table.key)) if table.key else count("*")
    return rows.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        count_if(expr(" OR ".join(null_checks) or "false")).alias("incomplete_rows"),
        (count("*") - distinct_keys).alias("surplus_keys"),
    )


def find_queue_log_mismatches(control_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return movies whose attempt count, last attempt or last success disagrees with the log."""
    recency_key = struct("requested_at", "loaded_at", "attempt_id")
    log_summary_df = log_df.groupBy("source_movie_id").agg(
        count("*").alias("logged_attempts"),
        F.max(when(col("is_final"), recency_key))["attempt_id"].alias(
            "logged_last_attempt_id"
        ),
        F.max(when(is_match(), col("requested_at"))).alias("logged_last_success_at"),
    )
    col_pairs = [
        ("attempt_count", "logged_attempts"),
        ("last_attempt_id", "logged_last_attempt_id"),
        ("last_success_at", "logged_last_success_at"),
    ]
    return (
        control_df.join(log_summary_df, "source_movie_id", "full")
        .fillna({"logged_attempts": 0})
        .filter(
            " OR ".join(
                f"{stored} IS DISTINCT FROM {logged}" for stored, logged in col_pairs
            )
        )
        .select("source_movie_id", *(name for pair in col_pairs for name in pair))
    )


def held_movies(control_df: DataFrame) -> DataFrame:
    """Count the queue rows currently claimed by each batch."""
    return (
        control_df.filter("active_batch_id IS NOT NULL")
        .groupBy(col("active_batch_id").alias("batch_id"))
        .agg(count("*").alias("held_movies"))
    )


def summarize_attempts_by_batch(log_df: DataFrame) -> DataFrame:
    """Count logged attempts, distinct movies and successes per batch."""
    return log_df.groupBy("batch_id").agg(
        count("*").alias("logged_attempts"),
        count_distinct("source_movie_id").alias("logged_movies"),
        count_if(col("outcome") == states.SUCCEEDED).alias("logged_successes"),
    )


def audit_ledger(
    ledger_df: DataFrame, log_df: DataFrame, control_df: DataFrame
) -> DataFrame:
    """Reconcile the ledger, log and queue, returning a verdict for each batch in any of them."""
    return (
        ledger_df.join(summarize_attempts_by_batch(log_df), "batch_id", "full")
        .join(held_movies(control_df), "batch_id", "full")
        .fillna(0, ["logged_attempts", "held_movies"])
        .selectExpr(
            "batch_id",
            "status",
            "requests_used",
            "logged_attempts",
            "held_movies",
            f"""CASE
                WHEN status IS NULL THEN 'not_in_ledger'
                WHEN status != '{states.LOADED}' AND logged_attempts > 0 THEN 'partly_published'
                WHEN status != '{states.LOADED}' THEN 'unfinished'
                WHEN held_movies > 0 THEN 'holds_movies'
                WHEN logged_attempts != requests_used THEN 'count_mismatch'
                ELSE 'ok'
            END AS verdict""",
        )
    )


def run_history(
    runs_df: DataFrame, ledger_df: DataFrame, log_df: DataFrame, revenue_df: DataFrame
) -> DataFrame:
    """Summarize each run: duration, revenue rows last written by it, batches and matches."""
    revenue_counts_df = revenue_df.groupBy("run_id").agg(
        count("*").alias("revenue_rows")
    )
    batch_counts_df = ledger_df.groupBy("run_id").agg(
        count("*").alias("batch_count"),
        count_if(is_unfinished()).alias("unfinished_batches"),
        F.sum(charged_requests()).alias("charged_requests"),
    )
    attempt_counts_df = log_df.groupBy("run_id").agg(
        count("*").alias("logged_attempts"),
        count_distinct(when(is_match(), col("source_movie_id"))).alias(
            "matched_movies"
        ),
    )
    history_df = runs_df.selectExpr(
        "run_id",
        "status",
        "started_at",
        "(unix_micros(finished_at) - unix_micros(started_at)) / 1e6D AS duration_seconds",
    )
    for counts_df in (revenue_counts_df, batch_counts_df, attempt_counts_df):
        history_df = history_df.join(counts_df, "run_id", "left").fillna(
            0, counts_df.columns[1:]
        )
    return history_df
