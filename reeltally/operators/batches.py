"""Batch lifecycle operators, from saved attempts to publication. Each handles any number of batches.

``attempts`` has the twelve attempt fields plus ``staged_batch_id``, the batch they were saved or
staged under. In a corrupt batch, this differs from the attempt's own ``batch_id``.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from reeltally import states
from reeltally.functions.conditions import is_fatal, is_unfinished
from reeltally.functions.payloads import parse_json_object, get_scalar_text
from reeltally.operators.keyed import first_per_key, join_skewed, split_by_keys, stack
from reeltally.sources.tables import ATTEMPT, ATTEMPT_LOG

# Validation errors for a staged batch, in order of precedence.
MANIFEST_MISMATCH = "Batch contents do not match manifest"
UNASSIGNED_MOVIE = "Unassigned movie"
INVALID_FINAL_OUTCOME_COUNT = "Expected one final outcome per processed movie"

# Recovery findings for the batch that claimed a movie, in order of precedence.
UNKNOWN_BATCH = "unknown_batch"
BATCH_CLOSED = "batch_closed"
RESPONSES_KEPT = "responses_kept"
NOT_FETCHED = "not_fetched"
FILE_LOST = "file_lost"

# Retry delays for a movie after a transient failure and after the service refuses its batch.
TRANSIENT_BACKOFF = timedelta(hours=1)
REFUSAL_BACKOFF = timedelta(hours=24)


def usage_measures() -> list[Column]:
    """Return the ``requests_used`` and ``stop_requested`` aggregates over a batch's attempts."""
    return [
        count("attempt_id").alias("requests_used"),
        bool_or(is_fatal()).alias("stop_requested"),
    ]


def mark_ready(
    ledger: DataFrame, usage: DataFrame | Row, on: str = "batch_id"
) -> DataFrame:
    """Mark saved batches as ready and record their usage. Loaded batches are left unchanged."""
    values = {
        "status": lit(states.READY),
        "requests_used": col("_new.requests_used"),
        "stop_requested": col("_new.stop_requested"),
    }
    return _update_matched_rows(ledger, usage, on, values, only_if=is_unfinished())


def mark_loading(
    ledger: DataFrame, batches: DataFrame | Row, load_job_id: str
) -> DataFrame:
    """Mark ``batches`` as loading and record the job that staged them."""
    values = {"status": lit(states.LOADING), "load_job_id": lit(load_job_id)}
    return _update_matched_rows(
        ledger, batches, "batch_id", values, only_if=is_unfinished()
    )


def mark_loaded(
    ledger: DataFrame, batches: DataFrame | Row, now: datetime
) -> DataFrame:
    """Mark ``batches`` as loaded, after which they are charged their actual usage."""
    values = {
        "status": lit(states.LOADED),
        "loaded_at": lit(now),
        "last_error": lit(None),
        "error_stage": lit(None),
    }
    return _update_matched_rows(
        ledger, batches, "batch_id", values, only_if=is_unfinished()
    )


def validate_batches(
    ledger: DataFrame, staged: DataFrame, control: DataFrame
) -> DataFrame:
    """Return counts and an ``error`` for each loading batch, null if the batch can be published.

    The staged rows must match the ledger's row count, be unique and belong to the batch. Each of
    their movies must be claimed by the batch and have exactly one final attempt.
    """
    active_claims = control.filter(isnotnull("active_batch_id")).select(
        "source_movie_id", "active_batch_id"
    )
    movie_counts = (
        staged.groupBy("staged_batch_id", "source_movie_id")
        .agg(
            count("*").alias("rows"),
            expr("count_if(batch_id != staged_batch_id) AS foreign_rows"),
            expr("count_if(is_final) AS finals"),
        )
        .join(active_claims, "source_movie_id", "left")
    )
    distinct_ids = staged.select("staged_batch_id", "attempt_id").distinct()
    batch_counts = (
        stack(movie_counts, distinct_ids)
        .groupBy(col("staged_batch_id").alias("batch_id"))
        .agg(
            expr("sum(rows) AS staged_rows"),
            expr("sum(rows) - count(attempt_id) AS surplus_attempts"),
            expr("sum(foreign_rows) AS foreign_rows"),
            expr(
                "sum(if(active_batch_id = staged_batch_id, 0, rows)) AS unassigned_rows"
            ),
            expr("count_if(finals != 1) AS bad_final_movies"),
        )
    )
    mismatch = expr(
        "staged_rows != expected_rows OR surplus_attempts > 0 OR foreign_rows > 0"
    )
    error = (
        when(mismatch, MANIFEST_MISMATCH)
        .when(expr("unassigned_rows > 0"), UNASSIGNED_MOVIE)
        .when(expr("bad_final_movies > 0"), INVALID_FINAL_OUTCOME_COUNT)
    )
    return (
        ledger.filter(col("status") == states.LOADING)
        .selectExpr("batch_id", "file_uri", "requests_used AS expected_rows")
        .join(batch_counts, "batch_id", "left")
        .fillna(0)
        .withColumn("error", error)
    )


def get_staged_attempts(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the attempts staged for ``batches``, with the batch file as ``source_uri``."""
    files = batches.selectExpr("batch_id AS staged_batch_id", "file_uri AS source_uri")
    return staged.join(files, "staged_batch_id")


def get_unlogged_attempts(
    attempts: DataFrame, log: DataFrame, precedence: list[str]
) -> DataFrame:
    """Return log rows for attempts not yet logged, keeping the lowest ``precedence`` for each id.

    ``attempts`` must contain every column of the log.
    """
    # A direct anti-join would shuffle every id in the log, even for a small number of attempts.
    logged_ids, _ = split_by_keys(log.select("attempt_id"), attempts, "attempt_id")
    deduplicated = first_per_key(attempts, ["attempt_id"], precedence)
    return deduplicated.join(logged_ids, "attempt_id", "left_anti").select(
        ATTEMPT_LOG.columns
    )


def apply_batch_results(
    control: DataFrame, attempts: DataFrame, batches: DataFrame | Row, now: datetime
) -> DataFrame:
    """Apply batch results to the queue. ``attempts`` must have passed ``validate_batches``.

    All movies claimed by ``batches`` are released. Attempted movies take the result of their final
    attempt, and unattempted movies are scheduled for retry after ``REFUSAL_BACKOFF``.
    """
    refusal_retry_at = lit(now + REFUSAL_BACKOFF)
    transient_retry_at = lit(now + TRANSIENT_BACKOFF)
    # Most movies are unclaimed. They bypass the join to avoid skew on the null join key.
    unclaimed = control.filter("active_batch_id IS NULL")
    claimed = control.filter("active_batch_id IS NOT NULL")
    claimed = claimed.withColumn("batch_id", col("active_batch_id"))
    released = unclaimed.unionByName(
        _update_matched_rows(claimed, batches, "batch_id", _release_values(now)).drop(
            "batch_id"
        )
    )

    attempt = struct(
        *(name for name in ATTEMPT.columns if name != "payload"),
        get_scalar_text(parse_json_object("payload"), "imdbID").alias("imdb_id"),
    )
    results = (
        attempts.groupBy("source_movie_id")
        .agg(
            count("*").alias("attempts"),
            F.max(when(col("is_final"), attempt)).alias("final"),
        )
        .select("attempts", "final.*")
    )
    outcome = col("_new.outcome")
    is_refused = is_fatal("_new.outcome")
    succeeded = f"_new.outcome = '{states.SUCCEEDED}'"
    result_values = {
        "status": when(is_refused, states.RETRY_PENDING).otherwise(outcome),
        "next_retry_at": when(is_refused, refusal_retry_at).when(
            outcome == states.RETRY_PENDING, transient_retry_at
        ),
        "attempt_count": expr("attempt_count + _new.attempts"),
        "last_attempt_id": expr("_new.attempt_id"),
        "last_attempt_at": expr("_new.requested_at"),
        "last_requested_year": expr("_new.requested_year"),
        "http_status": expr("_new.http_status"),
        "last_error": expr("_new.error_message"),
        "last_success_at": expr(f"if({succeeded}, _new.requested_at, last_success_at)"),
        "matched_imdb_id": expr(f"if({succeeded}, _new.imdb_id, matched_imdb_id)"),
    }
    return _update_matched_rows(released, results, "source_movie_id", result_values)


def free_stuck_movies(
    control: DataFrame, ledger: DataFrame, fetched_batches: DataFrame, now: datetime
) -> DataFrame:
    """Add a ``finding`` to each in-progress movie and release those in unrecoverable batches.

    ``fetched_batches`` has the ``batch_id`` of batches with saved or staged responses. These, and
    batches that have not been fetched yet, can still complete and so keep their claims.
    """
    finding = (
        when(~is_unfinished(), BATCH_CLOSED)
        .when(col("answered"), RESPONSES_KEPT)
        .when(col("status") == states.CREATING, NOT_FETCHED)
        .otherwise(FILE_LOST)
    )
    findings = ledger.join(
        fetched_batches.selectExpr("batch_id", "true AS answered").distinct(),
        "batch_id",
        "left",
    ).select(col("batch_id").alias("active_batch_id"), finding.alias("finding"))

    is_claimed = col("status").eqNullSafe(states.IN_PROGRESS)
    is_orphaned = col("finding").isin(UNKNOWN_BATCH, BATCH_CLOSED, FILE_LOST)
    claimed = join_skewed(
        control.filter(is_claimed), findings, ["active_batch_id"], ["source_movie_id"]
    )
    reconciled = claimed.fillna(UNKNOWN_BATCH, "finding").withColumns(
        {
            name: when(is_orphaned, value).otherwise(col(name))
            for name, value in _release_values(now).items()
        }
    )
    return stack(control.filter(~is_claimed), reconciled)


def _release_values(now: datetime) -> dict[str, Column]:
    """Return the column values for a movie released from its batch without a result."""
    return {
        "status": lit(states.RETRY_PENDING),
        "next_retry_at": lit(now + REFUSAL_BACKOFF),
        "active_batch_id": lit(None),
        "claimed_at": lit(None),
    }


def _update_matched_rows(
    target: DataFrame,
    changes: DataFrame | Row,
    on: str,
    values: Mapping[str, Column],
    only_if: Column | None = None,
) -> DataFrame:
    """Set ``values`` on rows that match ``changes``. The matching change is exposed as ``_new``.

    Pass a single change as a ``Row`` to avoid the join.
    """
    if isinstance(changes, Row):
        change = struct(
            *(lit(value).alias(name) for name, value in changes.asDict().items())
        )
        joined = target.withColumn("_new", when(col(on) == changes[on], change))
    else:
        joined = target.join(changes.select(on, struct("*").alias("_new")), on, "left")
    matched = isnotnull("_new") if only_if is None else isnotnull("_new") & only_if
    updates = {
        name: when(matched, value).otherwise(expr(name))
        for name, value in values.items()
    }
    return joined.withColumns(updates).selectExpr(*target.columns)
