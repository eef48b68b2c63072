"""Queries for metadata service responses, the request budget and the lookup queue."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from reeltally.functions.conditions import is_due
from reeltally.functions.payloads import get_scalar_text
from reeltally.operators import budget, responses
from reeltally.operators.lookup import deduplicate_responses
from reeltally.plans import enrichment
from reeltally.queries.snapshot import (
    AS_OF,
    RUN_ID,
    credential,
    open_tables,
    read_tables,
    load_recorded_service,
    create_working_copy,
)
from reeltally.settings import DEFAULT_LIMITS, Limits
from reeltally.sources.tables import FETCH_BATCHES, LOOKUP_RESPONSES, MOVIE_CONTROL

TIGHT_LIMITS = Limits(daily_budget=100, run_budget=60)


def redact_response_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded response in stored form: a JSON object with the credential redacted."""
    return responses.redact_responses(
        _read_distinct_responses(spark, data_dir), credential(spark)
    ).select(
        "title",
        "requested_year",
        isnotnull("payload").alias("has_payload"),
        "payload",
        "redactions",
        get_scalar_text("document", "Error").alias("error_text"),
        get_scalar_text("document", "Poster").alias("poster"),
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and error message of each recorded response."""
    return responses.classify_responses(
        _read_distinct_responses(spark, data_dir), credential(spark)
    ).select("title", "requested_year", "http_status", "outcome", "error_message")


def lookup_due_movies(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return lookup attempts for all due movies using recorded responses, ignoring the budget."""
    warehouse = open_tables(spark, data_dir)
    due_movies_df = (
        warehouse.read(MOVIE_CONTROL)
        .filter(is_due(now))
        .select("source_movie_id", "source_title", "estimated_release_year")
    )
    return (
        load_recorded_service(warehouse)
        .look_up(due_movies_df)
        .select(
            "source_movie_id",
            "requested_year",
            "requested_title",
            "http_status",
            "outcome",
            "error_message",
            "is_final",
            "imdb_id",
        )
    )


def remaining_request_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Sequence[Limits] = (DEFAULT_LIMITS, TIGHT_LIMITS),
) -> DataFrame:
    """Return the remaining requests and movie limit per run, day and budget setting."""
    return budget.budget_balances(
        *read_tables(spark, data_dir, FETCH_BATCHES), settings
    )


def enrichment_backlog_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each due movie's queue position, batch and planned lookup day under the budget."""
    return budget.plan_backlog(
        *read_tables(spark, data_dir, MOVIE_CONTROL), now, limits
    )


def claim_fetch_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = RUN_ID,
    now: datetime = AS_OF,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Claim the run's first batch and return the queue with each movie's active batch status."""
    warehouse = create_working_copy(spark, data_dir)
    enrichment.claim_batch(
        warehouse, run_id, f"{enrichment.batch_prefix(run_id)}1", now, limits
    )
    batches_df = warehouse.read(FETCH_BATCHES).selectExpr(
        "batch_id AS active_batch_id", "status AS batch_status", "reserved_requests"
    )
    queue_df = warehouse.read(MOVIE_CONTROL).select(
        "source_movie_id",
        "status",
        "attempt_count",
        "next_retry_at",
        "active_batch_id",
        "claimed_at",
    )
    claimed_df = queue_df.filter("active_batch_id IS NOT NULL").join(
        batches_df, "active_batch_id", "left"
    )
    return queue_df.filter("active_batch_id IS NULL").unionByName(
        claimed_df, allowMissingColumns=True
    )


def enrichment_loop(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: str = RUN_ID,
    now: datetime = AS_OF,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run enrichment and return the outcome for each claimed movie.

    Stops when the queue or budget is exhausted, or the service returns a fatal error.
    """
    warehouse = create_working_copy(spark, data_dir)
    enrichment.enrich(warehouse, load_recorded_service(warehouse), run_id, now, limits)
    return enrichment.get_claimed_movies(warehouse, run_id)


def _read_distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_responses(*read_tables(spark, data_dir, LOOKUP_RESPONSES))
