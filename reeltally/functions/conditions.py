"""Business rules for movies, attempts and batches that must be consistent across jobs."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from reeltally import states


def is_due(now: datetime) -> Column:
    """Check whether a queued movie awaits a lookup, has never succeeded and is past its backoff."""
    return (
        col("status").isin(*states.WAITING_STATUSES)
        & isnull("last_success_at")
        & (isnull("next_retry_at") | (col("next_retry_at") <= now))
    )


def is_match() -> Column:
    """Check whether an attempt is final and successful. Only these attempts supply metadata."""
    return (col("outcome") == states.SUCCEEDED) & col("is_final")


def is_fatal(outcome_col: str = "outcome") -> Column:
    """Check whether the service returned a fatal, non-retryable error. Never returns null."""
    return coalesce(col(outcome_col).isin(*states.FATAL_OUTCOMES), lit(False))


def is_unfinished() -> Column:
    """Check whether a batch is still unpublished."""
    return col("status") != states.LOADED


def charged_requests() -> Column:
    """Return a batch's budget usage: reserved requests until it is loaded, then actual requests."""
    return when(is_unfinished(), col("reserved_requests")).otherwise(
        col("requests_used")
    )
