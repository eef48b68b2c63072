"""Claim batches of due movies from the queue and reserve requests for them.

Movies are claimed in key order, so a claim is a key range and can be applied without a join.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reeltally import states
from reeltally.functions.conditions import is_due
from reeltally.settings import REQUESTS_PER_MOVIE


@dataclass(frozen=True)
class Claim:
    """A run's batch of due movies up to and including ``last_key``. ``movies`` is their count."""

    batch_id: str
    run_id: str
    file_uri: str
    movies: int
    last_key: int | None

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with ``batch_id``, ``run_id`` and ``file_uri``."""
        values = [self.batch_id, self.run_id, self.file_uri]
        return spark.sql("SELECT ? AS batch_id, ? AS run_id, ? AS file_uri", values)


def get_next_due_movies(control: DataFrame, now: datetime, count: int) -> DataFrame:
    """Return the ``count`` due movies with the lowest signed keys."""
    return control.filter(is_due(now)).orderBy("source_movie_id").limit(count)


def mark_claimed(control: DataFrame, claim: Claim, now: datetime) -> DataFrame:
    """Mark the claimed movies as in progress and assign them to the claim's batch."""
    is_claimed = is_due(now) & (col("source_movie_id") <= claim.last_key)
    values = {
        "status": states.IN_PROGRESS,
        "active_batch_id": claim.batch_id,
        "claimed_at": now,
    }
    return control.withColumns(
        {
            name: when(is_claimed, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def reserve_requests(ledger: DataFrame, claim: Claim, now: datetime) -> DataFrame:
    """Append a ledger row for the claim. An empty claim has no work, so it is created as loaded."""
    reservation = (
        claim.as_row(ledger.sparkSession)
        .withColumn("created_at", lit(now))
        .selectExpr(
            "*",
            "nullif(substring_index(file_uri, '/', -1), '') AS file_name",
            f"'{states.CREATING if claim.movies else states.LOADED}' AS status",
            "0L AS requests_used",
            f"{claim.movies * REQUESTS_PER_MOVIE}L AS reserved_requests",
            "false AS stop_requested",
        )
    )
    return ledger.unionByName(reservation, allowMissingColumns=True)


def get_claimed_movies(control: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the movies that ``batches`` still need to look up, with their batch and run ids."""
    return (
        control.filter(f"status = '{states.IN_PROGRESS}' AND last_success_at IS NULL")
        .selectExpr(
            "active_batch_id AS batch_id",
            "source_movie_id",
            "source_title",
            "estimated_release_year",
        )
        .join(batches.select("batch_id", "run_id"), "batch_id")
    )
