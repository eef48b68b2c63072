"""The movie lookup interface and an implementation that replays recorded responses in one join."""

from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, when

from reeltally import states
from reeltally.functions.conditions import is_fatal
from reeltally.functions.keys import attempt_id
from reeltally.operators.keyed import join_skewed, last_per_key, split_by_keys
from reeltally.operators.responses import classify_responses
from reeltally.session import materialize
from reeltally.sources.tables import ATTEMPT

_REQUEST_KEY = ["title", "requested_year"]


class LookupService(Protocol):
    """A source of movie metadata.

    ``movies`` has ``source_movie_id``, ``source_title`` and ``estimated_release_year``.
    """

    credential: str

    def fetch(self, movies: DataFrame, now: datetime) -> DataFrame:
        """Return lookup attempts for ``movies``, which must also have ``batch_id`` and ``run_id``.

        The result is materialized, so reading it again makes no further requests.
        """


@dataclass(frozen=True)
class RecordedResponses:
    """A lookup service backed by a table of recorded responses.

    The table has ``title``, ``requested_year``, ``http_status`` and ``response_text``. A request
    with no recorded response is treated as a connection failure, so the movie is retried instead
    of being marked as not found.
    """

    responses: DataFrame
    credential: str = field(repr=False)

    def look_up(self, movies: DataFrame) -> DataFrame:
        """Look up each movie by estimated year, falling back to the previous year if not found."""
        requests = movies.selectExpr(
            "*",
            "source_title AS title",
            "explode(array(estimated_release_year, estimated_release_year - 1)) AS requested_year",
        )
        candidates, _ = split_by_keys(self.responses, requests, "title")
        responses = deduplicate_responses(candidates)
        joined = join_skewed(
            requests, responses, _REQUEST_KEY, spread_by=["source_movie_id"]
        )

        window = Window.partitionBy("source_movie_id").orderBy(desc("requested_year"))
        is_first = expr("requested_year = estimated_release_year")
        return (
            classify_responses(joined, self.credential)
            .withColumn(
                "asked", is_first | (lag("outcome").over(window) == states.NOT_FOUND)
            )
            .filter("asked")
            .withColumn("is_final", ~is_first | (col("outcome") != states.NOT_FOUND))
            .withColumnRenamed("title", "requested_title")
            .drop("asked", "source_title", "estimated_release_year")
        )

    def fetch(self, movies: DataFrame, now: datetime) -> DataFrame:
        attempts = to_attempts(
            self.look_up(movies).withColumn("requested_at", lit(now))
        )
        return materialize(stop_at_first_fatal(attempts), "attempts")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one recorded response per title and year."""
    return last_per_key(responses, _REQUEST_KEY, ["http_status", "response_text"])


def to_attempts(requests: DataFrame) -> DataFrame:
    """Add ``attempt_id`` to classified requests and select the twelve attempt columns."""
    identifier = attempt_id("batch_id", "source_movie_id", "requested_year")
    return requests.withColumn("attempt_id", identifier).select(ATTEMPT.columns)


def stop_at_first_fatal(attempts: DataFrame) -> DataFrame:
    """Keep each batch's movies, in key order, up to and including the first with a fatal error.

    Each batch is processed by a single task, as it is when saved. Its size was already bounded
    when it was claimed.
    """
    cutoff = F.min(when(is_fatal(), col("source_movie_id"))).over(
        Window.partitionBy("batch_id")
    )
    with_cutoff = attempts.withColumn("stop", cutoff)
    return with_cutoff.filter("stop IS NULL OR source_movie_id <= stop").drop("stop")
