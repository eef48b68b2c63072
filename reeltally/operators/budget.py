"""Request budget accounting. A batch is charged to its run and to its UTC creation date."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    expr,
    inline,
    least,
    lit,
    struct,
    to_date,
    when,
)

from reeltally.functions.conditions import charged_requests, is_due, is_unfinished
from reeltally.functions.measures import total
from reeltally.operators.ordered import running_totals
from reeltally.settings import REQUESTS_PER_MOVIE, Limits


def remaining_requests(run_id: str, now: datetime, limits: Limits) -> Column:
    """Return a ledger aggregate for the run's remaining requests today, which may be negative."""

    def sum_charges(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, charged_requests())), lit(0))

    return least(
        limits.daily_budget - sum_charges(_created_on_same_day(now)),
        limits.run_budget - sum_charges(col("run_id") == run_id),
    )


def counts_toward_budget(run_id: str, now: datetime) -> Column:
    """Return a predicate for the ledger rows that count towards ``remaining_requests``."""
    return _created_on_same_day(now) | (col("run_id") == run_id)


def max_claimable_movies(remaining: int, limits: Limits) -> int:
    """Return how many movies the next batch may claim, rounded down to fully budgeted movies."""
    return min(max(remaining // REQUESTS_PER_MOVIE, 0), limits.batch_size)


def budget_balances(ledger: DataFrame, settings: Sequence[Limits]) -> DataFrame:
    """Compute charges, remaining requests and the movie limit for each run, day and setting."""
    charges = (
        ledger.withColumn("charge", charged_requests())
        .groupBy("run_id", to_date("created_at").alias("budget_day"))
        .agg(
            total("charge").alias("charge"),
            total("charge", is_unfinished()).alias("held"),
        )
    )
    daily_totals = charges.groupBy("budget_day").agg(
        F.sum("charge").alias("day_charged"), F.sum("held").alias("held_requests")
    )
    exploded_settings = inline(
        array(
            *(
                struct(*map(lit, (s.daily_budget, s.run_budget, s.batch_size)))
                for s in settings
            )
        ).cast(
            "array<struct<daily_budget: bigint, run_budget: bigint, batch_size: bigint>>"
        )
    )
    return (
        charges.withColumn(
            "run_charged", F.sum("charge").over(Window.partitionBy("run_id"))
        )
        .join(daily_totals, "budget_day")
        .select("*", exploded_settings)
        .selectExpr(
            "daily_budget",
            "run_budget",
            "run_id",
            "budget_day",
            "day_charged",
            "run_charged",
            "held_requests",
            "least(daily_budget - day_charged, run_budget - run_charged) AS remaining",
            f"least(greatest(remaining div {REQUESTS_PER_MOVIE}, 0), batch_size) AS movie_limit",
        )
    )


def plan_backlog(control: DataFrame, now: datetime, limits: Limits) -> DataFrame:
    """Assign each due movie a queue position, batch number and planned day within the budget.

    The plan starts tomorrow and assumes one run per day in which every movie needs both requests.
    """
    movies_per_day = min(limits.daily_budget, limits.run_budget) // REQUESTS_PER_MOVIE
    due_movies = control.filter(is_due(now)).select("source_movie_id", "source_title")
    days_ahead = expr(f"int((queue_position - 1) div {movies_per_day}) + 1")
    return running_totals(
        due_movies, ["source_movie_id"], {"queue_position": lit(1)}
    ).withColumns(
        {
            "batch_number": expr(f"(queue_position - 1) div {limits.batch_size} + 1"),
            "planned_day": date_add(to_date(lit(now)), days_ahead),
        }
    )


def _created_on_same_day(now: datetime) -> Column:
    return to_date("created_at") == to_date(lit(now))
