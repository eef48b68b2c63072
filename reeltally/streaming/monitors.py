"""Streaming monitors for enrichment: request usage, service outages and overdue batches.

Each monitor stores aggregates per time window rather than individual attempts, so state grows with
elapsed time instead of event volume, and late attempts still update the correct window.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lag,
    pmod,
    struct,
    to_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reeltally import states
from reeltally.functions.conditions import is_fatal
from reeltally.operators.keyed import stack, upsert
from reeltally.settings import DEFAULT_LIMITS, Limits
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import Warehouse, Write
from reeltally.streaming.runner import start, change_weight

REQUEST_USAGE = Table(
    "request_usage",
    """request_day date NOT NULL, requests bigint, succeeded bigint, not_found bigint,
    needs_review bigint, transient_errors bigint, fatal_errors bigint, budget_left bigint""",
    key=("request_day",),
)
SERVICE_OUTAGES = Table(
    "service_outages",
    """run_id string NOT NULL, first_failure_at timestamp, last_failure_at timestamp,
    failures bigint, fatal_failures bigint""",
    key=("run_id", "first_failure_at"),
)
FAILURE_SPANS = Table(
    "failure_spans",
    f"{SERVICE_OUTAGES.ddl}, span bigint NOT NULL",
    key=("run_id", "span"),
)
OVERDUE_BATCHES = Table(
    "overdue_batches",
    """batch_id string NOT NULL, run_id string, created_at timestamp, reserved_requests bigint,
    deadline timestamp""",
    key=("batch_id",),
)
UNANSWERED_CLAIMS = Table("unanswered_claims", OVERDUE_BATCHES.ddl, key=("batch_id",))
PUBLICATION_SPANS = Table(
    "publication_spans",
    "batch_id string NOT NULL, span bigint NOT NULL, first_at timestamp, last_at timestamp",
    key=("batch_id", "span"),
)

OUTAGE_GAP = timedelta(minutes=5)
OUTAGE_MIN_FAILURES = 3
PUBLICATION_ALLOWANCE = timedelta(hours=1)


def start_request_usage(
    warehouse: Warehouse,
    log: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``request_usage``: request counts by outcome and remaining budget per UTC day."""
    outcomes = {
        "succeeded": states.SUCCEEDED,
        "not_found": states.NOT_FOUND,
        "needs_review": states.NEEDS_REVIEW,
        "transient_errors": states.RETRY_PENDING,
    }
    usage = (
        log.filter(isnotnull("requested_at"))
        .groupBy(to_date("requested_at").alias("request_day"))
        .agg(
            F.sum(change_weight(log)).alias("requests"),
            *(
                _count(log, col("outcome") == state).alias(name)
                for name, state in outcomes.items()
            ),
            _count(log, is_fatal()).alias("fatal_errors"),
        )
        .withColumn("budget_left", limits.daily_budget - col("requests"))
    )

    def write_batch(daily_usage: DataFrame) -> None:
        warehouse.publish(
            "count_requests", warehouse.upserting(REQUEST_USAGE, daily_usage)
        )

    return start(usage, warehouse, "request_usage", write_batch, every)


def start_outage_watch(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``service_outages`` by sessionizing each run's failed requests.

    Failures are counted in tumbling windows as long as the session gap, so all failures in a window
    share a session. Sessions are built by merging windows, and a late failure can merge two sessions.
    """
    is_failure = is_fatal() | (col("outcome") == states.RETRY_PENDING)
    failure_windows = (
        log.filter(isnotnull("requested_at") & is_failure)
        .groupBy("run_id", _window_start_micros("requested_at", OUTAGE_GAP))
        .agg(
            F.min("requested_at").alias("first_failure_at"),
            F.max("requested_at").alias("last_failure_at"),
            F.sum(change_weight(log)).alias("failures"),
            _count(log, is_fatal()).alias("fatal_failures"),
        )
    )

    def write_batch(updates: DataFrame) -> None:
        windows = upsert(warehouse.read(FAILURE_SPANS), updates, FAILURE_SPANS.key)
        warehouse.publish(
            "find_outages",
            Write(FAILURE_SPANS, windows),
            Write(SERVICE_OUTAGES, _sessionize_outages(windows)),
        )

    return start(failure_windows, warehouse, "outage_watch", write_batch, every)


def start_overdue_monitor(
    warehouse: Warehouse,
    ledger: DataFrame,
    log: DataFrame,
    clock: Callable[[], datetime],
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``overdue_batches``: claims that passed their deadline with no attempt published.

    An alert is retracted if an on-time publication arrives later, so the result does not depend on
    which stream is ahead. Call ``raise_overdue_alerts`` to refresh alerts while the streams are idle.
    """
    claims = ledger.filter("reserved_requests > 0").select(
        "batch_id",
        struct(
            "run_id",
            "created_at",
            "reserved_requests",
            (col("created_at") + PUBLICATION_ALLOWANCE).alias("deadline"),
        ).alias("claim"),
        change_weight(ledger),
    )
    publications = log.select(
        "batch_id",
        _window_start_micros("loaded_at", PUBLICATION_ALLOWANCE),
        col("loaded_at").alias("first_at"),
        col("loaded_at").alias("last_at"),
        change_weight(log),
    )
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]

    def write_batch(events: DataFrame) -> None:
        windows = (
            stack(warehouse.read(PUBLICATION_SPANS), events.filter("claim IS NULL"))
            .groupBy(*PUBLICATION_SPANS.key)
            .agg(*time_bounds)
        )
        pending_claims = upsert(
            warehouse.read(UNANSWERED_CLAIMS),
            events.filter("claim IS NOT NULL").select("batch_id", "claim.*"),
            UNANSWERED_CLAIMS.key,
        )
        # The allowed interval is one window long, so it cannot fit strictly inside first_at..last_at.
        published_on_time = expr(
            """batch_id = published_id AND (first_at BETWEEN created_at AND deadline
            OR last_at BETWEEN created_at AND deadline)"""
        )
        unmatched_claims = pending_claims.join(
            windows.withColumnRenamed("batch_id", "published_id"),
            published_on_time,
            "left_anti",
        )
        warehouse.publish(
            "watch_claims",
            Write(PUBLICATION_SPANS, windows),
            Write(UNANSWERED_CLAIMS, unmatched_claims),
            _build_overdue_alerts_write(unmatched_claims, clock()),
        )

    return start(
        stack(claims, publications),
        warehouse,
        "overdue_watch",
        write_batch,
        every,
        condense=lambda events: events.groupBy("batch_id", "claim", "span").agg(
            *time_bounds
        ),
    )


def raise_overdue_alerts(warehouse: Warehouse, now: datetime) -> None:
    """Refresh ``overdue_batches`` as of ``now`` from the claims the monitor has processed."""
    with warehouse.turn:
        warehouse.publish(
            "watch_claims",
            _build_overdue_alerts_write(warehouse.read(UNANSWERED_CLAIMS), now),
        )


def _build_overdue_alerts_write(unmatched_claims: DataFrame, now: datetime) -> Write:
    return Write(OVERDUE_BATCHES, unmatched_claims.filter(col("deadline") <= now))


def _count(stream: DataFrame, condition: Column) -> Column:
    return F.sum(when(condition, change_weight(stream)).otherwise(0))


def _window_start_micros(timestamp_col: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp, in epoch microseconds."""
    micros = unix_micros(timestamp_col)
    return (micros - pmod(micros, duration // timedelta(microseconds=1))).alias("span")


def _sessionize_outages(failure_windows: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("run_id").orderBy("span")
    gap = col("first_failure_at") - lag("last_failure_at").over(window_spec)
    return (
        failure_windows.withColumn("begins", gap >= OUTAGE_GAP)
        .withColumn("spell", count_if("begins").over(window_spec))
        .groupBy("run_id", "spell")
        .agg(
            F.min("first_failure_at").alias("first_failure_at"),
            F.max("last_failure_at").alias("last_failure_at"),
            F.sum("failures").alias("failures"),
            F.sum("fatal_failures").alias("fatal_failures"),
        )
        .filter(col("failures") >= OUTAGE_MIN_FAILURES)
    )
