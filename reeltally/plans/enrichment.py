"""Enrich movies in batches until the queue or budget is exhausted or the service denies access."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    regexp_extract,
    when,
)

from reeltally.functions.conditions import is_due, is_unfinished
from reeltally.operators.budget import (
    max_claimable_movies,
    counts_toward_budget,
    remaining_requests,
)
from reeltally.operators.claims import (
    Claim,
    mark_claimed,
    get_next_due_movies,
    reserve_requests,
)
from reeltally.operators.lookup import LookupService
from reeltally.plans.batches import get_batch_archive, complete_claim, resume_batches
from reeltally.session import fits_broadcast
from reeltally.settings import DEFAULT_LIMITS, Limits, validate_run_id
from reeltally.sources import tables
from reeltally.sources.warehouse import Warehouse, Write


class StuckBatchesError(RuntimeError):
    """Raised when batches from the current run cannot be published."""


def batch_prefix(run_id: str) -> str:
    """Return a run's batch id prefix. Each id appends a batch number, starting at 1."""
    return f"fetch_{validate_run_id(run_id)}_"


def enrich(
    warehouse: Warehouse,
    service: LookupService,
    run_id: str,
    now: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Look up due movies in batches until a claim is empty or a quota or API key error occurs.

    Each batch is claimed only after the previous one is published, so no commit exceeds the budget.
    Progress is read from the ledger, so calling this again after a crash resumes the run.
    Unfinished batches from other runs are skipped, and their reservations still count as usage.
    """
    progress = _get_run_progress(
        warehouse.read(tables.FETCH_BATCHES), run_id, now, limits
    )
    if _is_run_complete(progress):
        return
    archive = get_batch_archive(warehouse)
    last_recorded_number = _get_last_batch_number(warehouse, run_id)
    with _working_set(warehouse, run_id, now, limits, progress.unfinished):
        while not _is_run_complete(progress):
            ids_to_resume = progress.unfinished
            if ids_to_resume:
                resume_batches(warehouse, service, now, ids_to_resume)
            else:
                batch_id = f"{batch_prefix(run_id)}{progress.last_number + 1}"
                batch_size = max_claimable_movies(progress.remaining, limits)
                claim = _claim_movies(warehouse, run_id, batch_id, batch_size, now)
                is_new = (
                    progress.last_number >= last_recorded_number
                    and not archive.has(batch_id)
                )
                if claim.movies and is_new:
                    complete_claim(warehouse, service, claim, now)
            ledger = warehouse.read(tables.FETCH_BATCHES).coalesce(1)
            progress = _get_run_progress(ledger, run_id, now, limits)
            if ids_to_resume and progress.unfinished:
                stuck_ids = ", ".join(progress.unfinished)
                raise StuckBatchesError(
                    f"{stuck_ids}: see the table {tables.BATCH_PROBLEMS.name}"
                )


def claim_batch(
    warehouse: Warehouse,
    run_id: str,
    batch_id: str,
    now: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> None:
    """Claim one batch of due movies within the budget. Does nothing if the batch id exists."""
    remaining_budget, existing_count = (
        warehouse.read(tables.FETCH_BATCHES)
        .agg(
            remaining_requests(validate_run_id(run_id), now, limits),
            count_if(col("batch_id") == batch_id),
        )
        .first()
    )
    if not existing_count:
        _claim_movies(
            warehouse,
            run_id,
            batch_id,
            max_claimable_movies(remaining_budget, limits),
            now,
        )


def get_claimed_movies(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return a run's claimed movies with their batch number, request count and current state."""
    in_run = col("run_id") == run_id
    member_key = list(tables.BATCH_MEMBERS.key)
    request_counts = (
        warehouse.read(tables.ATTEMPT_LOG).filter(in_run).groupBy(member_key).count()
    )
    return (
        warehouse.read(tables.BATCH_MEMBERS)
        .filter(in_run)
        .join(warehouse.read(tables.MOVIE_CONTROL), "source_movie_id")
        .join(request_counts, member_key, "left")
        .select(
            "source_movie_id",
            _batch_number(run_id).alias("batch_number"),
            coalesce("count", lit(0)).alias("requests"),
            "status",
            "attempt_count",
            "matched_imdb_id",
            "next_retry_at",
        )
    )


@contextmanager
def _working_set(
    warehouse: Warehouse,
    run_id: str,
    now: datetime,
    limits: Limits,
    unfinished_ids: list[str],
) -> Iterator[None]:
    """Filter large state tables to the run's working set, which is bounded by its budget.

    Each table is then rewritten once per run, regardless of the number of batches.
    """

    def belongs_to_run(batch_id_column: str) -> Column:
        return col(batch_id_column).startswith(batch_prefix(run_id)) | col(
            batch_id_column
        ).isin(unfinished_ids)

    def is_claimable() -> Column:
        due_movies = get_next_due_movies(
            warehouse.read(tables.MOVIE_CONTROL), now, limits.run_budget
        )
        (max_movie_id,) = due_movies.agg(F.max("source_movie_id")).first()
        return is_due(now) & (col("source_movie_id") <= max_movie_id)

    filter_builders = {
        tables.MOVIE_CONTROL: lambda: belongs_to_run("active_batch_id")
        | is_claimable(),
        tables.FETCH_BATCHES: lambda: belongs_to_run("batch_id")
        | counts_toward_budget(run_id, now),
        tables.STAGED_ATTEMPTS: lambda: belongs_to_run("staged_batch_id"),
    }
    with ExitStack() as exit_stack:
        for table, build_filter in filter_builders.items():
            if not fits_broadcast(warehouse.read(table)):
                exit_stack.enter_context(warehouse.focused(table, build_filter()))
        yield


def _is_run_complete(progress: Row) -> bool:
    return bool(progress.closed) and not progress.unfinished


def _batch_number(run_id: str) -> Column:
    return regexp_extract("batch_id", rf"\A{batch_prefix(run_id)}(\d+)\z", 1).try_cast(
        "bigint"
    )


def _get_run_progress(
    ledger: DataFrame, run_id: str, now: datetime, limits: Limits
) -> Row:
    in_run = col("run_id") == run_id
    is_final_batch = expr("stop_requested OR reserved_requests = 0")
    return ledger.agg(
        remaining_requests(run_id, now, limits).alias("remaining"),
        coalesce(F.max(_batch_number(run_id)), lit(0)).alias("last_number"),
        collect_list(when(in_run & is_unfinished(), col("batch_id"))).alias(
            "unfinished"
        ),
        bool_or(in_run & is_final_batch).alias("closed"),
    ).first()


def _get_last_batch_number(warehouse: Warehouse, run_id: str) -> int:
    """Return the run's highest logged or staged batch number. Later batches skip those scans."""
    staged_ids = warehouse.read(tables.STAGED_ATTEMPTS).select("staged_batch_id")
    recorded_ids = (
        warehouse.read(tables.ATTEMPT_LOG).select("batch_id").union(staged_ids)
    )
    run_batch_ids = recorded_ids.filter(
        col("batch_id").startswith(batch_prefix(run_id))
    )
    return run_batch_ids.agg(F.max(_batch_number(run_id))).first()[0] or 0


def _claim_movies(
    warehouse: Warehouse, run_id: str, batch_id: str, batch_size: int, now: datetime
) -> Claim:
    ledger = warehouse.read(tables.FETCH_BATCHES)
    control = warehouse.read(tables.MOVIE_CONTROL)
    movie_ids = get_next_due_movies(control, now, batch_size).select("source_movie_id")
    claim_stats = movie_ids.selectExpr("count(*)", "max(source_movie_id)").first()
    claim = Claim(
        batch_id, run_id, get_batch_archive(warehouse).uri(batch_id), *claim_stats
    )

    writes = [Write(tables.FETCH_BATCHES, reserve_requests(ledger, claim, now))]
    if claim.movies:
        members = movie_ids.withColumns(
            {"batch_id": lit(batch_id), "run_id": lit(run_id)}
        )
        writes += [
            Write(tables.MOVIE_CONTROL, mark_claimed(control, claim, now)),
            warehouse.appending(tables.BATCH_MEMBERS, members),
        ]
    warehouse.publish("claim", *writes)
    return claim
