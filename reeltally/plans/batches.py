"""Fetch, stage and finalize claimed batches.

Each step selects batches by their ledger status and commits its progress, so it is safe to rerun
after a crash. A step processes all eligible batches unless restricted by ``batch_ids``. Batches
that need manual review are listed in ``batch_problems`` and keep their movies and reservations.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from reeltally import states
from reeltally.functions.conditions import is_unfinished
from reeltally.operators import batches
from reeltally.operators.claims import Claim, get_claimed_movies
from reeltally.operators.keyed import stack
from reeltally.operators.lookup import LookupService
from reeltally.session import materialize, temporary_scratch
from reeltally.sources import attempt_lines, tables
from reeltally.sources.batch_archive import BatchArchive
from reeltally.sources.warehouse import Warehouse, Write

NO_ATTEMPTS = "no_attempts"
REJECTED = "rejected"

BatchIds = Sequence[str] | None


def get_batch_archive(warehouse: Warehouse) -> BatchArchive:
    """Return the warehouse's archive of fetched batches."""
    base_archive = (
        get_batch_archive(warehouse.base)
        if warehouse.base and warehouse.inherit is None
        else None
    )
    return BatchArchive(
        warehouse.spark, warehouse.folder.uri("batch_archive"), base_archive
    )


@temporary_scratch()
def resume_batches(
    warehouse: Warehouse,
    service: LookupService,
    now: datetime,
    batch_ids: BatchIds = None,
) -> None:
    """Resume unfinished batches from their last completed step and load those that are valid."""
    stage_attempts(warehouse, fetch_batches(warehouse, service, now, batch_ids))
    finalize_batches(warehouse, now, batch_ids)


@temporary_scratch()
def complete_claim(
    warehouse: Warehouse, service: LookupService, claim: Claim, now: datetime
) -> None:
    """Fetch, stage and finalize a new batch that has no saved, staged or logged attempts.

    Performs the same commits and checks as ``resume_batches`` without scanning for earlier
    attempts. An invalid batch is left for ``resume_batches`` to report. The queue and ledger are
    coalesced to one partition, so they must be small or filtered to the run's working set.
    """
    batch = claim.as_row(warehouse.spark).selectExpr("*", "batch_id AS staged_batch_id")
    archive = get_batch_archive(warehouse)
    control = warehouse.read(tables.MOVIE_CONTROL).coalesce(1)
    _fetch_and_save(archive, service, get_claimed_movies(control, batch), now)
    parsed = attempt_lines.parse_lines(archive.lines(batch))
    attempts = materialize(parsed, "batch-lines").coalesce(1)
    usage = _aggregate_batch_usage(attempts).first()
    if usage is None or usage.faults:
        return
    ledger = warehouse.read(tables.FETCH_BATCHES).coalesce(1)
    warehouse.publish(
        "fetch", Write(tables.FETCH_BATCHES, batches.mark_ready(ledger, usage))
    )

    previously_staged = warehouse.read(tables.STAGED_ATTEMPTS)
    updated_ledger = batches.mark_loading(
        warehouse.read(tables.FETCH_BATCHES), usage, _generate_load_job_id()
    )
    warehouse.publish(
        "stage_attempts",
        warehouse.appending(tables.STAGED_ATTEMPTS, attempts),
        Write(tables.FETCH_BATCHES, updated_ledger),
    )

    ledger = warehouse.read(tables.FETCH_BATCHES)
    validation_result = batches.validate_batches(
        _filter_batches(ledger, [claim.batch_id]), attempts, control
    )
    if validation_result.filter("error IS NULL").isEmpty():
        return
    log_rows = attempts.withColumns(
        {"loaded_at": lit(now), "source_uri": lit(claim.file_uri)}
    )
    warehouse.publish(
        "finalize",
        warehouse.appending(tables.ATTEMPT_LOG, log_rows, few=True),
        Write(
            tables.MOVIE_CONTROL,
            batches.apply_batch_results(control, attempts, usage, now),
        ),
        Write(tables.FETCH_BATCHES, batches.mark_loaded(ledger, usage, now)),
        Write(tables.STAGED_ATTEMPTS, previously_staged),
    )


def fetch_batches(
    warehouse: Warehouse,
    service: LookupService,
    now: datetime,
    batch_ids: BatchIds = None,
) -> DataFrame:
    """Get attempts for ``CREATING`` and ``READY`` batches and mark those with attempts as ready.

    The service is called only for ``CREATING`` batches that are in neither the archive nor
    ``attempt_files``. The result is always read from the saved lines. It has ``staged_batch_id``,
    the attempt fields, and a ``replayed`` flag for rows from an earlier fetch.
    """
    ledger = warehouse.read(tables.FETCH_BATCHES)
    files = warehouse.read(tables.ATTEMPT_FILES)
    archive = get_batch_archive(warehouse)
    open_batches = materialize(
        _filter_batches(ledger, batch_ids)
        .filter(col("status").isin(states.CREATING, states.READY))
        .selectExpr(
            "batch_id", "batch_id AS staged_batch_id", "run_id", "file_uri", "status"
        )
        .join(files.selectExpr("file_uri", "true AS has_file"), "file_uri", "left")
        .hint("rebalance")
        .withColumn("archived", archive.is_saved("batch_id")),
        "open-batches",
    )
    batches_without_file = open_batches.filter("has_file IS NULL")
    batches_to_fetch = batches_without_file.filter(
        f"NOT archived AND status = '{states.CREATING}'"
    )
    movies = get_claimed_movies(warehouse.read(tables.MOVIE_CONTROL), batches_to_fetch)
    _fetch_and_save(archive, service, movies, now)

    file_contents = files.join(open_batches, "file_uri").select(
        "staged_batch_id", "file_text"
    )
    lines = stack(
        attempt_lines.split_lines(file_contents),
        archive.lines(batches_without_file.filter("archived")),
        archive.lines(batches_to_fetch).withColumn("is_new", lit(True)),
    ).selectExpr("staged_batch_id", "line", "is_new IS NULL AS replayed")
    parsed = materialize(attempt_lines.parse_lines(lines), "batch-lines")

    usage = _aggregate_batch_usage(parsed)
    diagnostics = _add_unknown_batches(
        _diagnose_missing_attempts(open_batches, usage), ledger, batch_ids
    )
    warehouse.publish(
        "fetch",
        Write(
            tables.FETCH_BATCHES, batches.mark_ready(ledger, usage.filter("faults = 0"))
        ),
        _build_batch_problems_write(warehouse, diagnostics, NO_ATTEMPTS, now),
    )
    return attempt_lines.filter_readable_lines(parsed, "staged_batch_id")


def stage_attempts(warehouse: Warehouse, attempts: DataFrame) -> None:
    """Replace the staged rows for the batches in ``attempts`` and mark those batches as loading."""
    staged_ids = attempts.select("staged_batch_id").distinct()
    other_attempts = warehouse.read(tables.STAGED_ATTEMPTS).join(
        staged_ids, "staged_batch_id", "left_anti"
    )
    ledger = batches.mark_loading(
        warehouse.read(tables.FETCH_BATCHES),
        staged_ids.toDF("batch_id"),
        _generate_load_job_id(),
    )
    warehouse.publish(
        "stage_attempts",
        Write(
            tables.STAGED_ATTEMPTS,
            other_attempts.unionByName(attempts.select(other_attempts.columns)),
        ),
        Write(tables.FETCH_BATCHES, ledger),
    )


@temporary_scratch()
def finalize_batches(
    warehouse: Warehouse, now: datetime, batch_ids: BatchIds = None
) -> None:
    """Publish valid loading batches, updating the log, queue and ledger in a single commit.

    A rejected batch keeps its staged rows and does not block the others.
    """
    validation_results = materialize(
        validate_staging(warehouse, batch_ids), "batch-verdicts"
    )
    valid_batches = validation_results.filter("error IS NULL")
    staged = warehouse.read(tables.STAGED_ATTEMPTS)
    valid_batch_ids = valid_batches.selectExpr("batch_id AS staged_batch_id")
    attempts = staged.join(valid_batch_ids, "staged_batch_id", "left_semi")
    control = batches.apply_batch_results(
        warehouse.read(tables.MOVIE_CONTROL), attempts, valid_batches, now
    )
    ledger = batches.mark_loaded(
        warehouse.read(tables.FETCH_BATCHES), valid_batches, now
    )
    warehouse.publish(
        "finalize",
        _build_attempt_log_write(
            warehouse, batches.get_staged_attempts(staged, valid_batches), now
        ),
        Write(tables.MOVIE_CONTROL, control),
        Write(tables.FETCH_BATCHES, ledger),
        Write(
            tables.STAGED_ATTEMPTS,
            staged.join(valid_batch_ids, "staged_batch_id", "left_anti"),
        ),
        _build_batch_problems_write(
            warehouse,
            validation_results.selectExpr("batch_id", "error AS detail"),
            REJECTED,
            now,
        ),
    )


@temporary_scratch()
def log_checked_attempts(warehouse: Warehouse, now: datetime) -> None:
    """Append attempts from valid batches to the log without updating the queue or ledger."""
    valid_batches = materialize(
        validate_staging(warehouse).filter("error IS NULL"), "batch-verdicts"
    )
    attempts = batches.get_staged_attempts(
        warehouse.read(tables.STAGED_ATTEMPTS), valid_batches
    )
    warehouse.publish(
        "log_attempts", _build_attempt_log_write(warehouse, attempts, now)
    )


def validate_staging(warehouse: Warehouse, batch_ids: BatchIds = None) -> DataFrame:
    """Return the validation result for each loading batch."""
    return batches.validate_batches(
        _filter_batches(warehouse.read(tables.FETCH_BATCHES), batch_ids),
        warehouse.read(tables.STAGED_ATTEMPTS),
        warehouse.read(tables.MOVIE_CONTROL),
    )


def release_stuck_movies(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Release movies no batch can finish and return the queue with a ``finding`` per claimed movie.

    Saved responses, staged rows and the ledger's counts and reservations are unchanged.
    """
    ledger = warehouse.read(tables.FETCH_BATCHES)
    unfinished = ledger.filter(is_unfinished())
    batches_with_responses = stack(
        unfinished.join(warehouse.read(tables.ATTEMPT_FILES), "file_uri", "left_semi"),
        unfinished.filter(get_batch_archive(warehouse).is_saved("batch_id")),
        warehouse.read(tables.STAGED_ATTEMPTS).selectExpr(
            "staged_batch_id AS batch_id"
        ),
    )
    queue = batches.free_stuck_movies(
        warehouse.read(tables.MOVIE_CONTROL), ledger, batches_with_responses, now
    )
    warehouse.publish("release", Write(tables.MOVIE_CONTROL, queue))
    return queue


def _fetch_and_save(
    archive: BatchArchive, service: LookupService, movies: DataFrame, now: datetime
) -> None:
    archive.save(
        service.fetch(movies, now).selectExpr("*", "batch_id AS staged_batch_id")
    )


def _aggregate_batch_usage(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy(col("staged_batch_id").alias("batch_id")).agg(
        *batches.usage_measures(), count("fault").alias("faults")
    )


def _generate_load_job_id() -> str:
    return f"job_{uuid.uuid4().hex}"


def _filter_batches(ledger: DataFrame, batch_ids: BatchIds) -> DataFrame:
    return (
        ledger
        if batch_ids is None
        else ledger.filter(col("batch_id").isin(list(batch_ids)))
    )


def _diagnose_missing_attempts(open_batches: DataFrame, usage: DataFrame) -> DataFrame:
    return open_batches.join(usage, "batch_id", "left").selectExpr(
        "batch_id",
        f"""CASE
            WHEN faults > 0 THEN 'The saved file is unreadable'
            WHEN requests_used > 0 THEN NULL
            WHEN has_file THEN 'The saved file is empty'
            WHEN status = '{states.READY}' THEN 'The saved file is missing'
            ELSE 'The batch holds no movies'
        END AS detail""",
    )


def _add_unknown_batches(
    diagnostics: DataFrame, ledger: DataFrame, batch_ids: BatchIds
) -> DataFrame:
    if not batch_ids:
        return diagnostics
    requested_ids = ledger.sparkSession.tvf.explode(lit(sorted(set(batch_ids)))).toDF(
        "batch_id"
    )
    unknown_ids = requested_ids.join(
        _filter_batches(ledger, batch_ids), "batch_id", "left_anti"
    )
    return diagnostics.unionByName(
        unknown_ids.withColumn("detail", lit("The batch is unknown"))
    )


def _build_attempt_log_write(
    warehouse: Warehouse, attempts: DataFrame, now: datetime
) -> Write:
    new_rows = batches.get_unlogged_attempts(
        attempts.withColumn("loaded_at", lit(now)),
        warehouse.read(tables.ATTEMPT_LOG),
        precedence=["batch_id"],
    )
    return warehouse.appending(tables.ATTEMPT_LOG, new_rows)


def _build_batch_problems_write(
    warehouse: Warehouse, diagnostics: DataFrame, problem: str, now: datetime
) -> Write:
    """Build a write that replaces each checked batch's problem. A null ``detail`` clears it."""
    other_problems = warehouse.read(tables.BATCH_PROBLEMS).join(
        diagnostics, "batch_id", "left_anti"
    )
    new_problems = diagnostics.filter("detail IS NOT NULL").withColumns(
        {"problem": lit(problem), "found_at": lit(now)}
    )
    return Write(tables.BATCH_PROBLEMS, other_problems.unionByName(new_problems))
