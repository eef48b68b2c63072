"""Run the daily pipeline from file ingestion to reporting, recording an audit row per run."""

import json
import logging
from datetime import datetime
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reeltally.operators import runs
from reeltally.operators.deliveries import check_deliveries
from reeltally.operators.lookup import LookupService, RecordedResponses
from reeltally.operators.responses import REDACTED
from reeltally.plans import ingest
from reeltally.plans.enrichment import enrich
from reeltally.plans.marts import build_marts
from reeltally.plans.registration import register_movies
from reeltally.session import materialize, temporary_scratch
from reeltally.settings import (
    DEFAULT_LIMITS,
    Limits,
    validate_run_id,
    get_session_credential,
)
from reeltally.sources import tables
from reeltally.sources.warehouse import Warehouse, Write, empty

logger = logging.getLogger(__name__)

STATE_TABLES = (
    tables.BRONZE_REVENUE,
    tables.ATTEMPT_LOG,
    tables.MOVIE_CONTROL,
    tables.FETCH_BATCHES,
)


class KeyCollisionError(RuntimeError):
    """Raised when two movies hash to the same key. See the ``key_collisions`` table for details."""

    def __init__(self):
        super().__init__(
            "Movie ID hash collision: different source identities share the same ID"
        )


def run_daily(
    spark: SparkSession,
    run_id: str,
    now: datetime,
    input_dir: str | None,
    output_dir: str,
    service: LookupService | None = None,
    limits: Limits = DEFAULT_LIMITS,
    inbox: str | DataFrame | None = None,
) -> Warehouse:
    """Run the daily job on the warehouse in ``output_dir``, creating it if needed.

    Missing tables are read from ``input_dir``. If ``service`` is omitted, movies are looked up in
    ``lookup_responses``. ``inbox`` is a directory of CSV files, or a DataFrame of uploads, to read
    instead of ``revenue_files``.
    """
    base_warehouse = Warehouse.existing(spark, input_dir) if input_dir else None
    warehouse = Warehouse(spark, output_dir, base_warehouse)
    service = service or load_recorded_responses(
        warehouse, get_session_credential(spark)
    )
    run_steps(warehouse, service, run_id, now, limits, inbox)
    return warehouse


def load_recorded_responses(warehouse: Warehouse, credential: str) -> RecordedResponses:
    """Build a replay service from ``lookup_responses``, which must exist or all lookups fail."""
    if not warehouse.has(tables.LOOKUP_RESPONSES):
        raise ValueError(
            f"There is neither a live service nor {tables.LOOKUP_RESPONSES.name}"
        )
    return RecordedResponses(warehouse.read(tables.LOOKUP_RESPONSES), credential)


def run_steps(
    warehouse: Warehouse,
    service: LookupService,
    run_id: str,
    now: datetime,
    limits: Limits = DEFAULT_LIMITS,
    inbox: str | DataFrame | None = None,
) -> None:
    """Ingest, enrich and rebuild the marts. Reusing a ``run_id`` resumes an interrupted run.

    Rejected files, an exhausted budget and quota or API key errors do not fail the run. Key
    collisions and all other errors are stored in the audit row as redacted JSON and re-raised.
    """
    warehouse.author = validate_run_id(run_id)
    _record_start(warehouse, run_id, now)
    try:
        if not ingest_files(warehouse, run_id, inbox):
            raise KeyCollisionError
        enrich(warehouse, service, run_id, now, limits)
        build_marts(warehouse)
    except Exception as error:
        _record_end(warehouse, run_id, now, _serialize_error(error, service.credential))
        raise
    _record_end(warehouse, run_id, now)


@temporary_scratch()
def ingest_files(
    warehouse: Warehouse, run_id: str, inbox: str | DataFrame | None = None
) -> bool:
    """Stage and merge uploaded files and register movies, skipping steps the run has completed.

    Returns ``False`` if registration was rejected.
    """
    warehouse.author = run_id
    if should_run := warehouse.last_author("stage_files") != run_id:
        ingest.stage_files(
            warehouse, run_id, ingest.read_pending_uploads(warehouse, inbox)
        )
    if should_run := should_run or warehouse.last_author("merge") != run_id:
        ingest.merge_staged_files(warehouse, run_id)
    if should_run or warehouse.last_author("register") != run_id:
        return register_movies(warehouse)
    return True


@temporary_scratch()
def audit_deliveries(
    warehouse: Warehouse, deliveries: ingest.Deliveries, now: datetime
) -> None:
    """Create an audit row for each staged delivery's run, unless one already exists.

    If a delivery is rejected, its run is marked as failed with the rejection reason as the error.
    """
    unaudited = deliveries.manifest.join(
        warehouse.read(tables.INGEST_RUNS), "run_id", "left_anti"
    )
    started_runs = runs.start_audit_rows(
        unaudited.withColumnRenamed("delivered_at", "started_at")
    )
    warehouse.publish(
        "start_run", warehouse.appending(tables.INGEST_RUNS, started_runs)
    )

    validation_results = check_deliveries(unaudited, deliveries.records)
    errors = materialize(
        validation_results.selectExpr("run_id", "error AS last_error"), "verdicts"
    )
    _publish_finished_runs(
        warehouse, started_runs.drop("last_error").join(errors, "run_id"), now
    )


def _serialize_error(error: Exception, credential: str) -> str:
    message = str(error)
    for credential_variant in (
        credential,
        quote_plus(credential),
        repr(credential)[1:-1],
    ):
        message = message.replace(credential_variant, REDACTED)
    return json.dumps({"type": type(error).__name__, "message": message})


def _record_start(warehouse: Warehouse, run_id: str, now: datetime) -> None:
    """Mark the run as running, keeping its original start time, and create missing state tables."""
    started_at = coalesce(F.min("started_at"), lit(now)).alias("started_at")
    run = _get_audit_row(warehouse, run_id).agg(lit(run_id).alias("run_id"), started_at)
    other_runs = warehouse.read(tables.INGEST_RUNS).filter(col("run_id") != run_id)
    missing_tables = [table for table in STATE_TABLES if not warehouse.has(table)]
    warehouse.publish(
        "start_run",
        Write(tables.INGEST_RUNS, other_runs.unionByName(runs.start_audit_rows(run))),
        *(Write(table, empty(warehouse.spark, table)) for table in missing_tables),
    )
    logger.info("Run %s has started", run_id)


def _record_end(
    warehouse: Warehouse, run_id: str, now: datetime, error: str | None = None
) -> None:
    run = _get_audit_row(warehouse, run_id).withColumn(
        "last_error", lit(error).cast("string")
    )
    _publish_finished_runs(warehouse, run, now)


def _publish_finished_runs(
    warehouse: Warehouse, finished_runs: DataFrame, now: datetime
) -> None:
    audit_rows = runs.finalize_audit_rows(
        finished_runs, warehouse.read(tables.MOVIE_CONTROL), now
    )
    warehouse.publish("end_run", warehouse.upserting(tables.INGEST_RUNS, audit_rows))


def _get_audit_row(warehouse: Warehouse, run_id: str) -> DataFrame:
    return warehouse.read(tables.INGEST_RUNS).filter(col("run_id") == run_id)
