"""The run audit: one row per run, written when it starts and updated when it ends."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from reeltally import states
from reeltally.sources.tables import INGEST_RUNS, STAGING_PREFIX


def start_audit_rows(runs: DataFrame) -> DataFrame:
    """Build the initial audit row for each run from its ``run_id`` and ``started_at``."""
    return runs.selectExpr(
        "run_id",
        f"concat('{STAGING_PREFIX}', run_id) AS source_table",
        f"'{states.RUNNING}' AS status",
        "started_at",
        "timestamp(NULL) AS finished_at",
        "string(NULL) AS last_error",
    )


def finalize_audit_rows(
    runs: DataFrame, control: DataFrame, now: datetime
) -> DataFrame:
    """Finalize audit rows as failed if ``last_error`` is set, otherwise as partial or succeeded.

    A run is partial if any movie is awaiting a lookup or claimed by a batch. Movies that were not
    found or need manual review are excluded, since no later run would change them.
    """
    pending_movies = control.filter(
        col("status").isin(*states.WAITING_STATUSES, states.IN_PROGRESS)
    )
    status = (
        when(isnotnull("last_error"), states.FAILED)
        .when(pending_movies.exists(), states.PARTIAL)
        .otherwise(states.SUCCEEDED)
    )
    finished_runs = runs.withColumns({"status": status, "finished_at": lit(now)})
    return finished_runs.select(INGEST_RUNS.columns)
