"""Queries for end-to-end runs of the daily job and their audit records."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get_json_object, lit

from reeltally import states
from reeltally.analytics.audits import summarize_attempts_by_batch
from reeltally.functions.measures import total
from reeltally.operators.keyed import stack
from reeltally.operators.lookup import RecordedResponses
from reeltally.operators.marts import build_movie_labels, display_title
from reeltally.plans import daily
from reeltally.plans.ingest import Deliveries
from reeltally.plans.marts import Marts
from reeltally.queries.snapshot import (
    AS_OF,
    RUN_ID,
    credential,
    open_tables,
    load_recorded_service,
    create_working_copy,
)
from reeltally.session import create_scratch_folder
from reeltally.sources import tables
from reeltally.sources.warehouse import Warehouse


def daily_run(
    spark: SparkSession, data_dir: str, *, run_id: str = RUN_ID, now: datetime = AS_OF
) -> DataFrame:
    """Run the daily job and return each reported movie's resulting revenue and lookup status.

    Every row includes the run status, plus the error message if the run failed on a key collision.
    """
    output_dir = create_scratch_folder(spark, "warehouse").root
    service = load_recorded_service(open_tables(spark, data_dir))
    warehouse = _run_and_get_warehouse(
        spark, run_id, now, data_dir, output_dir, service=service
    )
    status, error = _get_run_outcome(warehouse, run_id)
    queue_df = warehouse.read(tables.MOVIE_CONTROL).selectExpr(
        "source_movie_id AS movie_key", "status AS fetch_status", "attempt_count"
    )
    return (
        _build_movie_report(warehouse, status)
        .join(queue_df, "movie_key", "left")
        .withColumns(
            {"run_status": lit(status), "run_error": lit(error).cast("string")}
        )
    )


def consecutive_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    next_uploads: DataFrame,
    next_responses: DataFrame,
    next_time: datetime,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run the daily job twice against the same warehouse, as ``run_1`` and then ``run_2``.

    Return each queued movie with its request count per run, its revenue, and the number of
    revenue rows written by the second run (``changed_rows``).
    """
    output_dir = create_scratch_folder(spark, "warehouse").root
    service = load_recorded_service(open_tables(spark, data_dir))
    _run_and_get_warehouse(spark, "run_1", now, data_dir, output_dir, service=service)
    service = RecordedResponses(next_responses, credential(spark))
    warehouse = _run_and_get_warehouse(
        spark,
        "run_2",
        next_time,
        data_dir,
        output_dir,
        service=service,
        inbox=next_uploads,
    )

    status, _ = _get_run_outcome(warehouse, "run_2")
    combined_df = stack(
        warehouse.read(tables.ATTEMPT_LOG).select("source_movie_id", "run_id"),
        warehouse.read(tables.BRONZE_REVENUE).selectExpr(
            "source_movie_id", "run_id AS changed_by"
        ),
        _build_movie_report(warehouse, status).withColumnRenamed(
            "movie_key", "source_movie_id"
        ),
    )
    movie_metrics_df = combined_df.groupBy("source_movie_id").agg(
        *(expr(f"count_if(run_id = 'run_{n}') AS run_{n}_requests") for n in (1, 2)),
        *(F.max(name).alias(name) for name in ("movie_title", "imdb_id", "row_count")),
        total("total_revenue").alias("total_revenue"),
        expr("count_if(changed_by = 'run_2') AS changed_rows"),
    )
    return (
        warehouse.read(tables.MOVIE_CONTROL)
        .select("source_movie_id", "status", "attempt_count", "next_retry_at")
        .join(movie_metrics_df, "source_movie_id", "left")
        .fillna(0)
        .withColumn("run_status", lit(status))
    )


def summarize_run_batches(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Join a run's fetch batches to their per-batch attempt log summaries."""
    batches_df = warehouse.read(tables.FETCH_BATCHES).filter(col("run_id") == run_id)
    attempts_df = warehouse.read(tables.ATTEMPT_LOG).join(
        batches_df, "batch_id", "left_semi"
    )
    return (
        batches_df.select(
            "batch_id", "status", "reserved_requests", "requests_used", "stop_requested"
        )
        .join(summarize_attempts_by_batch(attempts_df), "batch_id", "left")
        .fillna(0)
    )


def first_run_bootstrap(
    spark: SparkSession, data_dir: str, *, run_id: str = RUN_ID, now: datetime = AS_OF
) -> DataFrame:
    """Run the daily job on the uploads with no prior state and return the lookup queue."""
    warehouse = create_working_copy(spark, data_dir, only=[tables.REVENUE_FILES])
    with suppress(daily.KeyCollisionError):
        daily.run_steps(warehouse, load_recorded_service(warehouse.base), run_id, now)
    revenue_df = _revenue_by_movie(Marts(warehouse)).withColumnRenamed(
        "movie_key", "source_movie_id"
    )
    return (
        warehouse.read(tables.MOVIE_CONTROL)
        .select(
            "source_movie_id",
            "source_title",
            "first_revenue_date",
            "first_distributor",
            "estimated_release_year",
            "status",
            "attempt_count",
            "matched_imdb_id",
        )
        .join(revenue_df, "source_movie_id", "left")
    )


def record_run_status(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Record the start and end of each pending delivery's run and return the audit table."""
    warehouse = create_working_copy(spark, data_dir)
    daily.audit_deliveries(warehouse, Deliveries.waiting_in(warehouse), now)
    return warehouse.read(tables.INGEST_RUNS)


def _run_and_get_warehouse(
    spark: SparkSession,
    run_id: str,
    now: datetime,
    data_dir: str,
    output_dir: str,
    **options,
) -> Warehouse:
    """Run the daily job and return its output warehouse, even if it fails on a key collision."""
    with suppress(daily.KeyCollisionError):
        daily.run_daily(spark, run_id, now, data_dir, output_dir, **options)
    return Warehouse(spark, output_dir, open_tables(spark, data_dir))


def _get_run_outcome(warehouse: Warehouse, run_id: str) -> tuple[str, str | None]:
    run_df = warehouse.read(tables.INGEST_RUNS).filter(col("run_id") == run_id)
    return run_df.select("status", get_json_object("last_error", "$.message")).first()


def _build_movie_report(warehouse: Warehouse, run_status: str) -> DataFrame:
    """Return labels and totals per movie, deriving the marts if a failed run did not build them."""
    if run_status == states.FAILED:
        tmp_dir = create_scratch_folder(warehouse.spark, "raw-tables").root
        warehouse = Warehouse(
            warehouse.spark, tmp_dir, base=warehouse, inherit=daily.STATE_TABLES
        )
    marts = Marts(warehouse)
    labels_df = build_movie_labels(marts[tables.SOURCE_TITLES], marts[tables.DIM_MOVIE])
    enriched_df = _revenue_by_movie(marts).join(labels_df, "movie_key", "left")
    return enriched_df.select(
        "movie_key",
        display_title().alias("movie_title"),
        "imdb_id",
        "row_count",
        "total_revenue",
    )


def _revenue_by_movie(marts: Marts) -> DataFrame:
    return (
        marts[tables.FACT_DAILY_REVENUE]
        .groupBy("movie_key")
        .agg(count("*").alias("row_count"), F.sum("revenue").alias("total_revenue"))
    )
