"""Streaming ingestion of revenue deliveries.

A delivery is validated as a unit, so it must arrive atomically. A CSV file already does. For
staged records, the ``revenue_deliveries`` manifest is streamed instead: the producer stages all of
a delivery's records before adding it to the manifest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.text import unless_missing
from reeltally.operators import revenue_merge
from reeltally.operators.keyed import stack
from reeltally.plans.ingest import Deliveries, Merge, merge_staged_files, stage_files
from reeltally.plans.registration import merge_and_register_each, register_movies
from reeltally.sources import tables
from reeltally.sources.revenue_csv import parse_csv_texts
from reeltally.sources.warehouse import Warehouse, Write
from reeltally.streaming.runner import start

DAILY_TOTALS = tables.Table(
    "daily_revenue_totals",
    """revenue_date date NOT NULL, row_count bigint, total_revenue decimal(38,9),
    missing_distributor_count bigint, missing_theaters_count bigint,
    negative_revenue_count bigint""",
    key=("revenue_date",),
)


def start_revenue_ingest(
    warehouse: Warehouse, manifest: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge deliveries as they arrive, registering movies after each accepted delivery.

    ``delivery_log`` records every validation result, and ``movie_registrations`` records which
    delivery introduced each new key.
    """

    def write_batch(manifest_batch: DataFrame) -> None:
        deliveries = Deliveries.of_runs(
            manifest_batch, warehouse.read(tables.REVENUE_STAGING)
        )
        merge_and_register_each(warehouse, deliveries)

    return start(manifest, warehouse, "revenue_ingest", write_batch, every)


def start_file_ingest(
    warehouse: Warehouse, uploads: DataFrame, run_id: str, every: str | None = None
) -> StreamingQuery:
    """Merge incoming CSV files, validating each independently, then register their movies."""

    def write_batch(files: DataFrame) -> None:
        stage_files(warehouse, run_id, parse_csv_texts(files))
        merge_staged_files(warehouse, run_id)
        register_movies(warehouse)

    return start(uploads, warehouse, "file_ingest", write_batch, every)


def start_daily_totals(
    warehouse: Warehouse, manifest: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge deliveries as they arrive and incrementally update ``daily_revenue_totals``.

    The full revenue table is aggregated once. After that, each correction subtracts the old row and
    adds the new one in the same commit as the merge. This must be the revenue table's only writer.
    """
    if not warehouse.has(DAILY_TOTALS):
        initial_totals = _aggregate_daily_totals(warehouse.read(tables.BRONZE_REVENUE))
        warehouse.publish("open_daily_totals", Write(DAILY_TOTALS, initial_totals))

    def write_batch(manifest_batch: DataFrame) -> None:
        deliveries = Deliveries.of_runs(
            manifest_batch, warehouse.read(tables.REVENUE_STAGING)
        )
        merge = Merge.prepare(warehouse, deliveries)
        totals = (
            stack(
                warehouse.read(DAILY_TOTALS),
                _aggregate_daily_totals(
                    revenue_merge.rows_before(merge.changes), sign=-1
                ),
                _aggregate_daily_totals(revenue_merge.rows_after(merge.changes)),
            )
            .groupBy("revenue_date")
            .agg(*(F.sum(name).alias(name) for name in DAILY_TOTALS.columns[1:]))
            .filter("row_count > 0")
        )
        warehouse.publish("merge", *merge.writes(), Write(DAILY_TOTALS, totals))

    return start(manifest, warehouse, "daily_totals", write_batch, every)


def _aggregate_daily_totals(revenue: DataFrame, sign: int = 1) -> DataFrame:
    measures = (
        count("*"),
        F.sum("revenue"),
        count_if(isnull(unless_missing("distributor"))),
        count_if(isnull("theaters")),
        count_if(col("revenue") < 0),
    )
    signed_measures = (measure if sign > 0 else -measure for measure in measures)
    return (
        revenue.groupBy("revenue_date")
        .agg(*signed_measures)
        .toDF(*DAILY_TOTALS.columns)
    )
