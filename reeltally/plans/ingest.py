"""Revenue ingestion: from CSV files to staging, and from staging to the revenue table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from reeltally.operators import revenue_merge
from reeltally.operators.deliveries import (
    UNREADABLE,
    check_deliveries,
    count_quarantined_records,
    add_quarantine_reasons,
)
from reeltally.operators.keyed import split_by_keys
from reeltally.operators.title_summaries import extract_title_deltas
from reeltally.session import fits_broadcast, materialize, temporary_scratch
from reeltally.sources import tables
from reeltally.sources.revenue_csv import CsvLoad, parse_csv_texts, read_csv_files
from reeltally.sources.warehouse import Warehouse, Write

logger = logging.getLogger(__name__)

_SMALL_DELIVERY_COUNT = 64


@dataclass(frozen=True)
class Deliveries:
    """A delivery manifest and its raw records. See ``operators.deliveries`` for the schemas."""

    manifest: DataFrame
    records: DataFrame

    @classmethod
    def of_runs(cls, manifest: DataFrame, staging: DataFrame) -> "Deliveries":
        """Create one delivery per staging run, using ``run_id`` as the delivery ID."""
        return cls(
            manifest.withColumn("delivery_id", col("run_id")),
            staging.withColumnRenamed("run_id", "delivery_id"),
        )

    @classmethod
    def waiting_in(cls, warehouse: Warehouse) -> "Deliveries":
        """Read the deliveries listed in ``revenue_deliveries``."""
        return cls.of_runs(
            warehouse.read(tables.REVENUE_DELIVERIES),
            warehouse.read(tables.REVENUE_STAGING),
        )

    @classmethod
    def of_files(cls, csv_load: CsvLoad, run_id: str) -> "Deliveries":
        """Create one delivery per CSV file read by a run."""
        manifest = csv_load.files.selectExpr(
            "file_uri AS delivery_id",
            "uploaded_at AS delivered_at",
            "file_uri AS source_file",
            "readable",
        )
        return cls(
            manifest.withColumn("run_id", lit(run_id)),
            csv_load.records.withColumnRenamed("file_uri", "delivery_id"),
        )

    def unmerged(self, warehouse: Warehouse) -> "Deliveries":
        """Exclude already merged deliveries, since merging one again could undo a correction.

        Staging retains old deliveries. When only a few are pending, filtering on their IDs lets
        the scan skip all other records.
        """
        merged = warehouse.read(tables.DELIVERY_LOG).filter("error IS NULL")
        manifest = self.manifest.join(
            merged, list(tables.DELIVERY_LOG.key), "left_anti"
        )
        ids = [
            id_
            for (id_,) in manifest.select("delivery_id").take(_SMALL_DELIVERY_COUNT + 1)
        ]
        if len(ids) > _SMALL_DELIVERY_COUNT:
            return Deliveries(manifest, self.records)
        return Deliveries(manifest, self.records.filter(col("delivery_id").isin(ids)))


@dataclass(frozen=True)
class Merge:
    """A prepared, uncommitted merge that can be published together with other writes."""

    warehouse: Warehouse
    verdicts: DataFrame
    changes: DataFrame

    @classmethod
    def prepare(cls, warehouse: Warehouse, deliveries: Deliveries) -> "Merge":
        """Validate each unmerged delivery independently and compute changes for accepted ones."""
        pending = deliveries.unmerged(warehouse)
        verdicts = materialize(
            check_deliveries(pending.manifest, pending.records), "verdicts"
        )
        return cls.of_verdicts(warehouse, verdicts, pending.records)

    @classmethod
    def of_verdicts(
        cls, warehouse: Warehouse, verdicts: DataFrame, records: DataFrame
    ) -> "Merge":
        """Build the change feed from the ``records`` of deliveries with no validation ``error``."""
        revenue = warehouse.read(tables.BRONZE_REVENUE)
        ids = records.select("id").distinct()
        if not fits_broadcast(ids):
            # Scan only IDs and dates first, to find the month partitions to read in full.
            matched = split_by_keys(revenue, ids, "id")[0].join(ids, "id", "left_semi")
            revenue = warehouse.read_around(tables.BRONZE_REVENUE, matched)
        changes = revenue_merge.build_change_feed(
            revenue, verdicts.filter("error IS NULL"), records
        )
        return cls(warehouse, verdicts, materialize(changes, "revenue-changes"))

    def writes(self) -> list[Write]:
        """Build writes that update the changed revenue partitions and log all validation results.

        Once movies have been registered, also append title deltas for the next registration.
        """
        writes = [
            self.warehouse.patching(
                tables.BRONZE_REVENUE,
                revenue_merge.get_affected_dates(self.changes),
                lambda existing: split_by_keys(existing, self.changes, "id"),
                lambda existing: revenue_merge.apply_changes(existing, self.changes),
            ),
            self.warehouse.upserting(tables.DELIVERY_LOG, self.verdicts),
        ]
        if self.warehouse.has(tables.TITLE_SUMMARIES):
            deltas = extract_title_deltas(self.changes)
            writes.append(self.warehouse.appending(tables.UNREGISTERED_MOVES, deltas))
        return writes


def read_pending_uploads(
    warehouse: Warehouse, inbox: str | DataFrame | None = None
) -> CsvLoad:
    """Read uploads not yet in the delivery log from ``inbox``, defaulting to ``revenue_files``.

    ``inbox`` is a directory, a glob pattern, or a DataFrame with the ``revenue_files`` schema.
    A file re-uploaded under the same name has a new timestamp, so it is treated as new.
    """
    processed = warehouse.read(tables.DELIVERY_LOG).selectExpr(
        "delivery_id AS file_uri", "delivered_at AS uploaded_at"
    )
    if isinstance(inbox, str):
        return read_csv_files(warehouse.spark, inbox, skip=processed)
    uploads = warehouse.read(tables.REVENUE_FILES) if inbox is None else inbox
    return parse_csv_texts(uploads.join(processed, processed.columns, "left_anti"))


def validate_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Validate each inbox file without merging it. Unreadable files have null counts."""
    pending = Deliveries.of_files(read_csv_files(spark, inbox), run_id="check")
    is_readable = ~col("error").eqNullSafe(UNREADABLE)
    count_columns = ("row_count", "invalid_rows", "surplus_ids")
    return check_deliveries(pending.manifest, pending.records).select(
        col("source_file").alias("file_uri"),
        *(when(is_readable, col(name)).alias(name) for name in count_columns),
        "error",
        isnull("error").alias("accepted"),
    )


def stage_files(warehouse: Warehouse, run_id: str, csv_load: CsvLoad) -> int:
    """Overwrite the run's staging tables with ``csv_load`` and return the record count.

    Unreadable files are reported in the run's ``staged_files`` table.
    """
    staging_table = tables.staged_records(run_id)
    metrics = Observation()
    warehouse.publish(
        "stage_files",
        Write(
            staging_table, csv_load.records.observe(metrics, count("*").alias("rows"))
        ),
        Write(tables.staged_files(run_id), csv_load.files),
    )
    row_count = metrics.get["rows"]
    logger.info("Staged %d records in %s", row_count, staging_table.name)
    return row_count


def merge_staged_files(warehouse: Warehouse, run_id: str) -> None:
    """Merge the files staged by a run."""
    staged = (tables.staged_files(run_id), tables.staged_records(run_id))
    merge_deliveries(
        warehouse, Deliveries.of_files(CsvLoad(*map(warehouse.read, staged)), run_id)
    )


@temporary_scratch()
def merge_deliveries(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Upsert valid deliveries in order and log the rejection reason for each invalid one.

    Staging is left unchanged, so a rejected delivery can be repaired and merged later.
    """
    warehouse.publish("merge", *Merge.prepare(warehouse, deliveries).writes())


def merge_with_quarantine(warehouse: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Merge each delivery's valid records, quarantine the rest, and return outcome counts."""
    pending = deliveries.unmerged(warehouse)
    manifest = pending.manifest
    classified = materialize(add_quarantine_reasons(pending.records), "sorted-records")
    verdicts = manifest.join(
        count_quarantined_records(classified), "delivery_id", "left"
    ).fillna(0)
    verdicts = materialize(
        verdicts.withColumn("error", lit(None).cast("string")), "verdicts"
    )
    merge = Merge.of_verdicts(warehouse, verdicts, classified.filter("reason IS NULL"))

    quarantined = classified.filter("reason IS NOT NULL").join(manifest, "delivery_id")
    warehouse.publish(
        "merge",
        *merge.writes(),
        warehouse.appending(tables.REVENUE_QUARANTINE, quarantined),
    )
    return revenue_merge.summarize_record_outcomes(verdicts, merge.changes)
