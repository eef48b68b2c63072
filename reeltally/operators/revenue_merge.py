"""Upsert deliveries into the revenue table.

All deliveries are merged in a single pass. For each id, the existing row and incoming records are
sorted in delivery order, and a record counts as a change if it differs from the previous one. The
result is equivalent to merging the deliveries sequentially.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    first,
    isnull,
    lag,
    lead,
    struct,
)

from reeltally.functions.measures import difference, total
from reeltally.operators.deliveries import cast_records
from reeltally.operators.keyed import split_by_keys, upsert_sparse
from reeltally.sources.tables import BRONZE_REVENUE

VALUE_COLUMNS = ("revenue_date", "title", "revenue", "theaters", "distributor")
DELIVERY_ORDER = ("delivered_at", "delivery_id")


def build_change_feed(
    revenue: DataFrame, deliveries: DataFrame, records: DataFrame
) -> DataFrame:
    """Return one row per record in ``deliveries`` that inserts an id or updates its values.

    The ``old`` and ``new`` structs hold the values before and after the change, and ``stored``
    holds the pre-merge row. ``replaced_by`` is the next delivery that changes the id. Records must
    be valid and unique by id within a delivery, so each id has at most one row per delivery.
    """
    metadata_columns = [*DELIVERY_ORDER, "run_id", "source_file"]
    incoming = (
        cast_records(records)
        .join(deliveries.select(metadata_columns), "delivery_id")
        .select("id", struct(*VALUE_COLUMNS).alias("new"), *metadata_columns)
    )
    # False positives (existing rows with no incoming record) are filtered out below.
    candidate_rows, _ = split_by_keys(revenue, records, "id")
    existing = candidate_rows.select(
        "id",
        struct(*VALUE_COLUMNS).alias("new"),
        struct(*BRONZE_REVENUE.columns).alias("stored"),
    )

    # The existing row has a null delivery time, so it sorts first.
    history_window = Window.partitionBy("id").orderBy(*DELIVERY_ORDER)
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .withColumns(
            {
                "old": lag("new").over(history_window),
                "stored": first("stored").over(history_window),
                "loaded_at": first(coalesce("stored.loaded_at", "delivered_at")).over(
                    history_window
                ),
            }
        )
        .filter("delivery_id IS NOT NULL AND new IS DISTINCT FROM old")
        .withColumn("replaced_by", lead("delivery_id").over(history_window))
    )


def rows_before(changes: DataFrame) -> DataFrame:
    """Return the existing revenue rows that the changes replace."""
    return changes.filter("replaced_by IS NULL AND stored IS NOT NULL").select(
        "stored.*"
    )


def rows_after(changes: DataFrame) -> DataFrame:
    """Return the final row for each changed id. Existing ids keep their movie key and load time."""
    return (
        changes.filter("replaced_by IS NULL")
        .selectExpr(
            "*", "new.*", "stored.source_movie_id", "delivered_at AS updated_at"
        )
        .select(BRONZE_REVENUE.columns)
    )


def apply_changes(revenue: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the revenue table, with no deletes and no cutoff for late data."""
    return upsert_sparse(revenue, rows_after(changes), "id")


def get_affected_dates(changes: DataFrame) -> DataFrame:
    """Return the old and new revenue dates of the changed rows, including duplicates."""
    return rows_before(changes).unionByName(rows_after(changes)).select("revenue_date")


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Flatten the new and old values of each insert or update into top-level columns."""
    return changes.selectExpr(
        "run_id",
        "id",
        "if(old IS NULL, 'insert', 'update') AS change_type",
        "new.*",
        *(f"old.{name} AS old_{name}" for name in VALUE_COLUMNS),
    )


def summarize_record_outcomes(
    validation_results: DataFrame, changes: DataFrame
) -> DataFrame:
    """Combine quarantine counts and changes into merge metrics for each delivery."""
    merge_metrics = changes.groupBy("delivery_id").agg(
        count_if(isnull("old")).alias("inserted_rows"),
        count("old").alias("updated_rows"),
        difference(total("new.revenue"), total("old.revenue")).alias("revenue_change"),
    )
    outcome_columns = ["invalid_rows", "repeated_rows", "inserted_rows", "updated_rows"]
    return (
        validation_results.withColumnRenamed("row_count", "staged_rows")
        .join(merge_metrics, "delivery_id", "left")
        .fillna(0)
        .selectExpr(
            "run_id",
            "staged_rows",
            *outcome_columns,
            f"staged_rows - {' - '.join(outcome_columns)} AS unchanged_rows",
            "revenue_change",
        )
    )
