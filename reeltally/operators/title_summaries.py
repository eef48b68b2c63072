"""Per-title summaries, used to update identities after a merge without a table scan.

A summary holds the title's identity and key, the ``first_id`` of its earliest record, its
``row_count``, and the ``months`` that may contain its rows. A *delta* is a record's contribution
to an identity, with a ``weight`` of 1 if a merge added it and -1 if a merge removed it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, trunc

from reeltally.operators import revenue_merge
from reeltally.operators.identities import (
    IDENTITY_COLUMNS,
    RECORD_COLUMNS,
    derive_identity_and_key,
)
from reeltally.operators.keyed import first_per_key, stack

_ORDER_COLUMNS = ("revenue_date", "id")


def summarize_titles(revenue: DataFrame) -> DataFrame:
    """Build one summary row per title."""
    aggregates = count("*").alias("row_count"), collect_set(_revenue_month()).alias(
        "months"
    )
    return _to_summaries(
        first_per_key(
            revenue.select(*RECORD_COLUMNS), ["title"], _ORDER_COLUMNS, *aggregates
        )
    )


def extract_title_deltas(changes: DataFrame) -> DataFrame:
    """Return a merge's net deltas. Corrections to an amount or theater count produce none."""
    return compute_net_deltas(
        stack(
            revenue_merge.rows_before(changes).selectExpr(
                *RECORD_COLUMNS, "-1L AS weight"
            ),
            revenue_merge.rows_after(changes).selectExpr(
                *RECORD_COLUMNS, "1L AS weight"
            ),
        )
    )


def compute_net_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the delta weights per record and drop those that cancel out."""
    return (
        deltas.groupBy(*RECORD_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )


def get_earliest_records(summaries: DataFrame) -> DataFrame:
    """Return each title's earliest record, limited to the columns that determine its identity."""
    return summaries.select(
        *IDENTITY_COLUMNS[:2], "first_id", IDENTITY_COLUMNS[2]
    ).toDF(*RECORD_COLUMNS)


def get_title_months(summaries: DataFrame) -> DataFrame:
    """Return a ``revenue_date`` for each month that may contain rows for these titles."""
    return summaries.select(explode("months").alias("revenue_date"))


def apply_deltas(
    summaries: DataFrame, candidates: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Apply net deltas to the summaries, adding new titles and dropping those with no rows left.

    ``candidates`` must include each title's earliest record among those without a delta.
    """
    added = deltas.filter("weight > 0")
    unchanged = candidates.join(deltas, "id", "left_anti")
    earliest = first_per_key(
        stack(unchanged, added).select(*RECORD_COLUMNS), ["title"], _ORDER_COLUMNS
    )
    title_stats = (
        stack(
            summaries.selectExpr("source_title AS title", "row_count AS weight"),
            summaries.selectExpr("source_title AS title", "explode(months) AS month"),
            deltas.select("title", "weight", _revenue_month().alias("month")),
        )
        .groupBy("title")
        .agg(F.sum("weight").alias("row_count"), collect_set("month").alias("months"))
    )
    return _to_summaries(earliest.join(title_stats, "title"))


def _revenue_month() -> Column:
    return trunc("revenue_date", "month")


def _to_summaries(earliest: DataFrame) -> DataFrame:
    return derive_identity_and_key(
        earliest.withColumnRenamed("id", "first_id"), "first_id", "row_count", "months"
    )
