"""Validation and type casting for delivered revenue records.

``deliveries`` has one row per delivery: ``delivery_id``, ``delivered_at``, and the ``run_id`` and
``source_file`` to record on the rows it changes. ``records`` has ``delivery_id`` and the six raw
text fields.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from reeltally.functions.text import (
    date_from_text,
    decimal_from_text,
    integer_from_text,
    is_blank,
)
from reeltally.operators.keyed import join_skewed
from reeltally.sources.tables import RAW_REVENUE_FIELDS

# Rejection reasons for an entire delivery, in order of precedence.
UNREADABLE = "Unreadable file"
EMPTY = "Source is empty"
INVALID_VALUES = "Invalid source values"
DUPLICATE_IDS = "Duplicate revenue IDs"

# Quarantine reason for a single record, in addition to the validation rule names.
REPEATED_ID = "repeated_id"


def record_validation_rules() -> dict[str, Column]:
    """Return the validation rules for a raw record, keyed by name.

    Each condition is true on a violation and never null. Zero and negative values are valid.
    """
    return {
        "bad_id": is_blank("id"),
        "bad_title": is_blank("title"),
        "bad_date": isnull(date_from_text("revenue_date")),
        "bad_revenue": isnull(decimal_from_text("revenue")),
        "bad_theaters": ~is_blank("theaters") & isnull(integer_from_text("theaters")),
    }


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with a flag column for each rule."""
    rules = record_validation_rules()
    return records.withColumns(rules).filter(" OR ".join(rules))


def find_duplicate_ids(records: DataFrame, delivery: str = "delivery_id") -> DataFrame:
    """Return ids duplicated within a delivery, with their row and distinct version counts."""
    return (
        records.filter(isnotnull("id"))
        .groupBy(delivery, *RAW_REVENUE_FIELDS)
        .count()
        .groupBy(delivery, "id")
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .filter("copies > 1")
    )


def check_deliveries(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Add record counts and an ``error`` to each delivery. A null error means it can be merged.

    A delivery is rejected entirely if any record is invalid or if its optional ``readable``
    column is false.
    """
    counts = (
        records.select(
            "delivery_id",
            "id",
            reduce(or_, record_validation_rules().values()).alias("invalid"),
        )
        .groupBy("delivery_id")
        .agg(
            count("*").alias("row_count"),
            count_if("invalid").alias("invalid_rows"),
            expr("count(id) - count(DISTINCT id)").alias("surplus_ids"),
        )
    )
    is_unreadable = ~col("readable") if "readable" in deliveries.columns else lit(False)
    error = (
        when(is_unreadable, UNREADABLE)
        .when(expr("row_count = 0"), EMPTY)
        .when(expr("invalid_rows > 0"), INVALID_VALUES)
        .when(expr("surplus_ids > 0"), DUPLICATE_IDS)
    )
    return (
        deliveries.join(counts, "delivery_id", "left")
        .fillna(0, counts.columns[1:])
        .withColumn("error", error)
        .drop("readable")
    )


def add_quarantine_reasons(records: DataFrame) -> DataFrame:
    """Add a quarantine ``reason`` to each record, or null if the record can be merged.

    The reason lists the failed validation rules. Otherwise valid records that share an id within
    a delivery are all marked ``repeated_id``, since there is no way to tell which is correct.
    """
    failed_rules = concat_ws(
        ",", *(when(rule, name) for name, rule in record_validation_rules().items())
    )
    validated = records.withColumn("broken", failed_rules)
    duplicates = (
        validated.filter("broken = ''")
        .groupBy("delivery_id", "id")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    reason = coalesce(nullif("broken", lit("")), when(isnotnull("copies"), REPEATED_ID))
    return (
        join_skewed(
            validated, duplicates, ["delivery_id", "id"], spread_by=RAW_REVENUE_FIELDS
        )
        .withColumn("reason", reason)
        .drop("broken", "copies")
    )


def count_quarantined_records(flagged_records: DataFrame) -> DataFrame:
    """Count the total, invalid and duplicate-id records in each delivery."""
    return flagged_records.groupBy("delivery_id").agg(
        count("*").alias("row_count"),
        count_if(col("reason") != REPEATED_ID).alias("invalid_rows"),
        count_if(col("reason") == REPEATED_ID).alias("repeated_rows"),
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Cast date, revenue and theaters to their types. Id, title and distributor are unchanged."""
    return records.withColumns(
        {
            "revenue_date": date_from_text("revenue_date"),
            "revenue": decimal_from_text("revenue"),
            "theaters": integer_from_text("theaters"),
        }
    )
