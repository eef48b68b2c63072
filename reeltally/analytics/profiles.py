"""Data quality profiles of incoming data: revenue spikes, load lag and payload schemas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    to_date,
    trunc,
    unix_date,
)

from reeltally.functions.measures import exact_multiply, safe_divide, total
from reeltally.functions.payloads import parse_json_object, json_type
from reeltally.functions.text import NOT_AVAILABLE
from reeltally.session import checkpoint, materialize


def detect_revenue_spikes(
    revenue_df: DataFrame, factor: int = 10, radius_days: int = 3
) -> DataFrame:
    """Return records whose revenue exceeds ``factor`` times the title's peak on neighboring days.

    Each day is represented by its largest positive record, and at least two neighboring days must
    have one. Spikes are usually caused by amounts entered in cents.
    """
    positive_df = revenue_df.filter("revenue > 0")
    key_cols = ["title", "revenue_date"]
    window = Window.partitionBy("title").orderBy("day_number")
    before = window.rangeBetween(-radius_days, -1)
    after = window.rangeBetween(1, radius_days)
    threshold = exact_multiply(col("neighbor_peak"), factor)
    spike_days_df = (
        positive_df.groupBy(key_cols)
        .agg(F.max("revenue").alias("level"))
        .withColumn("day_number", unix_date("revenue_date"))
        .select(
            *key_cols,
            "level",
            (count("*").over(before) + count("*").over(after)).alias("neighbor_days"),
            greatest(*map(F.max("level").over, (before, after))).alias("neighbor_peak"),
        )
        .filter((col("neighbor_days") >= 2) & (col("level") > threshold))
    )
    return (
        positive_df.join(materialize(spike_days_df, "suspect-days"), key_cols)
        .filter(col("revenue") > threshold)
        .select("id", *key_cols, "revenue", "neighbor_days", "neighbor_peak")
    )


def profile_load_lag(revenue_df: DataFrame) -> DataFrame:
    """Summarize load lag in days and the number of corrected rows for each revenue month.

    Percentiles are exact. They are computed from a lag histogram, which stays small regardless of
    the month's row count.
    """
    histogram_df = revenue_df.groupBy(
        trunc("revenue_date", "month").alias("month_start"),
        datediff(to_date("loaded_at"), "revenue_date").cast("bigint").alias("lag"),
    ).agg(
        count("*").alias("records"),
        F.sum("revenue").alias("revenue"),
        expr("count_if(updated_at > loaded_at) AS corrected"),
    )
    month_window = Window.partitionBy("month_start")
    return (
        histogram_df.withColumns(
            {
                "reached": F.sum("records").over(month_window.orderBy("lag")),
                "in_month": F.sum("records").over(month_window),
            }
        )
        .groupBy("month_start")
        .agg(
            F.sum("records").alias("row_count"),
            expr("sum(if(lag > 1, records, 0)) AS late_rows"),
            total("revenue", col("lag") > 1).alias("late_revenue"),
            expr("sum(if(lag < 0, records, 0)) AS future_rows"),
            F.sum("corrected").alias("corrected_rows"),
            expr(
                "min(lag) FILTER (WHERE reached * 100 >= in_month * 50) AS median_lag"
            ),
            expr("min(lag) FILTER (WHERE reached * 100 >= in_month * 99) AS p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def profile_payload_fields(log_df: DataFrame) -> DataFrame:
    """Count top-level payload keys by JSON type, with their first and last load times."""
    field_map = parse_json_object("payload").try_cast("map<string, variant>")
    # The outer explode keeps a row for each empty object, so it counts in the share denominator.
    entries_df = (
        log_df.select("loaded_at", field_map.alias("members"))
        .selectExpr(
            "loaded_at", "members IS NOT NULL AS is_object", "posexplode_outer(members)"
        )
        .withColumn("json_type", json_type("value"))
    )
    is_not_available = col("value").try_cast("string") == NOT_AVAILABLE
    profile_df = checkpoint(
        entries_df.groupBy(col("key").alias("field_name"), "json_type").agg(
            count("*").alias("attempt_count"),
            count_if(is_not_available).alias("not_available_count"),
            expr("count_if(is_object AND coalesce(pos, 0) = 0) AS objects_begun"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return (
        profile_df.filter("field_name IS NOT NULL")
        .withColumn("objects", profile_df.agg(F.sum("objects_begun")).scalar())
        .select(
            "field_name",
            "json_type",
            "attempt_count",
            "not_available_count",
            safe_divide("attempt_count", "objects").alias("share"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )
