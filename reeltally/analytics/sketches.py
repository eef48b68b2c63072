"""Approximate distinct counts and quantiles computed from fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from reeltally.functions.periods import ALL_TIME, explode_periods, month_label
from reeltally.sources.tables import Table

TITLE_SKETCHES = Table(
    "monthly_title_sketches",
    "month_start date NOT NULL, row_count bigint NOT NULL, titles binary NOT NULL",
    key=("month_start",),
)

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_title_sketches(revenue: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of the exact titles for each month."""
    return revenue.groupBy(trunc("revenue_date", "month").alias("month_start")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("title"), _REGISTER_BITS).alias("titles"),
    )


def estimate_active_titles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct titles per month, per year and overall by merging the monthly sketches."""
    return (
        sketches.withColumn("period", explode_periods("month_start"))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("titles")).alias("title_estimate"),
        )
    )


def theater_revenue_quantiles(revenue: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of revenue per theater, by month and overall."""
    estimates = percentile_approx(
        "per_theater", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        revenue.filter("theaters > 0")
        .withColumn("month", trunc("revenue_date", "month"))
        .withColumn("per_theater", col("revenue").cast("double") / col("theaters"))
        .rollup("month")
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            coalesce(month_label("month"), lit(ALL_TIME)).alias("period"),
            "row_count",
            *(get("estimates", i).alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
