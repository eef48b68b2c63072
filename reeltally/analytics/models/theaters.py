"""Impute theater counts missing from the source data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
)

from reeltally.analytics.models.fitting import clamp, fit_ridge_regression
from reeltally.operators.keyed import join_skewed
from reeltally.session import materialize

_TITLE_DATE_KEY = ["title", "revenue_date"]


def impute_theaters(revenue_df: DataFrame, cutoff: date) -> DataFrame:
    """Estimate null theater counts, plus known counts on or after the cutoff for validation.

    The baseline is the title's count on the nearest day that has one. The model adjusts it by the
    change in revenue if that day is in another week, and uses revenue alone if no such day exists.
    Theater counts from the row's own date are never used.
    """
    daily_df = materialize(_build_neighbor_features(revenue_df), "title-days")
    is_before_cutoff = greatest("revenue_date", "near_date") < cutoff
    correction = fit_ridge_regression(
        daily_df.filter(isnotnull("reach") & is_before_cutoff),
        target="reach - near_reach",
        features=["alone", "alone * level", "apart * rise", "apart * direction"],
        fallback=lit(0.0),
    )
    estimate = F.round(exp(clamp(col("near_reach") + correction, 0, 40))).cast("bigint")

    is_holdout = (col("theaters") > 0) & (col("revenue_date") >= cutoff)
    estimates_df = join_skewed(
        revenue_df.filter(isnull("theaters") | is_holdout),
        daily_df.select(*_TITLE_DATE_KEY, estimate.alias("estimated_theaters")),
        _TITLE_DATE_KEY,
        spread_by=["id"],
        counts=daily_df,
    )
    row_kind_sql = "if(theaters IS NULL, 'missing', 'check') AS row_kind"
    return estimates_df.selectExpr("id", row_kind_sql, "theaters", "estimated_theaters")


def _build_neighbor_features(revenue_df: DataFrame) -> DataFrame:
    """Build features per title and date; ``reach`` is log theaters and ``level`` is log revenue."""
    daily_df = revenue_df.groupBy(_TITLE_DATE_KEY).agg(
        expr("avg(ln(theaters)) FILTER (WHERE theaters > 0) AS reach"),
        expr("avg(log1p(abs(double(revenue)))) AS level"),
        count("*").alias("row_count"),
    )
    known_day = when(isnotnull("reach"), struct("revenue_date", "reach", "level"))
    last_known_day = last(known_day, ignorenulls=True)
    preceding_window = Window.partitionBy("title").rowsBetween(
        Window.unboundedPreceding, -1
    )
    neighbor_cols = {
        "earlier": last_known_day.over(preceding_window.orderBy("revenue_date")),
        "later": last_known_day.over(preceding_window.orderBy(desc("revenue_date"))),
    }
    nearest_sql = f"if(later IS NULL OR {_day_distance_sql('earlier')} <= {_day_distance_sql('later')}, earlier, later)"
    return (
        daily_df.withColumns(neighbor_cols)
        .withColumn("near", expr(nearest_sql))
        .selectExpr(
            *daily_df.columns,
            "near.revenue_date AS near_date",
            "coalesce(near.reach, 0) AS near_reach",
            "if(near IS NULL, 1D, 0D) AS alone",
            f"if({_day_distance_sql('near')} > 7, 1D, 0D) AS apart",
            "coalesce(level - near.level, 0) AS rise",
            "coalesce(sign(datediff(revenue_date, near.revenue_date)), 0) AS direction",
        )
    )


def _day_distance_sql(neighbor: str) -> str:
    """Return SQL for the days to ``neighbor``, plus 7 across a Friday, when schedules change."""
    crosses_week = (
        f"next_day({neighbor}.revenue_date, 'Fri') != next_day(revenue_date, 'Fri')"
    )
    return f"abs(datediff({neighbor}.revenue_date, revenue_date)) + if({crosses_week}, 7, 0)"
