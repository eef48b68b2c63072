"""Revenue decay and forecasting over a title's first eight weeks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    expm1,
    expr,
    log,
    regr_intercept,
    regr_slope,
)

from reeltally.analytics.models.fitting import clamp, fit_ridge_regression
from reeltally.functions.measures import total
from reeltally.session import materialize

OPENING_DAYS = 7
RUN_DAYS = 56

# Predictors of post-opening revenue. `reach` is log theaters; `draw` is log revenue per theater.
_GROWTH_FEATURES = (
    "1",
    "last_age",
    "days",
    "reach",
    "draw",
    "reach * reach",
    "draw * draw",
    "draw * reach",
    "reach * reach * reach",
    "widening",
    "mean_level - median_level",
)


def revenue_decay(revenue_df: DataFrame, min_points: int = 7) -> DataFrame:
    """Fit a least-squares line to each title's log daily revenue, using positive days only."""
    return (
        _daily_revenue_by_age(revenue_df)
        .filter("revenue > 0")
        .withColumn("level", log("revenue"))
        .groupBy("title")
        .agg(
            count("*").alias("point_count"),
            regr_slope("level", "age").alias("slope"),
            regr_intercept("level", "age").alias("intercept"),
        )
        .filter(col("point_count") >= min_points)
        .withColumn("weekly_retention", exp(col("slope") * 7))
    )


def predict_run_revenue(
    revenue_df: DataFrame, cutoff: date, last_opening_date: date
) -> DataFrame:
    """Predict eight-week revenue from the opening week for titles opening on or after the cutoff.

    Post-opening revenue is modeled as a multiple of opening-week revenue, which is capped at twice
    the total implied by its median day so that data entry errors are not extrapolated. Titles
    that stop playing by the middle of the opening week are predicted to earn almost nothing more.
    """
    features_df = materialize(
        _build_opening_features(revenue_df), "openings"
    ).selectExpr(
        "*",
        f"least(double(opening_revenue), 2 * {OPENING_DAYS} * exp(median_level)) AS steady_revenue",
        f"if(last_age >= {OPENING_DAYS // 2}, 1D, 0D) AS playing",
        "ln(greatest(theaters, 1)) AS reach",
        "mean_level - reach AS draw",
    )
    remaining_revenue_sql = (
        "greatest(double(actual_revenue) - double(opening_revenue), 0)"
    )
    log_growth = fit_ridge_regression(
        features_df.filter(col("first_date") < cutoff),
        target=f"ln(1 + {remaining_revenue_sql} / steady_revenue)",
        features=[f"playing * {feature}" for feature in _GROWTH_FEATURES],
        fallback=expr("playing * ln(2)"),
        reweightings=1,
    )
    predicted_remaining = col("steady_revenue") * expm1(clamp(log_growth, 0, 10))
    return features_df.filter(
        col("first_date").between(cutoff, last_opening_date)
    ).select(
        "title",
        "first_date",
        "opening_revenue",
        "actual_revenue",
        (col("opening_revenue").cast("double") + predicted_remaining).alias(
            "predicted_revenue"
        ),
    )


def _daily_revenue_by_age(revenue_df: DataFrame) -> DataFrame:
    """Aggregate daily revenue and peak theaters per title, with ``age`` in days since opening."""
    opening_date = F.min("revenue_date").over(Window.partitionBy("title"))
    return (
        revenue_df.groupBy("title", "revenue_date")
        .agg(F.sum("revenue").alias("revenue"), F.max("theaters").alias("theaters"))
        .withColumn("age", datediff("revenue_date", opening_date))
        .filter(col("age") < RUN_DAYS)
    )


def _build_opening_features(revenue_df: DataFrame) -> DataFrame:
    """Return one row per title with its opening-week features and actual eight-week revenue."""
    revenue_filter = f"FILTER (WHERE age < {OPENING_DAYS} AND revenue > 0)"
    theater_filter = f"FILTER (WHERE age < {OPENING_DAYS} AND theaters > 0)"
    growth_sql = f"max_by(theaters, age) {theater_filter} / min_by(theaters, age) {theater_filter}"
    return (
        _daily_revenue_by_age(revenue_df)
        .groupBy("title")
        .agg(
            F.min("revenue_date").alias("first_date"),
            total("revenue", col("age") < OPENING_DAYS).alias("opening_revenue"),
            F.sum("revenue").alias("actual_revenue"),
            expr(f"median(ln(revenue)) {revenue_filter} AS median_level"),
            expr(f"avg(ln(revenue)) {revenue_filter} AS mean_level"),
            expr(f"max(theaters) {revenue_filter} AS theaters"),
            expr(f"coalesce(ln({growth_sql}), 0) AS widening"),
            expr(f"count(*) {revenue_filter} AS days"),
            expr(f"max(age) FILTER (WHERE age < {OPENING_DAYS}) AS last_age"),
        )
        .filter("opening_revenue > 0 AND actual_revenue > 0")
    )
