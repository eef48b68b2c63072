"""Approximate aggregates and fitted models. Models are trained on data before ``cut_off``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import sketches
from reeltally.analytics.models import lookup_success, run_revenue, theaters
from reeltally.queries.snapshot import read_tables, create_working_copy
from reeltally.sources.tables import BRONZE_REVENUE, MOVIE_CONTROL
from reeltally.sources.warehouse import Write

TRAINING_CUTOFF = date(2023, 1, 1)
LAST_COMPLETE_OPENING = date(2023, 11, 30)


def approx_active_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and estimate distinct titles per month, per year and overall."""
    warehouse = create_working_copy(spark, data_dir)
    monthly_sketches_df = sketches.monthly_title_sketches(
        warehouse.read(BRONZE_REVENUE)
    )
    warehouse.publish(
        "sketch_titles", Write(sketches.TITLE_SKETCHES, monthly_sketches_df)
    )
    return sketches.estimate_active_titles(warehouse.read(sketches.TITLE_SKETCHES))


def approx_theater_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of daily revenue per theater, by month and overall."""
    return sketches.theater_revenue_quantiles(
        *read_tables(spark, data_dir, BRONZE_REVENUE)
    )


def fit_revenue_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decay rate of each title's daily revenue over its first eight weeks."""
    return run_revenue.revenue_decay(*read_tables(spark, data_dir, BRONZE_REVENUE))


def predict_run_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = TRAINING_CUTOFF,
    last_opening: date = LAST_COMPLETE_OPENING,
) -> DataFrame:
    """Predict each recent title's eight-week revenue from its opening week, alongside actuals."""
    (revenue_df,) = read_tables(spark, data_dir, BRONZE_REVENUE)
    return run_revenue.predict_run_revenue(revenue_df, cut_off, last_opening)


def impute_missing_theaters(
    spark: SparkSession, data_dir: str, *, cut_off: date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing theater counts, and predict recent known counts for validation."""
    return theaters.impute_theaters(
        *read_tables(spark, data_dir, BRONZE_REVENUE), cut_off
    )


def predict_lookup_success(
    spark: SparkSession, data_dir: str, *, cut_off: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the match probability of pending movies, and score resolved ones for validation."""
    control_df, revenue_df = read_tables(spark, data_dir, MOVIE_CONTROL, BRONZE_REVENUE)
    return lookup_success.predict_lookup_success(control_df, revenue_df, cut_off)
