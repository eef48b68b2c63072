"""Queries for the silver tables, the star schema and the three report views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reeltally.functions.measures import MONEY, total
from reeltally.operators.keyed import stack
from reeltally.plans import marts
from reeltally.queries.snapshot import open_tables, create_working_copy
from reeltally.sources import tables

# Maps each model to its revenue column, or None if it has none.
_REVENUE_COLUMNS = {
    "silver_revenue": "revenue",
    "silver_movies": None,
    "dim_movie": None,
    "dim_distributor": None,
    "fact_daily_revenue": "revenue",
    "report_movie_revenue": "revenue",
    "report_data_quality_daily": "total_revenue",
    "report_data_quality_summary": "gold_total_revenue",
}


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all marts and reports and return each one's published row count and revenue."""
    mart_dfs = marts.build_marts(create_working_copy(spark, data_dir))
    published_dfs = {table.name: mart_dfs[table] for table in marts.MART_DEFINITIONS}
    published_dfs |= {name: spark.table(name) for name in marts.REPORTS}
    return stack(
        *(
            published_dfs[name].agg(
                lit(name).alias("model_name"),
                count("*").alias("row_count"),
                (total(column) if column else lit(None).cast(MONEY)).alias(
                    "total_revenue"
                ),
            )
            for name, column in _REVENUE_COLUMNS.items()
        )
    )


def silver_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver revenue table, keeping all records and normalizing distributor names."""
    return _rebuild_and_read(spark, data_dir, tables.SILVER_REVENUE)


def silver_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild typed movie metadata from each movie's latest successful response."""
    return _rebuild_and_read(spark, data_dir, tables.SILVER_MOVIES)


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the movie dimension, which contains only matched movies."""
    return _rebuild_and_read(spark, data_dir, tables.DIM_MOVIE)


def dim_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the distributor dimension, with an unknown member for missing distributors."""
    return _rebuild_and_read(spark, data_dir, tables.DIM_DISTRIBUTOR)


def fact_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table of all revenue records with their movie and distributor keys."""
    return _rebuild_and_read(spark, data_dir, tables.FACT_DAILY_REVENUE)


def report_movie_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of all revenue records with movie and distributor attributes."""
    return _read_report_view(spark, data_dir, "report_movie_revenue")


def report_data_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of missing, zero, negative and unmatched values per date."""
    return _read_report_view(spark, data_dir, "report_data_quality_daily")


def report_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the single-row view of layer reconciliation and key integrity checks."""
    return _read_report_view(spark, data_dir, "report_data_quality_summary")


def _rebuild_and_read(
    spark: SparkSession, data_dir: str, table: tables.Table
) -> DataFrame:
    warehouse = create_working_copy(spark, data_dir)
    warehouse.publish("rebuild", marts.build_mart_write(warehouse, table))
    return warehouse.read(table)


def _read_report_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    marts.Marts(open_tables(spark, data_dir)).register_views(view_name)
    return spark.table(view_name)
