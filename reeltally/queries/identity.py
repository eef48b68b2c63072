"""Queries for movie key assignment, key migration and entity resolution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import titles
from reeltally.operators import identities
from reeltally.plans import maintenance, registration
from reeltally.queries.snapshot import AS_OF, read_tables, create_working_copy
from reeltally.sources.tables import BRONZE_REVENUE, MOVIE_CONTROL


def movie_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's current key, first revenue date, first distributor and row count."""
    return identities.build_movie_identities(
        *read_tables(spark, data_dir, BRONZE_REVENUE)
    )


def register_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign keys to revenue rows and enqueue new movies unless keys collide; return the queue."""
    warehouse = create_working_copy(spark, data_dir)
    registration.register_movies(warehouse)
    return warehouse.read(MOVIE_CONTROL)


def backfill_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null and stale keys in the revenue table and return each row's old and new key."""
    return maintenance.backfill_movie_keys(create_working_copy(spark, data_dir))


def migrate_movie_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate revenue and logged attempts to current keys and return a summary per title."""
    return maintenance.migrate_movie_keys(create_working_copy(spark, data_dir))


def superseded_movie_ids(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Find queue rows superseded by late or corrected records; flag those still due for lookup."""
    control_df, revenue_df = read_tables(spark, data_dir, MOVIE_CONTROL, BRONZE_REVENUE)
    return titles.find_superseded_movies(control_df, revenue_df, now)


def split_same_title_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into separate releases and count their missing and duplicate days."""
    return titles.split_releases(*read_tables(spark, data_dir, BRONZE_REVENUE))


def consolidate_movie_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys that refer to the same movie and sum each group's revenue."""
    control_df, revenue_df = read_tables(spark, data_dir, MOVIE_CONTROL, BRONZE_REVENUE)
    return titles.consolidate_identities(control_df, revenue_df)


def similar_title_candidates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of near-duplicate titles that likely split one movie's revenue."""
    return titles.find_similar_titles(
        *read_tables(spark, data_dir, BRONZE_REVENUE), threshold
    )
