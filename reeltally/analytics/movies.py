"""Per-movie reports: details, daily revenue, lifetime summary and attribute history.

Records are aggregated by day before any window function, so even the largest movie's window
partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    first,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_date,
)

from reeltally.functions.measures import safe_divide, total
from reeltally.operators import marts
from reeltally.operators.ordered import build_change_history

_TRACKED_ATTRIBUTES = ("imdb_id", "omdb_title", "genres", "imdb_rating", "imdb_votes")


def get_top_grossing_movie_key(silver_df: DataFrame) -> int | None:
    """Return the top-grossing movie key (lowest key on ties), or None if no record has a key."""
    top_movie = (
        _filter_keyed_records(silver_df)
        .groupBy("movie_key")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(desc("revenue"), "movie_key")
        .first()
    )
    return top_movie.movie_key if top_movie else None


def get_movie_details(
    silver_df: DataFrame, movies_df: DataFrame, movie_key: int | None
) -> DataFrame:
    """Return a movie's revenue records with metadata. The key filter is pushed to the scans."""
    key = lit(movie_key).cast("bigint")
    records_df = silver_df.filter(col("source_movie_id") == key)
    metadata_df = movies_df.filter(col("movie_key") == key)
    label_df = marts.build_movie_labels(marts.source_titles(records_df), metadata_df)
    # Attach the one-row label as a scalar subquery to avoid shuffling all records to one task.
    return (
        records_df.withColumn("label", label_df.select(struct("*")).scalar())
        .select("*", "label.*")
        .select(
            "revenue_id",
            "movie_key",
            "revenue_date",
            "revenue",
            "theaters",
            coalesce("distributor", lit(marts.UNKNOWN)).alias("distributor_name"),
            marts.display_title().alias("movie_title"),
            *marts.MOVIE_ATTRIBUTES,
        )
    )


def running_revenue(silver_df: DataFrame) -> DataFrame:
    """Compute each movie's daily, cumulative and trailing seven-calendar-day revenue."""
    window = Window.partitionBy("movie_key").orderBy("day_number")
    return (
        _aggregate_daily_revenue(silver_df)
        .withColumn("day_number", unix_date("revenue_date").cast("bigint"))
        .withColumns(
            {
                "days_since_opening": col("day_number")
                - first("day_number").over(window),
                "revenue_to_date": F.sum("day_revenue").over(window),
                "trailing_week_revenue": F.sum("day_revenue").over(
                    window.rangeBetween(-6, 0)
                ),
            }
        )
        .drop("day_number")
    )


def lifetime_summary(
    silver_df: DataFrame, titles_df: DataFrame, movies_df: DataFrame
) -> DataFrame:
    """Summarize each movie's dates, revenue, peak theaters, main distributor and rating."""
    opening_date = F.min("revenue_date").over(Window.partitionBy("movie_key"))
    lifetime_df = (
        _aggregate_daily_revenue(silver_df)
        .withColumn("age", datediff("revenue_date", opening_date))
        .groupBy("movie_key")
        .agg(
            F.min("revenue_date").alias("first_date"),
            F.max("revenue_date").alias("last_date"),
            count("*").alias("days_reported"),
            F.sum("day_revenue").alias("total_revenue"),
            total("day_revenue", col("age") < 7).alias("opening_week_revenue"),
            F.max("theaters").alias("peak_theaters"),
        )
    )
    main_distributors_df = (
        _filter_keyed_records(silver_df)
        .groupBy("movie_key", "distributor")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("movie_key")
        .agg(
            min_by(
                "distributor",
                expr("struct(distributor IS NULL, -revenue, distributor)"),
            ).alias("main_distributor")
        )
    )
    return (
        lifetime_df.join(main_distributors_df, "movie_key")
        .join(marts.build_movie_labels(titles_df, movies_df), "movie_key", "left")
        .select(
            "movie_key",
            marts.display_title().alias("movie_title"),
            "imdb_rating",
            "imdb_votes",
            "first_date",
            "last_date",
            "days_reported",
            "total_revenue",
            "opening_week_revenue",
            safe_divide("total_revenue", "opening_week_revenue").alias(
                "revenue_multiple"
            ),
            "peak_theaters",
            "main_distributor",
        )
    )


def attribute_history(log_df: DataFrame) -> DataFrame:
    """Track changes to id, title, genres, rating and votes over timestamped successful attempts."""
    keys = ["source_movie_id"]

    def parse_payloads(df: DataFrame) -> DataFrame:
        return marts.parse_movie_metadata(df).select(
            *keys, *marts.RECENCY_ORDER, *_TRACKED_ATTRIBUTES
        )

    successes_df = marts.filter_successful_attempts(log_df).filter(
        isnotnull("requested_at")
    )
    return build_change_history(
        successes_df,
        keys,
        marts.RECENCY_ORDER,
        _TRACKED_ATTRIBUTES,
        derive=parse_payloads,
    )


def _filter_keyed_records(silver_df: DataFrame) -> DataFrame:
    return silver_df.withColumnRenamed("source_movie_id", "movie_key").filter(
        "movie_key IS NOT NULL"
    )


def _aggregate_daily_revenue(silver_df: DataFrame) -> DataFrame:
    return (
        _filter_keyed_records(silver_df)
        .groupBy("movie_key", "revenue_date")
        .agg(F.sum("revenue").alias("day_revenue"), F.max("theaters").alias("theaters"))
    )
