"""Reports on enrichment coverage and which movies to prioritize."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, to_date

from reeltally import states
from reeltally.functions.measures import safe_divide, total
from reeltally.functions.payloads import parse_json_object, get_scalar_text
from reeltally.operators.keyed import first_per_key, split_by_keys, stack
from reeltally.operators.marts import filter_successful_attempts
from reeltally.operators.ordered import running_totals
from reeltally.session import checkpoint


def rank_unmatched_movies(
    revenue_df: DataFrame, log_df: DataFrame, control_df: DataFrame
) -> DataFrame:
    """Rank movies without metadata by revenue and add their cumulative revenue."""
    records_df = revenue_df.filter("source_movie_id IS NOT NULL").selectExpr(
        "source_movie_id", "revenue_date", "id", "title AS source_title", "revenue"
    )
    unmatched_df = (
        first_per_key(
            records_df,
            ["source_movie_id"],
            ["revenue_date", "id"],
            count("*").alias("row_count"),
            F.sum("revenue").alias("total_revenue"),
        )
        .join(_first_match_dates(log_df), "source_movie_id", "left")
        .filter("load_day IS NULL")
        .join(control_df.drop("source_title"), "source_movie_id", "left")
        .select(
            "source_movie_id",
            "source_title",
            "row_count",
            "total_revenue",
            "status",
            "attempt_count",
            "last_error",
        )
    )
    return running_totals(
        unmatched_df,
        [desc("total_revenue"), "source_movie_id"],
        {"priority": lit(1), "cumulative_revenue": col("total_revenue")},
    )


def find_matches_needing_review(
    control_df: DataFrame, log_df: DataFrame, revenue_df: DataFrame
) -> DataFrame:
    """Return movies needing manual review, with response fields, mismatch flags and revenue."""
    review_df = control_df.filter(col("status") == states.NEEDS_REVIEW).selectExpr(
        "source_movie_id", "source_title", "last_attempt_id AS attempt_id"
    )
    keys = {"title": "Title", "year": "Year", "type": "Type", "imdb_id": "imdbID"}
    response_cols = [
        get_scalar_text("document", key).alias(f"returned_{name}")
        for name, key in keys.items()
    ]
    review_attempts_df, _ = split_by_keys(log_df, review_df, "attempt_id")
    responses_df = review_attempts_df.withColumn(
        "document", parse_json_object("payload")
    ).select("attempt_id", "requested_year", *response_cols)
    # Movies without an attempt bypass the join to avoid skew on the null join key.
    joined_df = review_df.filter("attempt_id IS NOT NULL").join(
        responses_df, "attempt_id", "left"
    )
    return (
        joined_df.unionByName(
            review_df.filter("attempt_id IS NULL"), allowMissingColumns=True
        )
        .join(_revenue_by_movie(revenue_df), "source_movie_id", "left")
        .selectExpr(
            "source_movie_id",
            "source_title",
            *responses_df.columns[1:],
            "coalesce(returned_imdb_id = '', true) AS missing_id",
            "coalesce(returned_type != 'movie', true) AS wrong_type",
            "coalesce(returned_year != string(requested_year), true) AS wrong_year",
            "coalesce(revenue, 0) AS total_revenue",
        )
    )


def match_rate_history(revenue_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return cumulative matched movies, matched revenue and match rate per attempt load date."""
    movies_df = _revenue_by_movie(revenue_df).join(
        _first_match_dates(log_df), "source_movie_id", "left"
    )
    attempts_df = log_df.select(
        to_date("loaded_at").alias("load_day"), lit(True).alias("attempt")
    )
    # One row per load date, plus a null-date row for movies that never matched.
    daily_df = checkpoint(
        stack(movies_df, attempts_df)
        .groupBy("load_day")
        .agg(
            count("attempt").alias("attempts"),
            count("source_movie_id").alias("newly_matched"),
            total("revenue").alias("revenue"),
        )
    )
    cumulative_window = Window.orderBy("load_day")
    return (
        daily_df.filter("load_day IS NOT NULL")
        .withColumns(
            {
                "matched_movies": F.sum("newly_matched").over(cumulative_window),
                "matched_revenue": F.sum("revenue").over(cumulative_window),
                "movies": daily_df.agg(F.sum("newly_matched")).scalar(),
            }
        )
        .withColumn("match_rate", safe_divide("matched_movies", "movies"))
        .drop("revenue", "movies")
    )


def _revenue_by_movie(revenue_df: DataFrame) -> DataFrame:
    keyed_df = revenue_df.filter("source_movie_id IS NOT NULL")
    return keyed_df.groupBy("source_movie_id").agg(F.sum("revenue").alias("revenue"))


def _first_match_dates(log_df: DataFrame) -> DataFrame:
    first_match_date = to_date(F.min("loaded_at")).alias("load_day")
    return (
        filter_successful_attempts(log_df)
        .groupBy("source_movie_id")
        .agg(first_match_date)
    )
