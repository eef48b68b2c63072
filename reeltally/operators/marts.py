"""Transformations that build the cleaned tables and the star schema from the two raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    nullif,
    replace,
    struct,
)

from reeltally.functions.conditions import is_match
from reeltally.functions.keys import distributor_key
from reeltally.functions.payloads import parse_json_object, get_scalar_text
from reeltally.functions.text import (
    NOT_AVAILABLE,
    decimal_from_text,
    integer_from_text,
    unless_missing,
)
from reeltally.operators.keyed import first_per_key, join_skewed, last_per_key, stack
from reeltally.sources.tables import DIM_MOVIE, SILVER_MOVIES

UNKNOWN = "Unknown"

# Sort order for a movie's successful attempts; the last one is current.
RECENCY_ORDER = ("requested_at", "loaded_at", "attempt_id")

MOVIE_ATTRIBUTES = (
    "release_year",
    "genres",
    "director",
    "country",
    "imdb_id",
    "imdb_rating",
    "imdb_votes",
)


def clean_revenue(revenue: DataFrame) -> DataFrame:
    """Return all revenue rows with normalized distributor names, keeping the stored movie keys."""
    return revenue.select(
        expr("id AS revenue_id"),
        "source_movie_id",
        "revenue_date",
        expr("title AS source_title"),
        "revenue",
        "theaters",
        unless_missing("distributor").alias("distributor"),
    )


def filter_successful_attempts(log: DataFrame) -> DataFrame:
    """Return the final successful attempts, with the columns needed to extract metadata."""
    return log.filter(is_match()).select(
        "source_movie_id", *RECENCY_ORDER, "requested_title", "payload"
    )


def parse_movie_metadata(attempts: DataFrame) -> DataFrame:
    """Replace each attempt's payload with typed attributes. Unparseable values become null."""

    def get_field(name: str) -> Column:
        return get_scalar_text("_document", name)

    def get_field_or_null(name: str) -> Column:
        return nullif(get_field(name), lit(NOT_AVAILABLE))

    return (
        attempts.withColumn("_document", parse_json_object("payload"))
        .withColumnRenamed("requested_title", "source_title")
        .withColumns(
            {
                "imdb_id": get_field("imdbID"),
                "omdb_title": get_field("Title"),
                "release_year": integer_from_text(get_field("Year")),
                "genres": get_field_or_null("Genre"),
                "director": get_field_or_null("Director"),
                "country": get_field_or_null("Country"),
                "imdb_rating": decimal_from_text(get_field("imdbRating")),
                "imdb_votes": integer_from_text(
                    replace(get_field("imdbVotes"), lit(","))
                ),
                "omdb_fetched_at": col("requested_at"),
            }
        )
        .drop("_document", "payload")
    )


def current_metadata(log: DataFrame) -> DataFrame:
    """Return each movie's metadata from its latest successful attempt, ignoring later failures."""
    latest = last_per_key(
        filter_successful_attempts(log), ["source_movie_id"], RECENCY_ORDER
    )
    return parse_movie_metadata(latest).select(SILVER_MOVIES.columns)


def movie_dimension(metadata: DataFrame) -> DataFrame:
    """Build one row per matched movie, preferring the OMDb title to the requested title."""
    return metadata.selectExpr(
        "*",
        "source_movie_id AS movie_key",
        "coalesce(omdb_title, source_title) AS movie_title",
    ).select(DIM_MOVIE.columns)


def distributor_dimension(cleaned: DataFrame) -> DataFrame:
    """Build one row per distributor.

    A null distributor is labeled ``Unknown``, but its key differs from a real one of that name.
    """
    return (
        cleaned.select("distributor")
        .distinct()
        .select(
            distributor_key("distributor").alias("distributor_key"),
            coalesce("distributor", lit(UNKNOWN)).alias("distributor_name"),
        )
    )


def revenue_fact(cleaned: DataFrame) -> DataFrame:
    """Build one fact row per revenue record, deriving both dimension keys without a join."""
    return cleaned.select(
        "revenue_id",
        expr("source_movie_id AS movie_key"),
        distributor_key("distributor").alias("distributor_key"),
        "revenue_date",
        "revenue",
        "theaters",
    )


def source_titles(cleaned: DataFrame) -> DataFrame:
    """Return each movie key's ``row_count`` and the title of its earliest record.

    Records with a null key are counted too, since they can be the largest group.
    """
    records = cleaned.selectExpr(
        "source_movie_id AS movie_key", "revenue_date", "revenue_id", "source_title"
    )
    earliest = first_per_key(
        records,
        ["movie_key"],
        ["revenue_date", "revenue_id"],
        count("*").alias("row_count"),
    )
    return earliest.select("movie_key", "source_title", "row_count")


def build_movie_labels(titles: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each key's display title and attributes. Unmatched movies use their source title."""
    attributes = movies.select(
        "movie_key", struct("movie_title", *MOVIE_ATTRIBUTES).alias("dim")
    )
    return (
        stack(titles, attributes)
        .groupBy("movie_key")
        .agg(F.max("source_title").alias("source_title"), F.max("dim").alias("dim"))
        .select("movie_key", "source_title", "dim.*")
        .withColumn("movie_title", coalesce("movie_title", "source_title"))
        .drop("source_title")
    )


def display_title() -> Column:
    """Return ``movie_title``, or a placeholder containing the movie key if the title is null."""
    key = coalesce(col("movie_key").cast("string"), lit("missing ID"))
    return coalesce("movie_title", concat(lit("Unknown movie ["), key, lit("]")))


def build_revenue_report(
    fact: DataFrame, movies: DataFrame, distributors: DataFrame, titles: DataFrame
) -> DataFrame:
    """Join the fact table to the movie and distributor dimensions, keeping unmatched fact rows.

    Spark broadcasts either dimension if it is small enough. Otherwise, hot movie keys are salted
    using the counts in ``titles``, and adaptive query execution handles distributor skew.
    """
    enriched = join_skewed(
        fact.join(distributors, "distributor_key", "left"),
        build_movie_labels(titles, movies),
        ["movie_key"],
        spread_by=["revenue_id"],
        counts=titles,
    )
    return enriched.select(
        *fact.columns,
        display_title().alias("movie_title"),
        *MOVIE_ATTRIBUTES,
        coalesce("distributor_name", lit(UNKNOWN)).alias("distributor_name"),
    )
