"""Entity resolution for titles: find movies that share a title and movies with several titles."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    min_by,
    posexplode,
    when,
)

from reeltally.functions.conditions import is_due
from reeltally.functions.measures import total
from reeltally.functions.text import (
    NOT_AVAILABLE,
    is_blank,
    normalized_title,
    unless_missing,
)
from reeltally.operators.components import connected_components
from reeltally.operators.identities import build_current_key_map, build_movie_identities
from reeltally.operators.keyed import first_per_key, join_salted, join_skewed
from reeltally.operators.similarity import PAIRED_ROWS_PER_SLICE, find_similar_texts
from reeltally.session import materialize


def split_releases(revenue: DataFrame, max_gap_days: int = 180) -> DataFrame:
    """Sessionize each title's history into releases; a long gap marks a remake or re-release."""
    daily_revenue = first_per_key(
        revenue.select("title", "revenue_date", "id", "distributor", "revenue"),
        ["title", "revenue_date"],
        ["id"],
        count("*").alias("records"),
        F.sum("revenue").alias("day_revenue"),
    )
    window = Window.partitionBy("title").orderBy("revenue_date")
    return (
        daily_revenue.withColumn(
            "gap", datediff("revenue_date", lag("revenue_date").over(window))
        )
        .withColumn(
            "release_number", count_if(col("gap") > max_gap_days).over(window) + 1
        )
        .groupBy("title", "release_number")
        .agg(
            F.min("revenue_date").alias("first_date"),
            F.max("revenue_date").alias("last_date"),
            expr(
                "datediff(max(revenue_date), min(revenue_date)) + 1 - count(*) AS missing_days"
            ),
            expr("sum(records) - count(*) AS surplus_rows"),
            F.sum("day_revenue").alias("total_revenue"),
            unless_missing(min_by("distributor", "revenue_date")).alias(
                "opening_distributor"
            ),
        )
    )


def find_superseded_movies(
    control: DataFrame, revenue: DataFrame, now: datetime
) -> DataFrame:
    """Return queue rows with a stale movie key, flagging those still due for a lookup."""
    revenue_counts = revenue.groupBy("source_movie_id").agg(
        count("*").alias("revenue_rows")
    )
    return (
        build_current_key_map(control, build_movie_identities(revenue))
        .filter("source_movie_id IS DISTINCT FROM current_movie_id")
        .join(revenue_counts, "source_movie_id", "left")
        .select(
            "source_movie_id",
            "source_title",
            "status",
            "current_movie_id",
            coalesce("revenue_rows", lit(0)).alias("revenue_rows"),
            coalesce(is_due(now), lit(False)).alias("still_due"),
        )
    )


def consolidate_identities(control: DataFrame, revenue: DataFrame) -> DataFrame:
    """Cluster movie keys that are transitively linked by a shared normalized title or IMDb id."""
    imdb_id = col("matched_imdb_id")
    match_values = array(
        normalized_title("source_title"),
        when(~is_blank(imdb_id) & (imdb_id != NOT_AVAILABLE), imdb_id),
    )
    join_keys = ["kind", "trait"]
    links = control.select(
        col("source_movie_id").alias("a"), posexplode(match_values).alias(*join_keys)
    )
    links = links.filter("trait IS NOT NULL")
    # Link movies that share a match value to their minimum key to avoid generating all pairs.
    hubs = links.groupBy(join_keys).agg(
        F.min("a").alias("b"), count("*").alias("row_count")
    )
    hubs = materialize(hubs.filter("row_count > 1"), "shared-traits")
    components = connected_components(
        join_skewed(links, hubs, join_keys, ["a"], "inner", counts=hubs)
    )

    movie_revenue = revenue.groupBy("source_movie_id").agg(
        F.sum("revenue").alias("revenue")
    )
    members = (
        control.select("source_movie_id")
        .join(movie_revenue, "source_movie_id", "left")
        .join(
            components.withColumnRenamed("node", "source_movie_id"),
            "source_movie_id",
            "left",
        )
        .withColumn("component", coalesce("component", "source_movie_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("source_movie_id").alias("canonical_movie_id"),
        count("*").alias("group_size"),
        total("revenue").alias("group_revenue"),
    )
    sizes = components.groupBy("component").agg(count("*").alias("row_count"))
    return join_skewed(
        members, groups, ["component"], ["source_movie_id"], counts=sizes
    ).select("source_movie_id", "canonical_movie_id", "group_size", "group_revenue")


def find_similar_titles(revenue: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all title pairs whose normalized forms have a similarity of at least ``threshold``.

    Each normalized form is compared once, then joined back to its original title variants.
    """
    variants = (
        revenue.select("title").distinct().withColumn("text", normalized_title("title"))
    )
    variants = materialize(variants, "spellings").filter("length(text) >= 3")
    variant_counts = variants.groupBy("text").agg(count("*").alias("row_count"))
    exact_matches = variant_counts.filter("row_count > 1").selectExpr(
        "text AS text_a", "text AS text_b", "1D AS similarity"
    )
    pairs_with_left_title = (
        find_similar_texts(variants, threshold)
        .unionByName(exact_matches)
        .join(variants.selectExpr("text AS text_a", "title AS one"), "text_a")
    )
    pairs = join_salted(
        pairs_with_left_title,
        variants.selectExpr("text AS text_b", "title AS other").hint("merge"),
        ["text_b"],
        spread_by=["one"],
        counts=variant_counts.withColumnRenamed("text", "text_b"),
        rows_per_slice=PAIRED_ROWS_PER_SLICE,
    )
    return pairs.filter("text_a != text_b OR one < other").selectExpr(
        "least(one, other) AS title_a", "greatest(one, other) AS title_b", "similarity"
    )
