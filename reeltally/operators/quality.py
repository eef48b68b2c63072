"""Data quality metrics. They are informational and never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from reeltally.functions.measures import difference, safe_divide, total
from reeltally.functions.periods import explode_periods
from reeltally.functions.text import is_blank
from reeltally.operators.keyed import join_skewed, stack

_LAYERS = ("bronze", "silver", "gold")


def daily_quality(cleaned: DataFrame, matched: DataFrame) -> DataFrame:
    """Compute metrics on missing, zero, negative and unmatched values for each revenue date.

    ``matched`` lists the ``source_movie_id`` of movies with metadata and may contain duplicates.
    """
    lookup = matched.select("source_movie_id").distinct().withColumn("known", lit(True))
    joined = join_skewed(
        cleaned, lookup, ["source_movie_id"], spread_by=["revenue_date", "revenue"]
    )
    no_distributor, no_theaters, unmatched = map(
        isnull, ("distributor", "theaters", "known")
    )
    return joined.groupBy("revenue_date").agg(
        count("*").alias("row_count"),
        total("revenue").alias("total_revenue"),
        count_if(no_distributor).alias("missing_distributor_count"),
        count_if(no_theaters).alias("missing_theaters_count"),
        *(
            F.expr(f"count_if({column} {operator} 0) AS {sign}_{column}_count")
            for column in ("theaters", "revenue")
            for sign, operator in (("zero", "="), ("negative", "<"))
        ),
        count_if(isnull("source_movie_id")).alias("missing_movie_id_count"),
        count_if(unmatched).alias("unmatched_movie_row_count"),
        total("revenue", unmatched).alias("unmatched_movie_revenue"),
        total("revenue", no_distributor).alias("revenue_missing_distributor"),
        total("revenue", no_theaters).alias("revenue_missing_theaters"),
    )


def period_quality(daily: DataFrame) -> DataFrame:
    """Roll up the daily metrics to monthly, yearly and all-time totals."""
    metrics = [name for name in daily.columns if name != "revenue_date"]
    return (
        daily.withColumn("period", explode_periods("revenue_date"))
        .groupBy("period")
        .agg(
            count("*").alias("days_with_data"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumn(
            "unmatched_row_share", safe_divide("unmatched_movie_row_count", "row_count")
        )
    )


def reconcile_layers(
    revenue: DataFrame,
    cleaned: DataFrame,
    fact: DataFrame,
    movies: DataFrame,
    distributors: DataFrame,
) -> DataFrame:
    """Return one row that reconciles the raw, cleaned and fact layers and checks their keys.

    Each table is measured independently; none is assumed to be derived from another. The tables
    are unioned and grouped once per key type instead of joined, so duplicate dimension rows
    cannot fan out facts, and hot keys are partially aggregated before the shuffle.
    """
    summaries = stack(
        revenue.agg(total("revenue").alias("bronze_total_revenue")),
        _reconcile_by_record(revenue, cleaned, fact),
        _reconcile_by_movie(cleaned, fact, movies),
        _reconcile_by_distributor(fact, distributors),
    )
    metrics = summaries.selectExpr(
        *(f"max({name}) AS {name}" for name in summaries.columns)
    )

    def layer_columns(layer: str) -> list[str]:
        counts = ("missing_revenue_id_count", "duplicate_revenue_id_count")
        return [
            f"{layer}_{metric}" for metric in ("row_count", "total_revenue", *counts)
        ]

    layer_pairs = list(zip(_LAYERS[1:], _LAYERS, strict=False))
    return metrics.select(
        *layer_columns("bronze"),
        *layer_columns("silver"),
        "silver_missing_movie_id_count",
        *layer_columns("gold"),
        "missing_movie_dimension_key_count",
        "duplicate_movie_key_count",
        "missing_distributor_dimension_key_count",
        "duplicate_distributor_key_count",
        "source_movie_count",
        "matched_movie_count",
        F.expr("source_movie_count - matched_movie_count AS unmatched_movie_count"),
        "fact_missing_movie_id_count",
        "fact_rows_without_movie_dimension",
        "fact_rows_without_distributor_dimension",
        "revenue_without_movie_dimension",
        *(
            F.expr(f"{a}_row_count - {b}_row_count AS {a}_minus_{b}_rows")
            for a, b in layer_pairs
        ),
        *(
            difference(col(f"{a}_total_revenue"), col(f"{b}_total_revenue")).alias(
                f"{a}_minus_{b}_revenue"
            )
            for a, b in layer_pairs
        ),
        safe_divide("matched_movie_count", "source_movie_count").alias(
            "omdb_match_rate"
        ),
    )


def _reconcile_by_record(
    revenue: DataFrame, cleaned: DataFrame, fact: DataFrame
) -> DataFrame:
    id_counts = (
        stack(
            revenue.selectExpr("id AS revenue_id", "true AS bronze"),
            cleaned.selectExpr("revenue_id", "true AS silver"),
            fact.selectExpr("revenue_id", "true AS gold"),
        )
        .groupBy("revenue_id")
        .agg(*(F.expr(f"count({layer}) AS {layer}") for layer in _LAYERS))
        .withColumn("blank", is_blank("revenue_id"))
    )
    metrics = []
    for layer in _LAYERS:
        is_duplicate = f"{layer} > 1 AND NOT blank"
        metrics += [
            _filtered_sum(f"{layer}_row_count", layer),
            _filtered_sum(f"{layer}_missing_revenue_id_count", layer, "blank"),
            _filtered_sum(
                f"{layer}_duplicate_revenue_id_count", f"{layer} - 1", is_duplicate
            ),
        ]
    return id_counts.agg(*metrics)


def _reconcile_by_movie(
    cleaned: DataFrame, fact: DataFrame, movies: DataFrame
) -> DataFrame:
    key_totals = (
        stack(
            cleaned.selectExpr(
                "source_movie_id AS key", "true AS cleaned", "revenue AS silver"
            ),
            fact.selectExpr("movie_key AS key", "true AS facts", "revenue AS gold"),
            movies.selectExpr("movie_key AS key", "true AS members"),
        )
        .groupBy("key")
        .agg(
            *(
                F.expr(f"count({name}) AS {name}")
                for name in ("cleaned", "facts", "members")
            ),
            *(F.expr(f"sum({name}) AS {name}") for name in ("silver", "gold")),
        )
    )
    return key_totals.agg(
        *_dimension_measures("movie"),
        _filtered_sum("silver_total_revenue", "silver"),
        _filtered_sum("gold_total_revenue", "gold"),
        _filtered_sum("silver_missing_movie_id_count", "cleaned", "key IS NULL"),
        _filtered_sum("fact_missing_movie_id_count", "facts", "key IS NULL"),
        _filtered_sum("source_movie_count", "1", "key IS NOT NULL AND cleaned > 0"),
        _filtered_sum(
            "matched_movie_count",
            "1",
            "key IS NOT NULL AND cleaned > 0 AND members > 0",
        ),
        _filtered_sum(
            "revenue_without_movie_dimension", "gold", "key IS NULL OR members = 0"
        ),
    )


def _reconcile_by_distributor(fact: DataFrame, distributors: DataFrame) -> DataFrame:
    return (
        stack(
            fact.selectExpr("distributor_key AS key", "true AS facts"),
            distributors.selectExpr("distributor_key AS key", "true AS members"),
        )
        .groupBy("key")
        .agg(F.expr("count(facts) AS facts"), F.expr("count(members) AS members"))
        .agg(*_dimension_measures("distributor"))
    )


def _dimension_measures(name: str) -> list[Column]:
    """Return aggregates counting null dimension keys, duplicate keys and orphaned fact rows.

    They expect one row per ``key``, with its fact (``facts``) and dimension (``members``) counts.
    """
    return [
        _filtered_sum(f"missing_{name}_dimension_key_count", "members", "key IS NULL"),
        _filtered_sum(
            f"duplicate_{name}_key_count",
            "members - 1",
            "key IS NOT NULL AND members > 1",
        ),
        _filtered_sum(
            f"fact_rows_without_{name}_dimension", "facts", "key IS NULL OR members = 0"
        ),
    ]


def _filtered_sum(alias: str, expr: str, condition: str = "true") -> Column:
    return F.expr(f"coalesce(sum({expr}) FILTER (WHERE {condition}), 0) AS {alias}")
