"""Overview reports: revenue trends, rankings and breakdowns.

``silver_df`` is ``silver_revenue`` and ``movies_df`` is ``dim_movie``. Every report aggregates
before looking up names, so joins process one row per movie and period, not one per record.
Theaters, ratings and votes are never summed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    split,
    transform,
    unix_date,
    year,
)

from reeltally.functions.measures import safe_divide
from reeltally.functions.periods import GRAINS, explode_periods, period_start
from reeltally.functions.text import trim_whitespace
from reeltally.operators.keyed import join_skewed, stack
from reeltally.operators.marts import (
    UNKNOWN,
    build_movie_labels,
    display_title,
    source_titles,
)
from reeltally.operators.ordered import running_totals, top_per_group
from reeltally.session import materialize


def revenue_trend(silver_df: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate revenue, record count and distinct movie count per grain and period."""
    periods = explode(
        map_from_arrays(
            lit(list(grains)),
            array(*(period_start("revenue_date", grain) for grain in grains)),
        )
    ).alias("grain", "period_start")
    # Sums roll up from daily totals. Distinct counts are non-additive, so compute them per period.
    daily_df = (
        silver_df.groupBy("revenue_date")
        .agg(*_revenue_aggregates())
        .select("*", periods)
    )
    period_movies_df = silver_df.select(periods, "source_movie_id").distinct()
    return (
        stack(daily_df, period_movies_df)
        .groupBy("grain", "period_start")
        .agg(*_rollup_aggregates(), count("source_movie_id").alias("movie_count"))
    )


def movie_ranking(
    in_range_df: DataFrame, silver_df: DataFrame, movies_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top movies by revenue in ``in_range_df`` per month, per year and overall.

    Records with a null key are grouped into one entry. Titles come from all of ``silver_df``, so
    they do not depend on the range.
    """
    totals_df = (
        in_range_df.groupBy(_month(), col("source_movie_id").alias("movie_key"))
        .agg(*_revenue_aggregates())
        .withColumn("period", explode_periods("month_start"))
        .groupBy("period", "movie_key")
        .agg(*_rollup_aggregates())
    )
    order = [desc("total_revenue"), asc_nulls_last("movie_key")]
    ranked_df = materialize(
        top_per_group(totals_df, ["period"], order, top_n, "revenue_rank"), "ranking"
    )
    keys_df = ranked_df.selectExpr("movie_key AS source_movie_id")
    titles_df = source_titles(silver_df.join(keys_df, "source_movie_id", "left_semi"))
    labels_df = build_movie_labels(
        titles_df, movies_df.join(ranked_df, "movie_key", "left_semi")
    )
    return ranked_df.join(labels_df, "movie_key", "left").select(
        "period",
        "revenue_rank",
        "movie_key",
        display_title().alias("movie_title"),
        "total_revenue",
        "row_count",
    )


def distributor_ranking(silver_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top distributors by revenue per month, per year and overall.

    Null distributors are grouped into one entry, separate from any actually named Unknown.
    """
    totals_df = (
        silver_df.groupBy(_month(), "distributor", "source_movie_id")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("period", explode_periods("month_start"))
        .groupBy("period", "distributor")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            count_distinct("source_movie_id").alias("movie_count"),
        )
    )
    order = [desc("total_revenue"), asc_nulls_last("distributor")]
    return top_per_group(totals_df, ["period"], order, top_n, "revenue_rank").select(
        "period",
        "revenue_rank",
        coalesce("distributor", lit(UNKNOWN)).alias("distributor_name"),
        isnull("distributor").alias("distributor_missing"),
        "total_revenue",
        "movie_count",
    )


def dashboard_cube(silver_df: DataFrame, matched_df: DataFrame) -> DataFrame:
    """Compute totals for every combination of the year, distributor and has-metadata filters.

    The ``by_`` flags mark the dimensions a row is grouped by, distinguishing a null distributor
    from the total over all distributors.
    """
    match_flags_df = (
        matched_df.select("source_movie_id").distinct().withColumn("matched", lit(True))
    )
    flags = {
        "revenue_year": "by_year",
        "distributor": "by_distributor",
        "matched": "by_match",
    }
    cube_df = (
        silver_df.groupBy(_year(), "distributor", "source_movie_id")
        .agg(*_revenue_aggregates(), F.max("theaters").alias("theaters"))
        .join(match_flags_df, "source_movie_id", "left")
        .fillna(False)
        .cube(*flags)
        .agg(
            *((grouping(name) == 0).alias(flag) for name, flag in flags.items()),
            *_rollup_aggregates(),
            count_distinct("source_movie_id").alias("movie_count"),
            F.max("theaters").alias("max_theaters"),
        )
    )
    return cube_df.select(
        *flags.values(),
        *flags,
        "row_count",
        "total_revenue",
        "movie_count",
        "max_theaters",
    )


def genre_revenue(silver_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Aggregate yearly revenue by genre, both in full and split evenly across a movie's genres.

    Ratings are averaged over movies, not weighted by days played.
    """
    trimmed_genres = transform(
        split("genres", ","), lambda genre: trim_whitespace(genre)
    )
    distinct_genres = array_remove(array_distinct(trimmed_genres), "")
    movie_genres_df = movies_df.select(
        "movie_key", distinct_genres.alias("listed"), "imdb_rating"
    )
    return (
        silver_df.groupBy(_year(), col("source_movie_id").alias("movie_key"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(movie_genres_df, "movie_key", "left")
        .withColumn("genres", expr(f"if(size(listed) > 0, listed, array('{UNKNOWN}'))"))
        .withColumn("genre", explode("genres"))
        .groupBy("revenue_year", "genre")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            expr("sum(double(revenue) / size(genres)) AS allocated_revenue"),
            count("movie_key").alias("movie_count"),
            expr("avg(double(imdb_rating)) AS mean_rating"),
        )
    )


def market_share(silver_df: DataFrame) -> DataFrame:
    """Compute each distributor's monthly revenue, market share and year-over-year growth."""
    monthly_df = silver_df.groupBy(_month(), "distributor").agg(
        F.sum("revenue").alias("total_revenue")
    )
    market_df = monthly_df.groupBy("month_start").agg(
        F.sum("total_revenue").alias("market")
    )
    prior_year_window = (
        Window.partitionBy("distributor")
        .orderBy(expr("year(month_start) * 12 + month(month_start)"))
        .rangeBetween(-12, -12)
    )
    return (
        monthly_df.withColumn(
            "prior_year_revenue", F.max("total_revenue").over(prior_year_window)
        )
        .join(market_df, "month_start")
        .select(
            "month_start",
            "distributor",
            "total_revenue",
            safe_divide("total_revenue", "market").alias("market_share"),
            "prior_year_revenue",
            safe_divide("total_revenue", "prior_year_revenue").alias("growth_factor"),
        )
    )


def weekly_chart(
    silver_df: DataFrame, titles_df: DataFrame, movies_df: DataFrame
) -> DataFrame:
    """Rank movies by weekly revenue, with the prior week's rank and week-over-week revenue ratio.

    Ties share a rank. Each week's distinct amounts are ranked in range partitions, so neither a
    large week nor a large tie is processed by a single task.
    """
    weekly_df = (
        silver_df.filter(isnotnull("source_movie_id"))
        .groupBy(
            period_start("revenue_date", "week").alias("week_start"),
            col("source_movie_id").alias("movie_key"),
        )
        .agg(F.sum("revenue").alias("week_revenue"))
    )
    weekly_df = materialize(weekly_df, "weekly-revenue")
    join_keys = ["week_start", "week_revenue"]
    counts_df = weekly_df.groupBy(join_keys).agg(count("*").alias("row_count"))
    ranks_df = running_totals(
        counts_df,
        [desc("week_revenue")],
        {"reached": col("row_count")},
        group=["week_start"],
    ).selectExpr(*join_keys, "reached - row_count + 1 AS chart_rank")

    movie_window = Window.partitionBy("movie_key").orderBy(unix_date("week_start"))
    prior_week_window = movie_window.rangeBetween(-7, -7)
    return (
        join_skewed(
            weekly_df, ranks_df, join_keys, spread_by=["movie_key"], counts=counts_df
        )
        .withColumns(
            {
                "previous_rank": F.max("chart_rank").over(prior_week_window),
                "previous_revenue": F.max("week_revenue").over(prior_week_window),
                "weeks_on_chart": count("*").over(movie_window),
            }
        )
        .join(build_movie_labels(titles_df, movies_df), "movie_key", "left")
        .select(
            "week_start",
            "movie_key",
            display_title().alias("movie_title"),
            "week_revenue",
            "chart_rank",
            "previous_rank",
            safe_divide("week_revenue", "previous_revenue").alias("hold_ratio"),
            "weeks_on_chart",
        )
    )


def _month() -> Column:
    return period_start("revenue_date", "month").alias("month_start")


def _year() -> Column:
    return year("revenue_date").cast("bigint").alias("revenue_year")


def _revenue_aggregates() -> tuple[Column, Column]:
    return F.sum("revenue").alias("total_revenue"), count("*").alias("row_count")


def _rollup_aggregates() -> tuple[Column, Column]:
    return F.sum("total_revenue").alias("total_revenue"), F.sum("row_count").alias(
        "row_count"
    )
