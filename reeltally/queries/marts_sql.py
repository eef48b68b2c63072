"""DuckDB reference SQL for the expected results of ``queries.marts``.

``distributor_key`` is omitted because DuckDB lacks the hash function that generates it.
"""

from reeltally.queries.common_sql import (
    IS_MATCH,
    blank,
    cleaned,
    select_latest_metadata,
    as_money,
    share,
)

CLEANED_REVENUE = f"""
SELECT id AS revenue_id, source_movie_id, revenue_date, title AS source_title, revenue, theaters,
    {cleaned("distributor")} AS distributor
FROM bronze_revenue
"""

CURRENT_METADATA = select_latest_metadata("attempt_log")

MOVIE_DIMENSION = f"""
SELECT source_movie_id AS movie_key, source_title, ifnull(omdb_title, source_title) AS movie_title,
    * EXCLUDE (source_movie_id, source_title, omdb_title, omdb_fetched_at)
FROM ({CURRENT_METADATA})
"""

DISTRIBUTOR_NAMES = f"""
SELECT ifnull(distributor, 'Unknown') AS distributor_name FROM ({CLEANED_REVENUE})
GROUP BY distributor
"""

REVENUE_FACTS = """
SELECT id AS revenue_id, source_movie_id AS movie_key, revenue_date, revenue, theaters
FROM bronze_revenue
"""

REVENUE_REPORT = f"""
SELECT id AS revenue_id, source_movie_id AS movie_key, revenue_date, revenue, theaters,
    if(source_movie_id IS NULL, 'Unknown movie [missing ID]', ifnull(
        movie_title, first(title) OVER (PARTITION BY source_movie_id ORDER BY revenue_date, id)
    )) AS movie_title,
    release_year, genres, director, country, imdb_id, imdb_rating, imdb_votes,
    ifnull({cleaned("distributor")}, 'Unknown') AS distributor_name
FROM bronze_revenue LEFT JOIN ({MOVIE_DIMENSION}) m ON m.movie_key = source_movie_id
"""

MATCH_FLAGGED_REVENUE = f"""
SELECT *, ifnull(source_movie_id IN (SELECT source_movie_id FROM attempt_log WHERE {IS_MATCH}),
    false)
    AS is_matched
FROM ({CLEANED_REVENUE})
"""

QUALITY_MEASURES = f"""
count(*) AS row_count, sum(revenue) AS total_revenue,
count(*) - count(distributor) AS missing_distributor_count,
count(*) - count(theaters) AS missing_theaters_count,
count(*) FILTER (theaters = 0) AS zero_theaters_count,
count(*) FILTER (theaters < 0) AS negative_theaters_count,
count(*) FILTER (revenue = 0) AS zero_revenue_count,
count(*) FILTER (revenue < 0) AS negative_revenue_count,
count(*) - count(source_movie_id) AS missing_movie_id_count,
count(*) FILTER (NOT is_matched) AS unmatched_movie_row_count,
{as_money("sum(revenue) FILTER (NOT is_matched)")} AS unmatched_movie_revenue,
{as_money("sum(revenue) FILTER (distributor IS NULL)")} AS revenue_missing_distributor,
{as_money("sum(revenue) FILTER (theaters IS NULL)")} AS revenue_missing_theaters
"""

DAILY_QUALITY = (
    f"SELECT revenue_date, {QUALITY_MEASURES} FROM ({MATCH_FLAGGED_REVENUE}) GROUP BY 1"
)


def _layer_metrics(layer: str) -> str:
    return f"""(SELECT count(*) FROM {layer}) AS {layer}_row_count,
    (SELECT {as_money("sum(revenue)")} FROM {layer}) AS {layer}_total_revenue,
    (SELECT count(*) FROM {layer} WHERE {blank("id")}) AS {layer}_missing_revenue_id_count,
    (SELECT count(*) - count(DISTINCT id) FROM {layer} WHERE NOT {blank("id")})
        AS {layer}_duplicate_revenue_id_count"""


def _dimension(name: str) -> str:
    return f"""(SELECT count(*) - count({name}) FROM {name}s) AS missing_{name}_dimension_key_count,
    (SELECT count({name}) - count(DISTINCT {name}) FROM {name}s) AS duplicate_{name}_key_count"""


def layer_summary(silver: str, gold: str, movies: str, distributors: str) -> str:
    """Build the reconciliation query for layers with id, movie, distributor and revenue columns."""
    return f"""
    WITH bronze AS (FROM bronze_revenue), silver AS ({silver}), gold AS ({gold}),
        movies AS ({movies}), distributors AS ({distributors}),
        orphans AS (FROM gold ANTI JOIN movies USING (movie))
    SELECT *,
        silver_row_count - bronze_row_count AS silver_minus_bronze_rows,
        gold_row_count - silver_row_count AS gold_minus_silver_rows,
        silver_total_revenue - bronze_total_revenue AS silver_minus_bronze_revenue,
        gold_total_revenue - silver_total_revenue AS gold_minus_silver_revenue,
        {share("matched_movie_count", "source_movie_count")} AS omdb_match_rate
    FROM (SELECT {_layer_metrics("bronze")}, {_layer_metrics("silver")},
        (SELECT count(*) - count(movie) FROM silver) AS silver_missing_movie_id_count,
        {_layer_metrics("gold")}, {_dimension("movie")}, {_dimension("distributor")},
        (SELECT count(DISTINCT movie) FROM silver) AS source_movie_count,
        (SELECT count(DISTINCT movie) FROM silver SEMI JOIN movies USING (movie))
            AS matched_movie_count,
        (SELECT count(DISTINCT movie) FROM silver ANTI JOIN movies USING (movie))
            AS unmatched_movie_count,
        (SELECT count(*) - count(movie) FROM gold) AS fact_missing_movie_id_count,
        (SELECT count(*) FROM orphans) AS fact_rows_without_movie_dimension,
        (SELECT count(*) FROM gold ANTI JOIN distributors USING (distributor))
            AS fact_rows_without_distributor_dimension,
        (SELECT {as_money("sum(revenue)")} FROM orphans) AS revenue_without_movie_dimension
    )"""


_EXPECTED_LAYER_ROWS = f"""SELECT id, source_movie_id AS movie, revenue,
    ifnull('=' || {cleaned("distributor")}, '') AS distributor FROM bronze_revenue"""

LAYER_SUMMARY = layer_summary(
    silver=_EXPECTED_LAYER_ROWS,
    gold=_EXPECTED_LAYER_ROWS,
    movies=f"SELECT movie_key AS movie FROM ({MOVIE_DIMENSION})",
    distributors=f"SELECT DISTINCT distributor FROM ({_EXPECTED_LAYER_ROWS})",
)

MODEL_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS model_name, count(*) AS row_count, {revenue} AS total_revenue FROM ({sql})"
    for name, sql, revenue in (
        ("silver_revenue", CLEANED_REVENUE, as_money("sum(revenue)")),
        ("silver_movies", CURRENT_METADATA, "NULL"),
        ("dim_movie", MOVIE_DIMENSION, "NULL"),
        ("dim_distributor", DISTRIBUTOR_NAMES, "NULL"),
        ("fact_daily_revenue", REVENUE_FACTS, as_money("sum(revenue)")),
        ("report_movie_revenue", REVENUE_REPORT, as_money("sum(revenue)")),
        ("report_data_quality_daily", DAILY_QUALITY, as_money("sum(total_revenue)")),
        (
            "report_data_quality_summary",
            LAYER_SUMMARY,
            as_money("sum(gold_total_revenue)"),
        ),
    )
)
