"""Expected results of ``queries.dashboard`` in DuckDB SQL."""

from reeltally.queries.common_sql import PERIOD, share, trim
from reeltally.queries.marts_sql import (
    CLEANED_REVENUE,
    MATCH_FLAGGED_REVENUE,
    QUALITY_MEASURES,
    REVENUE_REPORT,
)

REVENUE_TREND = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', revenue_date)::DATE AS period_start,
        sum(revenue) AS total_revenue, count(*) AS row_count,
        count(DISTINCT source_movie_id) AS movie_count
    FROM bronze_revenue GROUP BY 2"""
    for grain in ("day", "week", "month", "year")
)

MOVIE_RANKING = f"""
SELECT period,
    row_number() OVER (PARTITION BY period ORDER BY sum(revenue) DESC, movie_key NULLS LAST)
        AS revenue_rank,
    movie_key, movie_title, sum(revenue) AS total_revenue, count(*) AS row_count
FROM (SELECT *, {PERIOD} AS period FROM ({REVENUE_REPORT}))
GROUP BY period, movie_key, movie_title QUALIFY revenue_rank <= 10
"""

DISTRIBUTOR_RANKING = f"""
SELECT period,
    row_number() OVER (PARTITION BY period ORDER BY sum(revenue) DESC, distributor NULLS LAST)
        AS revenue_rank,
    ifnull(distributor, 'Unknown') AS distributor_name, distributor IS NULL AS distributor_missing,
    sum(revenue) AS total_revenue, count(DISTINCT source_movie_id) AS movie_count
FROM (SELECT *, {PERIOD} AS period FROM ({CLEANED_REVENUE}))
GROUP BY period, distributor QUALIFY revenue_rank <= 10
"""

TOP_MOVIE_DETAIL = f"""
SELECT revenue_id, movie_key, revenue_date, revenue, theaters, distributor_name,
    * EXCLUDE (revenue_id, movie_key, revenue_date, revenue, theaters, distributor_name)
FROM ({REVENUE_REPORT}) WHERE movie_key = (
    SELECT source_movie_id FROM bronze_revenue WHERE source_movie_id IS NOT NULL
    GROUP BY 1 ORDER BY sum(revenue) DESC, 1 LIMIT 1
)
"""

PERIOD_QUALITY = f"""
SELECT period, count(DISTINCT revenue_date) AS days_with_data, {QUALITY_MEASURES},
    count(*) FILTER (NOT is_matched) / count(*) AS unmatched_row_share
FROM (SELECT *, {PERIOD} AS period FROM ({MATCH_FLAGGED_REVENUE})) GROUP BY period
"""

DASHBOARD_CUBE = f"""
SELECT grouping(revenue_year) = 0 AS by_year, grouping(distributor) = 0 AS by_distributor,
    grouping(is_matched) = 0 AS by_match, revenue_year, distributor, is_matched AS "matched",
    count(*) AS row_count, sum(revenue) AS total_revenue,
    count(DISTINCT source_movie_id) AS movie_count, max(theaters) AS max_theaters
FROM (SELECT *, year(revenue_date) AS revenue_year FROM ({MATCH_FLAGGED_REVENUE}))
GROUP BY CUBE (revenue_year, distributor, is_matched) HAVING count(*) > 0
"""

GENRE_REVENUE = f"""
WITH listed AS (
    SELECT *, list_distinct([nullif({trim("part")}, '') FOR part IN string_split(genres, ',')])
        AS parts
    FROM ({REVENUE_REPORT})
), per_movie AS (
    SELECT revenue_year, genre, movie_key, imdb_rating, ways, sum(revenue) AS amount FROM (
        SELECT *, year(revenue_date) AS revenue_year, greatest(len(parts), 1) AS ways,
            unnest(if(len(parts) > 0, parts, ['Unknown'])) AS genre
        FROM listed
    ) GROUP BY ALL
)
SELECT revenue_year, genre, sum(amount) AS total_revenue,
    sum(amount::DOUBLE / ways) AS allocated_revenue, count(DISTINCT movie_key) AS movie_count,
    avg(imdb_rating) AS mean_rating
FROM per_movie GROUP BY ALL
"""

MARKET_SHARES = f"""
WITH monthly AS (
    SELECT date_trunc('month', revenue_date)::DATE AS month_start, distributor,
        sum(revenue) AS amount
    FROM ({CLEANED_REVENUE}) GROUP BY ALL
)
SELECT m.month_start, m.distributor, m.amount AS total_revenue,
    {share("m.amount", "sum(m.amount) OVER (PARTITION BY m.month_start)")} AS market_share,
    p.amount AS prior_year_revenue, {share("m.amount", "p.amount")} AS growth_factor
FROM monthly m LEFT JOIN monthly p ON p.distributor IS NOT DISTINCT FROM m.distributor
    AND p.month_start + INTERVAL 1 YEAR = m.month_start
"""

WEEKLY_CHART = f"""
WITH chart AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY week_revenue DESC) AS chart_rank FROM (
        SELECT date_trunc('week', revenue_date)::DATE AS week_start, movie_key, movie_title,
            sum(revenue) AS week_revenue
        FROM ({REVENUE_REPORT}) WHERE movie_key IS NOT NULL GROUP BY ALL
    )
)
SELECT c.*, p.chart_rank AS previous_rank,
    {share("c.week_revenue", "p.week_revenue")} AS hold_ratio,
    row_number() OVER (PARTITION BY c.movie_key ORDER BY c.week_start) AS weeks_on_chart
FROM chart c LEFT JOIN chart p ON p.movie_key = c.movie_key AND p.week_start + 7 = c.week_start
"""

RUNNING_REVENUE = """
SELECT *, revenue_date - min(revenue_date) OVER so_far AS days_since_opening,
    sum(day_revenue) OVER so_far AS revenue_to_date,
    sum(day_revenue) OVER (so_far RANGE INTERVAL 6 DAYS PRECEDING) AS trailing_week_revenue
FROM (
    SELECT source_movie_id AS movie_key, revenue_date, sum(revenue) AS day_revenue,
        max(theaters) AS theaters
    FROM bronze_revenue WHERE source_movie_id IS NOT NULL GROUP BY ALL
) WINDOW so_far AS (PARTITION BY movie_key ORDER BY revenue_date)
"""

LIFETIME_SUMMARY = f"""
WITH lifetimes AS (
    SELECT movie_key, movie_title, imdb_rating, imdb_votes, first_date,
        max(revenue_date) AS last_date,
        count(DISTINCT revenue_date) AS days_reported, sum(revenue) AS total_revenue,
        sum(revenue) FILTER (revenue_date <= first_date + 6) AS opening_week_revenue,
        max(theaters) AS peak_theaters
    FROM (SELECT *, min(revenue_date) OVER (PARTITION BY movie_key) AS first_date
        FROM ({REVENUE_REPORT}))
    WHERE movie_key IS NOT NULL GROUP BY ALL
), leaders AS (
    SELECT source_movie_id AS movie_key, distributor FROM ({CLEANED_REVENUE})
    WHERE distributor IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY source_movie_id ORDER BY sum(revenue) DESC,
        distributor) = 1
)
SELECT lifetimes.* EXCLUDE (peak_theaters),
    {share("total_revenue", "opening_week_revenue")} AS revenue_multiple, peak_theaters,
    distributor AS main_distributor
FROM lifetimes LEFT JOIN leaders USING (movie_key)
"""
