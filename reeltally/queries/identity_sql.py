"""Expected results of ``queries.identity`` in DuckDB SQL."""

from reeltally.queries.common_sql import (
    IS_DUE,
    IS_MATCH,
    blank,
    cleaned,
    select_identities,
    select_latest_metadata,
    as_money,
    normalize_text,
)

_IDENTITIES_CTE = f"identities AS ({select_identities('bronze_revenue')})"

MOVIE_IDENTITIES = f"""
WITH {_IDENTITIES_CTE}
SELECT * FROM identities
JOIN (SELECT title AS source_title, count(*) AS row_count FROM bronze_revenue GROUP BY ALL)
    USING (source_title)
"""

REGISTERED_QUEUE = f"""
WITH {_IDENTITIES_CTE}, pool AS (
    FROM identities
    UNION
    SELECT source_movie_id, source_title, first_revenue_date, first_distributor FROM movie_control
), allowed AS (
    FROM identities WHERE (SELECT count(*) = count(DISTINCT source_movie_id) FROM pool)
)
SELECT c.* REPLACE (
    coalesce(a.first_revenue_date, c.first_revenue_date) AS first_revenue_date,
    coalesce(year(a.first_revenue_date), estimated_release_year) AS estimated_release_year
)
FROM movie_control c LEFT JOIN allowed a
    ON a.source_movie_id = c.source_movie_id AND status = 'pending' AND attempt_count = 0
UNION ALL BY NAME
SELECT *, year(first_revenue_date) AS estimated_release_year, 'pending' AS status,
    0 AS attempt_count
FROM allowed ANTI JOIN movie_control USING (source_movie_id)
"""

KEY_CHANGES = f"""
WITH {_IDENTITIES_CTE}
SELECT id, title, r.source_movie_id AS previous_movie_id, i.source_movie_id,
    CASE r.source_movie_id = i.source_movie_id
        WHEN true THEN 'unchanged' WHEN false THEN 'rekeyed' ELSE 'assigned' END AS key_change,
    loaded_at, updated_at, run_id
FROM bronze_revenue r JOIN identities i ON title = source_title
"""

MIGRATION_EFFECTS = f"""
WITH {_IDENTITIES_CTE}, moves AS (
    SELECT c.source_movie_id AS old_key, i.source_movie_id AS new_key
    FROM movie_control c JOIN identities i USING (source_title)
), migrated AS (
    SELECT l.* REPLACE (coalesce(new_key, source_movie_id) AS source_movie_id)
    FROM attempt_log l LEFT JOIN moves ON old_key = source_movie_id
)
SELECT i.source_title AS title, i.source_movie_id,
    (SELECT count(*) FROM moves WHERE new_key = i.source_movie_id AND old_key != new_key)
        AS old_keys,
    (SELECT count(*) FROM migrated l WHERE l.source_movie_id = i.source_movie_id)
        AS logged_attempts,
    i.source_movie_id IN (SELECT source_movie_id FROM attempt_log WHERE {IS_MATCH})
        AS matched_before,
    m.source_movie_id IS NOT NULL AS matched_after, m.imdb_id
FROM identities i LEFT JOIN ({select_latest_metadata("migrated")}) m
    ON m.source_movie_id = i.source_movie_id
"""

SUPERSEDED_MOVIES = f"""
WITH {_IDENTITIES_CTE}
SELECT c.source_movie_id, source_title, status, i.source_movie_id AS current_movie_id,
    (SELECT count(*) FROM bronze_revenue r WHERE r.source_movie_id = c.source_movie_id)
        AS revenue_rows,
    coalesce({IS_DUE}, false) AS still_due
FROM movie_control c LEFT JOIN identities i USING (source_title)
WHERE c.source_movie_id IS DISTINCT FROM i.source_movie_id
"""

RELEASES = f"""
WITH gaps AS (
    SELECT *, revenue_date - lag(revenue_date) OVER (PARTITION BY title ORDER BY revenue_date, id)
        AS gap
    FROM bronze_revenue
), numbered AS (
    SELECT *, count(*) FILTER (coalesce(gap > 180, true))
        OVER (PARTITION BY title ORDER BY revenue_date, id) AS release_number
    FROM gaps
)
SELECT title, release_number, min(revenue_date) AS first_date, max(revenue_date) AS last_date,
    max(revenue_date) - min(revenue_date) + 1 - count(DISTINCT revenue_date) AS missing_days,
    count(*) - count(DISTINCT revenue_date) AS surplus_rows, sum(revenue) AS total_revenue,
    first({cleaned("distributor")} ORDER BY revenue_date, id) AS opening_distributor
FROM numbered GROUP BY title, release_number
"""

FILM_GROUPS = f"""
WITH RECURSIVE traits AS (
    SELECT source_movie_id AS movie, 'title ' || {normalize_text("source_title")} AS trait
    FROM movie_control
    UNION ALL
    SELECT source_movie_id, 'id ' || matched_imdb_id FROM movie_control
    WHERE NOT {blank("matched_imdb_id")} AND matched_imdb_id != 'N/A'
), links AS (
    SELECT DISTINCT a.movie AS one, b.movie AS other FROM traits a JOIN traits b USING (trait)
), reach AS (
    FROM links UNION SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one
)
SELECT one AS source_movie_id, min(other) AS canonical_movie_id, count(*) AS group_size,
    {as_money("sum(amount)")} AS group_revenue
FROM reach LEFT JOIN (
    SELECT source_movie_id AS other, sum(revenue) AS amount FROM bronze_revenue GROUP BY ALL
) USING (other)
GROUP BY one
"""

SIMILAR_TITLES = f"""
WITH pieces AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS size FROM (
        SELECT DISTINCT title, substr(form, unnest(range(1, length(form) - 1)), 3) AS piece
        FROM (SELECT DISTINCT title, {normalize_text("title")} AS form FROM bronze_revenue)
    )
)
SELECT a.title AS title_a, b.title AS title_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.title < b.title
GROUP BY a.title, b.title, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""
