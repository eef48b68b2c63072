"""DuckDB reference queries that give the expected results for ``queries.audits``."""

from reeltally.queries.common_sql import (
    CHARGED_REQUESTS,
    IS_MATCH,
    as_json_object,
    select_metadata,
    as_money,
    share,
    utc_day,
    extract_json_scalar,
)

# Required columns per table. The first column is the primary key.
_REQUIRED_COLUMNS = {
    "bronze_revenue": "id, revenue_date, title, revenue, loaded_at, updated_at",
    "attempt_log": "attempt_id, batch_id, run_id, source_movie_id, loaded_at",
    "movie_control": """source_movie_id, source_title, first_revenue_date, estimated_release_year,
        attempt_count""",
    "fetch_batches": """batch_id, run_id, status, requests_used, reserved_requests, stop_requested,
        created_at""",
    "ingest_runs": "run_id, status, started_at",
}

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        count(*) FILTER ({columns.replace(",", " IS NULL OR")} IS NULL) AS incomplete_rows,
        count(*) - count(DISTINCT [{columns.partition(",")[0]}]) AS surplus_keys
    FROM {name}""" for name, columns in _REQUIRED_COLUMNS.items()
)

QUEUE_DRIFT = f"""
SELECT * FROM (
    SELECT source_movie_id, attempt_count, ifnull(n, 0) AS logged_attempts, last_attempt_id,
        logged_last_attempt_id, last_success_at, logged_last_success_at
    FROM movie_control FULL JOIN (
        SELECT source_movie_id, count(*) AS n,
            last(attempt_id ORDER BY requested_at NULLS FIRST, loaded_at, attempt_id)
                FILTER (is_final)
                AS logged_last_attempt_id,
            max(requested_at) FILTER {IS_MATCH} AS logged_last_success_at
        FROM attempt_log GROUP BY ALL
    ) USING (source_movie_id)
)
WHERE (attempt_count, last_attempt_id, last_success_at)
    IS DISTINCT FROM (logged_attempts, logged_last_attempt_id, logged_last_success_at)
"""

LEDGER_RECONCILIATION = """
SELECT *, CASE
    WHEN status IS NULL THEN 'not_in_ledger'
    WHEN status != 'loaded' THEN if(logged_attempts > 0, 'partly_published', 'unfinished')
    WHEN held_movies > 0 THEN 'holds_movies'
    ELSE if(logged_attempts = requests_used, 'ok', 'count_mismatch') END AS verdict
FROM (
    SELECT batch_id, status, requests_used,
        (SELECT count(*) FROM attempt_log l WHERE l.batch_id = ids.batch_id) AS logged_attempts,
        (SELECT count(*) FROM movie_control WHERE active_batch_id = ids.batch_id) AS held_movies
    FROM (
        SELECT batch_id FROM fetch_batches UNION SELECT batch_id FROM attempt_log
        UNION SELECT active_batch_id FROM movie_control WHERE active_batch_id IS NOT NULL
    ) ids LEFT JOIN fetch_batches USING (batch_id)
)
"""

RUN_HISTORY = f"""
SELECT run_id, status, started_at,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1000000 AS duration_seconds,
    (SELECT count(*) FROM bronze_revenue WHERE run_id = r.run_id) AS revenue_rows,
    (SELECT count(*) FROM fetch_batches WHERE run_id = r.run_id) AS batch_count,
    (SELECT count(*) FROM fetch_batches WHERE run_id = r.run_id AND status != 'loaded')
        AS unfinished_batches,
    (SELECT ifnull(sum({CHARGED_REQUESTS}), 0)::BIGINT FROM fetch_batches WHERE run_id = r.run_id)
        AS charged_requests,
    (SELECT count(*) FROM attempt_log WHERE run_id = r.run_id) AS logged_attempts,
    (SELECT count(DISTINCT source_movie_id) FROM attempt_log WHERE run_id = r.run_id AND {IS_MATCH})
        AS matched_movies
FROM ingest_runs r
"""

REVENUE_SPIKES = """
WITH levels AS (
    SELECT title, revenue_date + unnest([-3, -2, -1, 1, 2, 3]) AS revenue_date, peak FROM (
        SELECT title, revenue_date, max(revenue) AS peak FROM bronze_revenue WHERE revenue > 0
        GROUP BY ALL
    )
)
SELECT id, title, revenue_date, revenue, count(*) AS neighbor_days, max(peak) AS neighbor_peak
FROM bronze_revenue JOIN levels USING (title, revenue_date)
GROUP BY id, title, revenue_date, revenue HAVING count(*) >= 2 AND revenue > 10 * max(peak)
"""

LATENESS_PROFILE = f"""
SELECT date_trunc('month', revenue_date)::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER (days > 1) AS late_rows,
        {as_money("sum(revenue) FILTER (days > 1)")} AS late_revenue,
    count(*) FILTER (days < 0) AS future_rows,
        count(*) FILTER (updated_at > loaded_at) AS corrected_rows,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
    list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_lag, max(days) AS max_lag
FROM (SELECT *, {utc_day("loaded_at")} - revenue_date AS days FROM bronze_revenue) GROUP BY 1
"""

PAYLOAD_FIELDS = f"""
WITH objects AS (
    SELECT {as_json_object("payload")} AS doc, loaded_at FROM attempt_log WHERE doc IS NOT NULL
)
SELECT e.key AS field_name, CASE
        WHEN e.type = 'VARCHAR' THEN 'string'
        WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(e.type) END AS json_type,
    count(*) AS attempt_count, count(*) FILTER (e.value::VARCHAR = '"N/A"') AS not_available_count,
    count(*) / (SELECT count(*) FROM objects) AS share,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM objects, json_each(doc) e GROUP BY 1, 2
"""

UNMATCHED_WORKLIST = f"""
SELECT m.*, status, attempt_count, last_error, row_number() OVER by_stake AS priority,
    sum(total_revenue) OVER by_stake AS cumulative_revenue
FROM (
    SELECT source_movie_id, first(title ORDER BY revenue_date, id) AS source_title,
        count(*) AS row_count, sum(revenue) AS total_revenue
    FROM bronze_revenue ANTI JOIN (FROM attempt_log WHERE {IS_MATCH}) USING (source_movie_id)
    WHERE source_movie_id IS NOT NULL GROUP BY ALL
) m LEFT JOIN movie_control USING (source_movie_id)
WINDOW by_stake AS (ORDER BY total_revenue DESC, source_movie_id)
"""

MATCHES_NEEDING_REVIEW = f"""
SELECT *, ifnull(returned_imdb_id, '') = '' AS missing_id,
    returned_type IS DISTINCT FROM 'movie' AS wrong_type,
    (returned_year = requested_year::VARCHAR) IS NOT TRUE AS wrong_year,
    (SELECT {as_money("sum(revenue)")} FROM bronze_revenue WHERE source_movie_id = d.source_movie_id)
        AS total_revenue
FROM (
    SELECT c.source_movie_id, source_title, requested_year,
        {extract_json_scalar("payload", "Title")} AS returned_title,
            {extract_json_scalar("payload", "Year")} AS returned_year,
        {extract_json_scalar("payload", "Type")} AS returned_type,
            {extract_json_scalar("payload", "imdbID")} AS returned_imdb_id
    FROM movie_control c LEFT JOIN attempt_log ON attempt_id = last_attempt_id
    WHERE status = 'needs_review'
) d
"""

MATCH_RATE_HISTORY = f"""
WITH movies AS (
    SELECT source_movie_id, sum(revenue) AS amount, (
        SELECT min({utc_day("l.loaded_at")}) FROM attempt_log l
        WHERE l.source_movie_id = r.source_movie_id AND {IS_MATCH}
    ) AS since
    FROM bronze_revenue r WHERE source_movie_id IS NOT NULL GROUP BY source_movie_id
)
SELECT load_day, attempts, count(*) FILTER (since = load_day) AS newly_matched,
    count(since) AS matched_movies, {as_money("sum(amount)")} AS matched_revenue,
    {share("count(since)", "(SELECT count(*) FROM movies)")} AS match_rate
FROM (SELECT {utc_day("loaded_at")} AS load_day, count(*) AS attempts FROM attempt_log GROUP BY 1)
LEFT JOIN movies ON since <= load_day GROUP BY load_day, attempts
"""

_TRACKED_COLUMNS = "imdb_id, omdb_title, genres, imdb_rating, imdb_votes"
_HISTORY_WINDOW = (
    "(PARTITION BY source_movie_id ORDER BY omdb_fetched_at, loaded_at, attempt_id)"
)

ATTRIBUTE_HISTORY = f"""
SELECT source_movie_id, row_number() OVER {_HISTORY_WINDOW} AS version_number,
    omdb_fetched_at AS valid_from,
    lead(omdb_fetched_at) OVER {_HISTORY_WINDOW} AS valid_to, {_TRACKED_COLUMNS}
FROM (
    FROM ({select_metadata("attempt_log")}) WHERE omdb_fetched_at IS NOT NULL
    QUALIFY struct_pack({_TRACKED_COLUMNS}) IS DISTINCT FROM lag(struct_pack({_TRACKED_COLUMNS})) OVER {_HISTORY_WINDOW}
)
"""
