"""Expected results of ``queries.batches`` in DuckDB SQL."""

from reeltally.queries.common_sql import (
    ATTEMPT_FIELDS,
    FATAL_OUTCOMES,
    NOW,
    as_json_object,
    blank,
    utc_day,
    extract_json_scalar,
)
from reeltally.queries.lookups_sql import select_lookup_attempts

_TEXT = ("VARCHAR", "'VARCHAR'")
_NUMBER = ("BIGINT", "'BIGINT', 'UBIGINT'")

# Maps each typed attempt field to its SQL type and accepted JSON types.
_FIELD_TYPES = {
    "attempt_id": _TEXT,
    "batch_id": _TEXT,
    "run_id": _TEXT,
    "source_movie_id": _NUMBER,
    "requested_title": _TEXT,
    "requested_year": _NUMBER,
    "requested_at": ("TIMESTAMPTZ", "'VARCHAR'"),
    "http_status": _NUMBER,
    "error_message": _TEXT,
    "outcome": _TEXT,
    "is_final": ("BOOLEAN", "'BOOLEAN'"),
}
_TYPED_FIELDS = ", ".join(
    f"""CASE WHEN json_type(doc, '$.{name}') IN ({json_types})
        THEN try_cast(json_extract_string(doc, '$.{name}') AS {sql_type}) END AS {name}"""
    for name, (sql_type, json_types) in _FIELD_TYPES.items()
)
_HAS_TYPE_MISMATCH = " OR ".join(
    f"({name} IS NULL AND json_type(doc, '$.{name}') != 'NULL')"
    for name in _FIELD_TYPES
)

_FILE_LINES = f"""
SELECT *, CASE WHEN doc IS NULL OR {_HAS_TYPE_MISMATCH} THEN 'malformed'
    WHEN attempt_id || batch_id || run_id || source_movie_id IS NULL THEN 'incomplete' END AS fault
FROM (
    SELECT *, {_TYPED_FIELDS}, nullif(json_extract(doc, '$.payload')::VARCHAR, 'null') AS payload
    FROM (
        SELECT *, {as_json_object("line")} AS doc FROM (
            SELECT file_uri, saved_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
            FROM (SELECT *, string_split(file_text, chr(10)) AS lines FROM attempt_files)
        ) WHERE NOT {blank("line")}
    )
)
"""

READABLE_LINES = (
    f"FROM ({_FILE_LINES}) QUALIFY count(fault) OVER (PARTITION BY file_uri) = 0"
)

FILE_VALIDATION_RESULTS = f"""
SELECT file_uri, count(line) AS line_count,
    count(*) FILTER (fault = 'malformed') AS malformed_lines,
    count(*) FILTER (fault = 'incomplete') AS incomplete_lines,
    min(place) FILTER (fault IS NOT NULL) AS first_bad_line, count(fault) = 0 AS readable
FROM attempt_files LEFT JOIN ({_FILE_LINES}) USING (file_uri) GROUP BY ALL
"""

FILE_ATTEMPTS = f"""
SELECT file_uri, {ATTEMPT_FIELDS}, {extract_json_scalar("payload", "imdbID")} AS imdb_id
FROM ({READABLE_LINES})
"""

EXPORTED_ATTEMPTS = f"""
SELECT * REPLACE ({as_json_object("payload")} AS payload), {extract_json_scalar("payload", "imdbID")} AS imdb_id
FROM staged_attempts
"""

LEDGER_WITH_FILE_USAGE = f"""
SELECT batch_id, CASE WHEN readable THEN 'ready' ELSE status END AS status,
    coalesce(line_count, requests_used) AS requests_used, reserved_requests,
    CASE WHEN readable THEN b.file_uri IN (SELECT file_uri FROM ({_FILE_LINES})
        WHERE outcome IN {FATAL_OUTCOMES})
        ELSE stop_requested END AS stop_requested
FROM fetch_batches b
LEFT JOIN (FROM ({FILE_VALIDATION_RESULTS}) WHERE readable) f ON f.file_uri = b.file_uri
    AND status != 'loaded'
"""

_MOVIES_TO_FETCH = """movie_control WHERE status = 'in_progress' AND last_success_at IS NULL
    AND active_batch_id IN (
        SELECT batch_id FROM fetch_batches ANTI JOIN attempt_files USING (file_uri)
        WHERE status = 'creating'
    )"""

_OPEN_ATTEMPTS = f"""
SELECT b.batch_id AS staged_batch_id, l.*, true AS replayed
FROM fetch_batches b JOIN ({READABLE_LINES}) l ON l.file_uri = b.file_uri
WHERE status IN ('creating', 'ready')
UNION ALL BY NAME
SELECT active_batch_id AS staged_batch_id, active_batch_id AS batch_id, a.*,
    source_movie_id || '/' || requested_year AS attempt_id, false AS replayed
FROM ({select_lookup_attempts(_MOVIES_TO_FETCH)}) a JOIN movie_control USING (source_movie_id)
QUALIFY count(*) FILTER (outcome IN {FATAL_OUTCOMES}) OVER (
    PARTITION BY active_batch_id ORDER BY source_movie_id
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
) = 0
"""

OPEN_BATCH_ATTEMPTS = f"""
SELECT staged_batch_id AS batch_id, source_movie_id, requested_title, requested_year, http_status,
    outcome, error_message, is_final, replayed
FROM ({_OPEN_ATTEMPTS})
"""


def _verdicts(ledger_table: str, staging_table: str) -> str:
    return f"""
    SELECT *, CASE
        WHEN expected_rows != staged_rows OR surplus_attempts + foreign_rows > 0
            THEN 'Batch contents do not match manifest'
        WHEN unassigned_rows > 0 THEN 'Unassigned movie'
        WHEN bad_final_movies > 0 THEN 'Expected one final outcome per processed movie' END AS error
    FROM (
        SELECT b.batch_id, requests_used AS expected_rows, count(attempt_id) AS staged_rows,
            count(attempt_id) - count(DISTINCT attempt_id) AS surplus_attempts,
            count(*) FILTER (s.batch_id != b.batch_id) AS foreign_rows,
            count(attempt_id) FILTER (active_batch_id IS DISTINCT FROM b.batch_id)
                AS unassigned_rows,
            count(DISTINCT source_movie_id) FILTER (finals != 1) AS bad_final_movies
        FROM {ledger_table} b
        LEFT JOIN (
            SELECT *, count(*) FILTER (is_final)
                OVER (PARTITION BY staged_batch_id, source_movie_id)
                AS finals
            FROM {staging_table}
        ) s ON staged_batch_id = b.batch_id
        LEFT JOIN movie_control USING (source_movie_id)
        WHERE b.status = 'loading' GROUP BY ALL
    )"""


BATCH_VALIDATION_RESULTS = _verdicts("fetch_batches", "staged_attempts")

_VALID_BATCH_IDS = (
    f"(SELECT batch_id FROM ({BATCH_VALIDATION_RESULTS}) WHERE error IS NULL)"
)

APPENDED_LOG = f"""
SELECT *, {utc_day("loaded_at")} AS load_day FROM (
    FROM attempt_log
    UNION ALL
    SELECT s.* EXCLUDE (staged_batch_id), {NOW}, file_uri
    FROM staged_attempts s JOIN fetch_batches b ON b.batch_id = staged_batch_id
    WHERE staged_batch_id IN {_VALID_BATCH_IDS} AND attempt_id NOT IN (SELECT attempt_id FROM attempt_log)
    QUALIFY s.batch_id = min(s.batch_id) OVER (PARTITION BY attempt_id)
)
"""

FINALIZED_QUEUE = f"""
WITH tried AS (
    FROM staged_attempts WHERE staged_batch_id IN {_VALID_BATCH_IDS}
), held AS (
    FROM movie_control WHERE active_batch_id IN {_VALID_BATCH_IDS}
)
SELECT * FROM movie_control ANTI JOIN held USING (source_movie_id)
UNION ALL BY NAME
SELECT * EXCLUDE (active_batch_id, claimed_at)
    REPLACE ('retry_pending' AS status, {NOW} + INTERVAL 24 HOURS AS next_retry_at)
FROM held ANTI JOIN tried USING (source_movie_id)
UNION ALL BY NAME
SELECT source_movie_id, source_title, first_revenue_date, first_distributor, estimated_release_year,
    requested_year AS last_requested_year,
    if(outcome = 'succeeded', {extract_json_scalar("payload", "imdbID")}, matched_imdb_id) AS matched_imdb_id,
    if(outcome IN {FATAL_OUTCOMES}, 'retry_pending', outcome) AS status,
    attempt_count + (SELECT count(*) FROM tried n WHERE n.source_movie_id = t.source_movie_id)
        AS attempt_count,
    requested_at AS last_attempt_at,
    if(outcome = 'succeeded', requested_at, last_success_at) AS last_success_at,
    t.http_status, error_message AS last_error,
    {NOW} + to_hours(if(outcome IN {FATAL_OUTCOMES}, 24, if(outcome = 'retry_pending', 1, NULL)))
        AS next_retry_at,
    attempt_id AS last_attempt_id
FROM held JOIN tried t USING (source_movie_id) WHERE is_final
"""

RECOVERED_BATCHES = f"""
WITH fetched AS ({_OPEN_ATTEMPTS}), ledger AS (
    SELECT b.* REPLACE (
        if(n IS NULL, status, 'loading') AS status,
        coalesce(n, requests_used) AS requests_used,
        coalesce(refusals > 0, stop_requested) AS stop_requested
    )
    FROM fetch_batches b LEFT JOIN (
        SELECT staged_batch_id, count(*) AS n, count(*) FILTER (outcome IN {FATAL_OUTCOMES}) AS refusals
        FROM fetched GROUP BY ALL
    ) ON staged_batch_id = batch_id
    WHERE b.status IN ('creating', 'ready', 'loading')
), staging AS (
    FROM staged_attempts ANTI JOIN fetched USING (staged_batch_id) UNION ALL BY NAME FROM fetched
), checked AS (
    SELECT ledger.*, if(status != 'loading', 'no_attempts', if(error IS NULL, NULL, 'rejected'))
        AS problem
    FROM ledger LEFT JOIN ({_verdicts("ledger", "staging")}) USING (batch_id)
)
SELECT batch_id, if(problem IS NULL, 'loaded', status) AS status, requests_used, reserved_requests,
    stop_requested, if(problem IS NULL, {NOW}, loaded_at) AS loaded_at, problem,
    (SELECT count(problem || source_movie_id) FROM movie_control WHERE active_batch_id = batch_id)
        AS held_movies
FROM checked
"""

QUEUE_AFTER_RELEASE = f"""
WITH judged AS (
    SELECT c.*, CASE
        WHEN c.status IS DISTINCT FROM 'in_progress' THEN NULL
        WHEN b.batch_id IS NULL THEN 'unknown_batch'
        WHEN b.status = 'loaded' THEN 'batch_closed'
        WHEN b.file_uri IN (SELECT file_uri FROM attempt_files)
            OR b.batch_id IN (SELECT staged_batch_id FROM staged_attempts) THEN 'responses_kept'
        WHEN b.status = 'creating' THEN 'not_fetched'
        ELSE 'file_lost' END AS finding
    FROM movie_control c LEFT JOIN fetch_batches b ON b.batch_id = c.active_batch_id
)
SELECT source_movie_id, finding, if(freed, 'retry_pending', status) AS status, attempt_count,
    if(freed, {NOW} + INTERVAL 24 HOURS, next_retry_at) AS next_retry_at,
    if(freed, NULL, active_batch_id) AS active_batch_id, if(freed, NULL, claimed_at) AS claimed_at
FROM (SELECT *, finding NOT IN ('responses_kept', 'not_fetched') AS freed FROM judged)
"""
