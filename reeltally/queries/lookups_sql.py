"""Expected results of ``queries.lookups`` in DuckDB SQL."""

from reeltally.queries.common_sql import (
    CHARGED_REQUESTS,
    IS_DUE,
    NOW,
    as_json_object,
    trim,
    utc_day,
    extract_json_scalar,
)


def _said(key: str) -> str:
    return extract_json_scalar("response_text", key)


def _redact_credential(text: str) -> str:
    return f"replace({text}, 'demo-key-0000', '[REDACTED]')"


_CLASSIFIED_RESPONSES = f"""
SELECT title, requested_year, http_status, rule[1] AS outcome,
    CASE WHEN http_status IS NULL OR error = '' THEN rule[2] ELSE error END AS error_message,
    CASE WHEN rule[1] = 'succeeded' THEN {_said("imdbID")} END AS imdb_id
FROM (
    SELECT *, CASE
        WHEN http_status IS NULL THEN ['retry_pending', 'OMDb connection failure or timeout']
        WHEN http_status = 429 OR lower(error) LIKE '%limit%' THEN ['quota_exceeded']
        WHEN http_status IN (401, 403) OR lower(error) LIKE '%api key%' THEN ['configuration_error']
        WHEN http_status != 200 THEN ['retry_pending', 'HTTP ' || http_status]
        WHEN {_said("Response")} = 'True' AND {_said("imdbID")} != '' AND {_said("Type")} = 'movie'
            AND {_said("Year")} = requested_year::VARCHAR THEN ['succeeded']
        WHEN {_said("Response")} = 'True' THEN ['needs_review']
        WHEN {trim("lower(error)")} = 'movie not found!' THEN ['not_found']
        ELSE ['retry_pending', 'Invalid OMDb response'] END AS rule
    FROM (SELECT DISTINCT *, coalesce({_redact_credential(_said("Error"))}, '') AS error
        FROM lookup_responses)
)
"""


def select_lookup_attempts(movies_sql: str) -> str:
    """Build a query for the lookup attempts of the given ``movie_control`` rows."""
    return f"""
    WITH answered AS (
        SELECT source_movie_id, q.requested_year, source_title AS requested_title, r.http_status,
            coalesce(outcome, 'retry_pending') AS outcome,
            CASE WHEN outcome IS NULL THEN 'OMDb connection failure or timeout'
                ELSE error_message END
                AS error_message,
            imdb_id, q.requested_year = estimated_release_year AS is_first
        FROM (SELECT *, estimated_release_year - unnest([0, 1]) AS requested_year FROM {movies_sql}) q
        LEFT JOIN ({_CLASSIFIED_RESPONSES}) r ON title = source_title AND r.requested_year = q.requested_year
    )
    SELECT * EXCLUDE (imdb_id, is_first), NOT is_first OR outcome != 'not_found' AS is_final,
        imdb_id
    FROM answered WHERE is_first OR source_movie_id IN (
        SELECT source_movie_id FROM answered WHERE is_first AND outcome = 'not_found'
    )"""


RESPONSE_OUTCOMES = f"SELECT * EXCLUDE (imdb_id) FROM ({_CLASSIFIED_RESPONSES})"

DUE_MOVIE_ATTEMPTS = select_lookup_attempts(f"movie_control WHERE {IS_DUE}")

REDACTED_PAYLOADS = f"""
SELECT title, requested_year, body IS NOT NULL AS has_payload, {_redact_credential("body")} AS payload,
    coalesce(len(string_split(body, 'demo-key-0000')) - 1, 0) AS redactions,
    {_redact_credential(extract_json_scalar("body", "Error"))} AS error_text,
    {_redact_credential(extract_json_scalar("body", "Poster"))} AS poster
FROM (
    SELECT DISTINCT title, requested_year,
        CASE WHEN http_status IS NOT NULL
            THEN json({as_json_object("response_text")})::VARCHAR END AS body
    FROM lookup_responses
)
"""

BUDGET_BALANCES = f"""
WITH charges AS (
    SELECT DISTINCT run_id, budget_day,
        sum(charge) OVER (PARTITION BY budget_day)::BIGINT AS day_charged,
        sum(charge) OVER (PARTITION BY run_id)::BIGINT AS run_charged,
        sum(charge * (status != 'loaded')::INT) OVER (PARTITION BY budget_day)::BIGINT
            AS held_requests
    FROM (SELECT *, {utc_day("created_at")} AS budget_day, {CHARGED_REQUESTS} AS charge FROM fetch_batches)
)
SELECT *, least(daily_budget - day_charged, run_budget - run_charged) AS remaining,
    greatest(least(floor(remaining / 2), 50), 0)::BIGINT AS movie_limit
FROM (
    SELECT unnest([900, 100])::BIGINT AS daily_budget, unnest([900, 60])::BIGINT AS run_budget, *
    FROM charges
)
"""

BACKLOG_PLAN = f"""
SELECT *, ceil(queue_position / 50)::BIGINT AS batch_number,
    DATE '2024-01-30' + ceil(queue_position / 450)::INT AS planned_day
FROM (
    SELECT source_movie_id, source_title, rank() OVER (ORDER BY source_movie_id) AS queue_position
    FROM movie_control WHERE {IS_DUE}
)
"""

QUEUE_AFTER_CLAIM = f"""
WITH spent AS (
    SELECT greatest(
        coalesce(sum({CHARGED_REQUESTS}) FILTER (run_id = 'run_1'), 0),
        coalesce(sum({CHARGED_REQUESTS}) FILTER ({utc_day("created_at")} = DATE '2024-01-30'), 0)
    ) AS requests FROM fetch_batches
), taken AS (
    SELECT source_movie_id FROM ({BACKLOG_PLAN})
    WHERE queue_position <= 50 AND 2 * queue_position <= 900 - (SELECT requests FROM spent)
        AND 'fetch_run_1_1' NOT IN (SELECT batch_id FROM fetch_batches)
)
SELECT source_movie_id, c.status, attempt_count, next_retry_at, active_batch_id, claimed_at,
    b.status AS batch_status, reserved_requests
FROM movie_control c LEFT JOIN fetch_batches b ON batch_id = active_batch_id
ANTI JOIN taken USING (source_movie_id)
UNION ALL
SELECT source_movie_id, 'in_progress', attempt_count, next_retry_at, 'fetch_run_1_1', {NOW},
    'creating', 2 * count(*) OVER ()
FROM movie_control SEMI JOIN taken USING (source_movie_id)
"""
