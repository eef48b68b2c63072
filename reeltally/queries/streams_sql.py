"""DuckDB reference SQL for the expected final results of ``queries.streams``, as batch queries."""

from reeltally.queries.batches_sql import READABLE_LINES
from reeltally.queries.common_sql import (
    ATTEMPT_FIELDS,
    FATAL_OUTCOMES,
    NOW,
    cleaned,
    utc_day,
    extract_json_scalar,
)
from reeltally.queries.ingest_sql import MERGED_REVENUE

DAILY_TOTALS = f"""
SELECT revenue_date, count(*) AS row_count, sum(revenue) AS total_revenue,
    count(*) - count({cleaned("distributor")}) AS missing_distributor_count,
    count(*) - count(theaters) AS missing_theaters_count,
    count(*) FILTER (revenue < 0) AS negative_revenue_count
FROM ({MERGED_REVENUE}) GROUP BY ALL
"""

LOG_WITH_FILES = f"""
SELECT {ATTEMPT_FIELDS}, loaded_at, source_uri, {extract_json_scalar("payload", "imdbID")} AS imdb_id FROM (
    FROM attempt_log
    UNION ALL BY NAME
    SELECT *, saved_at AS loaded_at, file_uri AS source_uri FROM ({READABLE_LINES})
)
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY saved_at NULLS FIRST, file_uri,
    place) = 1
"""

REQUEST_USAGE = f"""
SELECT {utc_day("requested_at")} AS request_day, count(*) AS requests,
    count(*) FILTER (outcome = 'succeeded') AS succeeded,
    count(*) FILTER (outcome = 'not_found') AS not_found,
    count(*) FILTER (outcome = 'needs_review') AS needs_review,
    count(*) FILTER (outcome = 'retry_pending') AS transient_errors,
    count(*) FILTER (outcome IN {FATAL_OUTCOMES}) AS fatal_errors, 900 - count(*) AS budget_left
FROM attempt_log WHERE requested_at IS NOT NULL GROUP BY 1
"""

SERVICE_OUTAGES = f"""
WITH failed AS (
    FROM attempt_log
    WHERE requested_at IS NOT NULL AND (outcome = 'retry_pending' OR outcome IN {FATAL_OUTCOMES})
), starts AS (
    SELECT run_id, requested_at AS first_failure_at FROM failed
    QUALIFY ifnull(epoch_us(requested_at) - lag(epoch_us(requested_at))
        OVER (PARTITION BY run_id ORDER BY requested_at) >= 300000000, true)
)
SELECT f.run_id, first_failure_at, max(requested_at) AS last_failure_at, count(*) AS failures,
    count(*) FILTER (outcome != 'retry_pending') AS fatal_failures
FROM failed f ASOF JOIN starts s ON f.run_id = s.run_id AND requested_at >= first_failure_at
GROUP BY ALL HAVING count(*) >= 3
"""

OVERDUE_BATCHES = f"""
SELECT * FROM (
    SELECT batch_id, run_id, created_at, reserved_requests, created_at + INTERVAL 1 HOUR AS deadline
    FROM fetch_batches
) b
WHERE reserved_requests > 0 AND deadline <= {NOW} AND NOT EXISTS (
    FROM attempt_log l WHERE l.batch_id = b.batch_id AND l.loaded_at BETWEEN created_at AND deadline
)
"""
