"""DuckDB reference SQL for the run audit. Full runs are checked against a step-by-step model."""

from reeltally.queries.common_sql import NOW
from reeltally.queries.ingest_sql import DELIVERY_VALIDATION_RESULTS

AUDITED_RUNS = f"""
SELECT * FROM ingest_runs
UNION ALL
SELECT run_id, 'staging.revenue_' || run_id, CASE
        WHEN NOT accepted THEN 'failed'
        WHEN (SELECT bool_or(status IN ('pending', 'retry_pending', 'in_progress'))
            FROM movie_control)
            THEN 'partial'
        ELSE 'succeeded' END,
    delivered_at, {NOW}, error
FROM revenue_deliveries JOIN ({DELIVERY_VALIDATION_RESULTS}) USING (run_id)
ANTI JOIN ingest_runs USING (run_id)
"""
