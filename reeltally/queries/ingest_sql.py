"""Expected results of ``queries.ingest`` in DuckDB SQL."""

from reeltally.queries.common_sql import (
    as_date,
    as_decimal,
    as_integer,
    blank,
    cleaned,
    as_money,
)

_FLAGGED_RECORDS = f"""
SELECT *, {blank("id")} AS bad_id, {blank("title")} AS bad_title,
    {as_date("revenue_date")} IS NULL AS bad_date, {as_decimal("revenue")} IS NULL AS bad_revenue,
    NOT {blank("theaters")} AND {as_integer("theaters")} IS NULL AS bad_theaters
FROM revenue_staging
"""
_IS_INVALID = "(bad_id OR bad_title OR bad_date OR bad_revenue OR bad_theaters)"
_VALUES_STRUCT = "struct_pack(revenue_date, title, revenue, theaters, distributor)"

INVALID_RECORDS = f"SELECT * FROM ({_FLAGGED_RECORDS}) WHERE {_IS_INVALID}"

DUPLICATE_IDS = f"""
SELECT run_id, id, count(*) AS copies, count(DISTINCT {_VALUES_STRUCT}) AS versions
FROM revenue_staging WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

DELIVERY_VALIDATION_RESULTS = f"""
SELECT *, error IS NULL AS accepted FROM (
    SELECT *, CASE
        WHEN row_count = 0 THEN 'Source is empty'
        WHEN invalid_rows > 0 THEN 'Invalid source values'
        WHEN surplus_ids > 0 THEN 'Duplicate revenue IDs' END AS error
    FROM (
        SELECT d.run_id, source_file, count(r.run_id) AS row_count,
            count(*) FILTER {_IS_INVALID} AS invalid_rows,
            count(id) - count(DISTINCT id) AS surplus_ids
        FROM revenue_deliveries d LEFT JOIN ({_FLAGGED_RECORDS}) r ON r.run_id = d.run_id GROUP BY ALL
    )
)
"""


def _select_changes(records_sql: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT *, coalesce(lag(fresh) OVER (PARTITION BY id ORDER BY delivered_at, run_id), stored)
            AS former
        FROM (
            SELECT id, run_id, struct_pack(revenue_date := {as_date("revenue_date")}, title,
                revenue := {as_decimal("revenue")}, theaters := {as_integer("theaters")},
                distributor) AS fresh
            FROM {records_sql}
        )
        JOIN revenue_deliveries USING (run_id)
        LEFT JOIN (SELECT id, {_VALUES_STRUCT} AS stored FROM bronze_revenue) USING (id)
    ) WHERE fresh IS DISTINCT FROM former"""


_ACCEPTED_CHANGES = _select_changes(
    f"revenue_staging WHERE run_id IN (SELECT run_id FROM ({DELIVERY_VALIDATION_RESULTS}) WHERE accepted)"
)

CHANGE_FEED = f"""
SELECT run_id, id, CASE WHEN former IS NULL THEN 'insert' ELSE 'update' END AS change_type, fresh.*,
    former.revenue_date AS old_revenue_date, former.title AS old_title,
    former.revenue AS old_revenue, former.theaters AS old_theaters,
    former.distributor AS old_distributor
FROM ({_ACCEPTED_CHANGES})
"""

MERGED_REVENUE = f"""
WITH changed AS (
    SELECT *, min(delivered_at) OVER (PARTITION BY id) AS first_at FROM ({_ACCEPTED_CHANGES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, run_id DESC) = 1
)
SELECT * FROM bronze_revenue ANTI JOIN changed USING (id)
UNION ALL
SELECT id, b.source_movie_id, fresh.*, coalesce(b.loaded_at, first_at), delivered_at, c.run_id,
    c.source_file
FROM changed c LEFT JOIN bronze_revenue b USING (id)
"""

QUARANTINE_SUMMARY = f"""
WITH sorted AS (
    SELECT *, CASE WHEN {_IS_INVALID} THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY run_id, id, {_IS_INVALID}) > 1 THEN 'repeated'
        ELSE 'good' END AS kind
    FROM ({_FLAGGED_RECORDS})
), events AS (
    SELECT run_id, kind, NULL AS gained, NULL AS lost FROM sorted
    UNION ALL
    SELECT run_id, CASE WHEN former IS NULL THEN 'insert' ELSE 'update' END, fresh.revenue,
        former.revenue
    FROM ({_select_changes("sorted WHERE kind = 'good'")})
)
SELECT run_id, count(*) FILTER (kind IN ('invalid', 'repeated', 'good')) AS staged_rows,
    count(*) FILTER (kind = 'invalid') AS invalid_rows,
    count(*) FILTER (kind = 'repeated') AS repeated_rows,
    count(*) FILTER (kind = 'insert') AS inserted_rows,
    count(*) FILTER (kind = 'update') AS updated_rows,
    count(*) FILTER (kind = 'good') - count(gained) AS unchanged_rows,
    {as_money("sum(gained)")} - {as_money("sum(lost)")} AS revenue_change
FROM revenue_deliveries LEFT JOIN events USING (run_id) GROUP BY ALL
"""

_SILVER_ROW = f"""id, source_movie_id, revenue_date, title, revenue, theaters,
    {cleaned("distributor")}, date_trunc('month', revenue_date)::DATE AS month_start"""

MONTH_CHANGES = f"""
WITH earlier AS (SELECT {_SILVER_ROW} FROM bronze_revenue),
later AS (SELECT {_SILVER_ROW} FROM ({MERGED_REVENUE})),
differing AS (
    SELECT month_start, count(DISTINCT id) AS ids
    FROM ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier)) GROUP BY ALL
)
SELECT month_start, coalesce(a.n, 0) AS rows_before, {as_money("a.amount")} AS revenue_before,
    coalesce(b.n, 0) AS rows_after, {as_money("b.amount")} AS revenue_after,
    coalesce(ids, 0) AS changed_ids, ids IS NOT NULL AS rewritten
FROM (SELECT month_start, count(*) AS n, sum(revenue) AS amount FROM earlier GROUP BY ALL) a
FULL JOIN (SELECT month_start, count(*) AS n, sum(revenue) AS amount FROM later GROUP BY ALL) b
    USING (month_start)
LEFT JOIN differing USING (month_start)
"""
