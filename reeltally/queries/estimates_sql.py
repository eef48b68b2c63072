"""Expected result of the only exact query in ``queries.estimates``, in DuckDB SQL."""

REVENUE_DECAY = """
SELECT title, count(*) AS point_count, covar_pop(ln(amount), age) / var_pop(age) AS slope,
    avg(ln(amount)) - slope * avg(age) AS intercept, exp(7 * slope) AS weekly_retention
FROM (
    SELECT title, sum(revenue)::DOUBLE AS amount,
        revenue_date - min(revenue_date) OVER (PARTITION BY title) AS age
    FROM bronze_revenue GROUP BY title, revenue_date
)
WHERE age <= 55 AND amount > 0 GROUP BY title HAVING count(*) >= 7
"""
