"""Reference SQL (DuckDB dialect) for the daily usage audit.

A subscription's days are a list, and its first churn day among them decides from when on it has churned.
"""

from churnlens.operators.revenue_sql import STAGED_CTES


def _daily_sql(dedupe_churn: bool) -> str:
    copies = "1" if dedupe_churn else "greatest(1, len([d FOR d IN churn_days IF d = cl_date]))"
    return f"""
WITH {STAGED_CTES},
days AS (SELECT list(cl_date) AS every_day FROM calendar WHERE cl_date >= DATE '2023-01-01'),
churned AS (SELECT account_id, list(churn_date) AS churn_days FROM c WHERE churn_date IS NOT NULL GROUP BY account_id),
lives AS (
    SELECT s.*, coalesce(churn_days, []) AS churn_days,
           [d FOR d IN every_day IF d >= date_trunc('month', date_trunc('month', start_date) - INTERVAL 1 DAY)] AS own_days
    FROM s CROSS JOIN days LEFT JOIN churned USING (account_id)
    WHERE start_date IS NOT NULL
),
lines AS (
    SELECT * EXCLUDE (own_days), unnest(own_days) AS cl_date, list_min(list_intersect(churn_days, own_days)) AS first_churn FROM lives
),
states AS (
    SELECT *, (subscription_id, cl_date) IN (SELECT (subscription_id, usage_date) FROM u WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL) AS used,
           coalesce(cl_date >= first_churn, false) AS churned, unnest(range({copies})) AS copy
    FROM lines
)
SELECT subscription_id, account_id, cl_date, plan_tier AS subscription_tier, start_date, coalesce(end_date, DATE '2999-01-01') AS end_date,
       CAST(used AS INTEGER) AS is_used, CAST(churned AS INTEGER) AS is_churned, CAST(cl_date = start_date AS INTEGER) AS is_started,
       CASE WHEN cl_date >= start_date AND coalesce(cl_date <= end_date, true) AND NOT churned THEN 'Correct'
            ELSE IF(used, 'Incorrect Used ', 'Correct Not Used ')
                 || CASE WHEN cl_date >= start_date AND coalesce(cl_date <= end_date, true) THEN 'After Churn'
                         WHEN cl_date >= end_date THEN 'After Expiration' ELSE 'Before Start' END END AS usage_status
FROM states
"""


DAILY_USAGE_AUDIT_SQL = _daily_sql(False)
DAILY_USAGE_AUDIT_DEDUP_CHURN_SQL = _daily_sql(True)
