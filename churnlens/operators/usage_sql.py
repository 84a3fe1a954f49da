"""Reference SQL (DuckDB dialect) for :mod:`churnlens.operators.usage`.

Approximate queries have no entry: their results are checked against exact
counts within the allowed error instead.
"""

from churnlens.operators.revenue_sql import _iso

CURRENT_CTE = f"""
cur AS (
    SELECT usage_id, subscription_id, {_iso('usage_date')} AS usage_date, feature_name, usage_count,
           error_count, is_beta_feature, loaded_at
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY usage_id ORDER BY loaded_at DESC) AS rn
          FROM feature_usage)
    WHERE rn = 1
)"""

FEATURE_ADOPTION_MONTHLY_SQL = f"""
WITH {CURRENT_CTE}
SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS usage_month, lower(trim(u.feature_name)) AS feature,
       COUNT(DISTINCT u.subscription_id) FILTER (WHERE u.usage_count > 0) AS active_subscriptions,
       COUNT(DISTINCT s.account_id) FILTER (WHERE u.usage_count > 0 AND u.subscription_id IS NOT NULL)
           AS active_accounts,
       CAST(COALESCE(SUM(u.usage_count), 0) AS BIGINT) AS usage_total,
       COALESCE(BOOL_OR(u.is_beta_feature), false) AS beta
FROM cur u LEFT JOIN subscriptions s ON s.subscription_id = u.subscription_id
WHERE u.usage_date IS NOT NULL
GROUP BY 1, 2
"""

FEATURE_ERROR_RATES_SQL = f"""
WITH {CURRENT_CTE}
SELECT lower(trim(feature_name)) AS feature, COUNT(*) AS usage_rows,
       CAST(COALESCE(SUM(usage_count), 0) AS BIGINT) AS usage_total,
       CAST(COALESCE(SUM(error_count), 0) AS BIGINT) AS errors,
       CASE WHEN COALESCE(SUM(usage_count), 0) <> 0
            THEN CAST(COALESCE(SUM(error_count), 0) AS DOUBLE) / SUM(usage_count) END AS error_rate,
       COUNT(DISTINCT subscription_id) AS subscriptions
FROM cur GROUP BY 1
"""

LATE_USAGE_ROWS_SQL = f"""
WITH u AS (SELECT {_iso('usage_date')} AS usage_date, loaded_at FROM feature_usage)
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS usage_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - usage_date > 2) AS late_rows,
       CAST(MAX(CAST(loaded_at AS DATE) - usage_date) AS INTEGER) AS max_delay_days
FROM u WHERE usage_date IS NOT NULL GROUP BY 1
"""

USAGE_ANOMALY_DAYS_SQL = f"""
WITH {CURRENT_CTE},
days AS (
    SELECT subscription_id, usage_date, CAST(SUM(COALESCE(usage_count, 0)) AS BIGINT) AS day_total
    FROM cur WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL GROUP BY 1, 2
),
scored AS (
    SELECT *, AVG(day_total) OVER (PARTITION BY subscription_id) AS mean_total,
           STDDEV_POP(day_total) OVER (PARTITION BY subscription_id) AS std_total,
           COUNT(*) OVER (PARTITION BY subscription_id) AS n
    FROM days
)
SELECT subscription_id, usage_date, day_total, mean_total, std_total,
       (day_total - mean_total) / std_total AS z
FROM scored WHERE n >= 14 AND std_total > 0 AND (day_total - mean_total) / std_total > 3
"""

ACCOUNT_USAGE_SUMMARY_SQL = f"""
WITH {CURRENT_CTE},
s AS (SELECT subscription_id, account_id, {_iso('start_date')} AS sd, {_iso('end_date')} AS ed
      FROM subscriptions),
per_sub AS (SELECT subscription_id, SUM(usage_count) AS u, MAX(usage_date) AS last FROM cur GROUP BY 1),
per_acct AS (
    SELECT s.account_id, COUNT(*) AS subscriptions,
           COUNT(*) FILTER (WHERE sd <= DATE '2025-12-31' AND (ed IS NULL OR ed >= DATE '2025-12-31'))
               AS active_subscriptions,
           SUM(p.u) AS usage_total, MAX(p.last) AS last_usage_date
    FROM s LEFT JOIN per_sub p ON p.subscription_id = s.subscription_id GROUP BY 1
),
t AS (SELECT account_id, COUNT(*) AS tickets, COUNT(*) FILTER (WHERE closed_at IS NULL) AS open_tickets
      FROM support_tickets GROUP BY 1),
c AS (SELECT account_id, COUNT(DISTINCT churn_event_id) AS churn_events FROM churn_events GROUP BY 1)
SELECT a.account_id,
       CAST(COALESCE(p.subscriptions, 0) AS BIGINT) AS subscriptions,
       CAST(COALESCE(p.active_subscriptions, 0) AS BIGINT) AS active_subscriptions,
       CAST(COALESCE(p.usage_total, 0) AS BIGINT) AS usage_total,
       p.last_usage_date,
       CAST(COALESCE(t.tickets, 0) AS BIGINT) AS tickets,
       CAST(COALESCE(t.open_tickets, 0) AS BIGINT) AS open_tickets,
       CAST(COALESCE(c.churn_events, 0) AS BIGINT) AS churn_events
FROM (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL) a
LEFT JOIN per_acct p ON p.account_id = a.account_id
LEFT JOIN t ON t.account_id = a.account_id
LEFT JOIN c ON c.account_id = a.account_id
"""
