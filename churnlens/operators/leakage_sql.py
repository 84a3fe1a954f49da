"""Reference SQL (DuckDB dialect) for unbilled use, restated months and use after a downgrade."""

from churnlens.operators.audit_sql import DAILY_USAGE_AUDIT_SQL
from churnlens.operators.revenue_sql import SUBSCRIPTION_MONTH_ACTUALS_SQL, _facts_ctes, _iso

REVENUE_LEAKAGE_SQL = f"""
WITH daily AS ({DAILY_USAGE_AUDIT_SQL}),
months AS ({SUBSCRIPTION_MONTH_ACTUALS_SQL}),
misuse AS (
    SELECT subscription_id, CAST(date_trunc('month', cl_date) AS DATE) AS month, account_id,
           COUNT(DISTINCT cl_date) AS misuse_days
    FROM daily WHERE usage_status LIKE 'Incorrect%' GROUP BY ALL
)
SELECT m.subscription_id, m.month, m.account_id, m.misuse_days, CAST(s.mrr_amount AS DECIMAL(38,2)) AS leaked_usd
FROM misuse m JOIN subscriptions s USING (subscription_id)
LEFT JOIN months a ON a.subscription_id = m.subscription_id AND a.month_trunc = m.month
WHERE s.mrr_amount > 0 AND COALESCE(a.act_month_usd + a.refund_amount_usd, 0) = 0
"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH {_facts_ctes(False)},
closes AS (SELECT month_trunc, CAST(month_trunc + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP) AS closed_at FROM calendar_month),
known_churn AS (
    SELECT account_id, CAST(date_trunc('month', {_iso('churn_date')}) AS DATE) AS m, refund_amount_usd, loaded_at FROM churn_events
),
known_usage AS (
    SELECT subscription_id, month_trunc, SUM(usage_count) AS n
    FROM feature_usage JOIN closes
      ON month_trunc = date_trunc('month', {_iso('usage_date')}) AND loaded_at < closed_at
    GROUP BY ALL
),
closed AS (
    SELECT f.account_id, f.month_trunc,
           CASE WHEN EXISTS (SELECT 1 FROM known_churn k
                             WHERE k.account_id = f.account_id AND k.m < f.month_trunc AND k.loaded_at < c.closed_at
                               AND k.m >= date_trunc('month', f.start_date)
                               AND k.m IN (SELECT month_trunc FROM calendar_month))
                THEN 0 ELSE f.mrr_amount END
           - COALESCE((SELECT SUM(refund_amount_usd) FROM known_churn k
                       WHERE k.account_id = f.account_id AND k.m = f.month_trunc AND k.loaded_at < c.closed_at), 0) AS act,
           COALESCE(u.n, 0) AS n
    FROM facts f JOIN closes c USING (month_trunc)
    LEFT JOIN known_usage u ON u.subscription_id = f.subscription_id AND u.month_trunc = f.month_trunc
),
closed_rollup AS (SELECT account_id, month_trunc, SUM(act) AS act, SUM(n) AS n FROM closed GROUP BY ALL)
SELECT r.account_id, r.month_trunc, CAST(c.act AS DECIMAL(38,2)) AS closed_act_usd, r.act_month_usd AS final_act_usd,
       CAST(c.n AS BIGINT) AS closed_usage, r.usage_count AS final_usage
FROM rollup r JOIN closed_rollup c ON c.account_id IS NOT DISTINCT FROM r.account_id AND c.month_trunc = r.month_trunc
WHERE c.act <> r.act_month_usd OR c.n <> r.usage_count
"""

PREMIUM_USE_AFTER_DOWNGRADE_SQL = f"""
WITH contracts AS (
    SELECT * FROM (
        SELECT account_id, {_iso('start_date')} AS s, COALESCE({_iso('end_date')}, DATE '2999-01-01') AS e,
               list_position(['basic', 'pro', 'enterprise'], lower(trim(plan_tier))) AS level
        FROM subscriptions)
    WHERE account_id IS NOT NULL AND s <= e AND level > 0
),
used AS (
    SELECT DISTINCT s.account_id, lower(trim(u.feature_name)) AS feature, {_iso('u.usage_date')} AS d,
           CASE WHEN lower(trim(u.feature_name)) IN ('sso_login', 'audit_log', 'workflow_automation', 'custom_fields') THEN 3
                WHEN lower(trim(u.feature_name)) IN ('api_access', 'data_export', 'alerts', 'mobile_app') THEN 2 END AS need
    FROM feature_usage u JOIN subscriptions s USING (subscription_id)
)
SELECT account_id, feature, IF(need = 3, 'enterprise', 'pro') AS required_tier, COUNT(*) AS days,
       MIN(d) AS first_day, MAX(d) AS last_day
FROM used u
WHERE need IS NOT NULL
  AND EXISTS (SELECT 1 FROM contracts c WHERE c.account_id = u.account_id AND u.d BETWEEN c.s AND c.e)
  AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.account_id = u.account_id AND u.d BETWEEN c.s AND c.e AND c.level >= u.need)
  AND EXISTS (SELECT 1 FROM contracts c WHERE c.account_id = u.account_id AND c.e < u.d AND c.level >= u.need)
GROUP BY ALL
"""
