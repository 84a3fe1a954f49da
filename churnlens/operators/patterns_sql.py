"""Reference SQL (DuckDB dialect) for :mod:`churnlens.operators.patterns`."""

from churnlens.operators.revenue_sql import _iso

USAGE_PATHS_TO_CHURN_SQL = f"""
WITH left_on AS (SELECT account_id, MIN({_iso('churn_date')}) AS day FROM churn_events GROUP BY account_id),
used AS (
    SELECT DISTINCT s.account_id, l.account_id IS NOT NULL AS gone, lower(trim(u.feature_name)) AS f, {_iso('u.usage_date')} AS d,
           CASE WHEN l.account_id IS NULL THEN DATE '2025-12-31' ELSE l.day END AS final
    FROM feature_usage u JOIN subscriptions s USING (subscription_id) LEFT JOIN left_on l ON l.account_id = s.account_id
    WHERE s.account_id IS NOT NULL
),
late AS (SELECT account_id, gone, f, d FROM used WHERE d BETWEEN final - 89 AND final),
paths AS (
    SELECT account_id, gone, f AS feature_1, NULL AS feature_2, NULL AS feature_3 FROM late
    UNION SELECT a.account_id, a.gone, a.f, b.f, NULL FROM late a JOIN late b ON b.account_id = a.account_id AND b.d > a.d
    UNION SELECT a.account_id, a.gone, a.f, b.f, c.f
    FROM late a JOIN late b ON b.account_id = a.account_id AND b.d > a.d JOIN late c ON c.account_id = b.account_id AND c.d > b.d
),
sizes AS (SELECT COUNT(DISTINCT account_id) FILTER (WHERE gone) AS churned, COUNT(DISTINCT account_id) FILTER (WHERE NOT gone) AS kept FROM late)
SELECT feature_1, feature_2, feature_3, COUNT(*) FILTER (WHERE gone) AS churned_accounts, COUNT(*) FILTER (WHERE NOT gone) AS kept_accounts,
       churned_accounts / ANY_VALUE(churned) AS churned_share, kept_accounts / NULLIF(ANY_VALUE(kept), 0) AS kept_share
FROM paths, sizes GROUP BY ALL HAVING churned_accounts > 0 AND churned_accounts * 100 >= 5 * ANY_VALUE(churned)
"""
