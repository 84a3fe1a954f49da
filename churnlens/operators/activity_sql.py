"""Reference SQL (DuckDB dialect) for active accounts and the last use before a ticket, by plain comparison of dates."""

from churnlens.operators.revenue_sql import _iso

_USED = f"""
used AS (
    SELECT DISTINCT u.subscription_id, s.account_id, {_iso('usage_date')} AS d, lower(trim(feature_name)) AS feature
    FROM feature_usage u LEFT JOIN subscriptions s ON s.subscription_id = u.subscription_id
    WHERE {_iso('usage_date')} IS NOT NULL
)"""

LAST_FEATURES_BEFORE_TICKET_SQL = f"""
WITH {_USED},
t AS (SELECT ticket_id, account_id, TRY_CAST(TRY_CAST(submitted_at AS TIMESTAMP) AS DATE) AS ticket_date FROM support_tickets),
l AS (SELECT ticket_id, max(d) AS last_use_date FROM t JOIN used USING (account_id) WHERE d <= ticket_date GROUP BY ticket_id)
SELECT ticket_id, t.account_id, ticket_date, last_use_date,
       coalesce((SELECT list(DISTINCT feature ORDER BY feature) FROM used WHERE used.account_id = t.account_id AND d = last_use_date), []) AS features
FROM t LEFT JOIN l USING (ticket_id)
"""

ACTIVE_CUSTOMERS_28_DAYS_SQL = f"""
WITH {_USED}
SELECT cl_date, count(DISTINCT subscription_id) AS active_subscriptions, count(DISTINCT account_id) AS active_accounts
FROM calendar LEFT JOIN used ON d BETWEEN cl_date - 27 AND cl_date
GROUP BY cl_date
"""
