"""Reference SQL (DuckDB dialect) for the reports in :mod:`churnlens.operators.reports`.

Each builds on the plain-form SQL of the mart it reads and serves as a test oracle.
"""

from churnlens.operators.audit_sql import DAILY_USAGE_AUDIT_SQL
from churnlens.operators.revenue_sql import MONTHLY_ACCOUNT_REVENUE_SQL, _facts_ctes

_MART = f"mart AS ({MONTHLY_ACCOUNT_REVENUE_SQL})"
_DAILY = f"daily AS ({DAILY_USAGE_AUDIT_SQL})"

MRR_MOVEMENTS_SQL = f"""
WITH {_MART},
chg AS (
    SELECT *, act_month_usd - COALESCE(LAG(act_month_usd) OVER (
        PARTITION BY account_id ORDER BY cal_month), 0) AS change
    FROM mart
)
SELECT cal_month, payment_status, COUNT(*) AS accounts,
       CAST(SUM(act_month_usd) AS DECIMAL(38,2)) AS act_total,
       CAST(SUM(change) AS DECIMAL(38,2)) AS act_change
FROM chg GROUP BY 1, 2
"""

REVENUE_GAP_BY_MONTH_SQL = f"""
WITH {_MART}
SELECT cal_month,
       CAST(SUM(mrr_amount) AS DECIMAL(38,2)) AS expected_usd,
       CAST(SUM(act_month_usd) AS DECIMAL(38,2)) AS actual_usd,
       CAST(SUM(mrr_amount) - SUM(act_month_usd) AS DECIMAL(38,2)) AS gap_usd,
       COUNT(*) FILTER (WHERE mrr_amount > 0) AS accounts
FROM mart GROUP BY 1
"""

REVENUE_GAP_BY_ACCOUNT_SQL = f"""
WITH {_MART}
SELECT account_id,
       CAST(SUM(mrr_amount) AS DECIMAL(38,2)) AS expected_usd,
       CAST(SUM(act_month_usd) AS DECIMAL(38,2)) AS actual_usd,
       CAST(SUM(mrr_amount) - SUM(act_month_usd) AS DECIMAL(38,2)) AS gap_usd,
       COUNT(*) FILTER (WHERE mrr_amount > 0) AS billed_months,
       COUNT(*) FILTER (WHERE mrr_amount <> act_month_usd) AS gap_months
FROM mart GROUP BY 1
"""

STARTS_AND_CHURNS_SQL = f"""
WITH {_MART}
SELECT cal_month,
       COUNT(*) FILTER (WHERE is_started = 1) AS started_accounts,
       COUNT(*) FILTER (WHERE is_churned = 1) AS churned_accounts,
       COUNT(*) FILTER (WHERE act_month_usd <> 0) AS paying_accounts
FROM mart GROUP BY 1
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH {_MART},
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY cal_month
                                 ORDER BY act_month_usd DESC, account_id ASC NULLS FIRST) AS rk
    FROM mart
)
SELECT cal_month,
       COUNT(*) FILTER (WHERE act_month_usd > 0) AS paying_accounts,
       CAST(COALESCE(SUM(act_month_usd) FILTER (WHERE act_month_usd > 0), 0) AS DECIMAL(38,2)) AS act_total,
       CAST(COALESCE(SUM(act_month_usd) FILTER (WHERE act_month_usd > 0 AND rk <= 10), 0)
            AS DECIMAL(38,2)) AS top10_usd,
       CASE WHEN COALESCE(SUM(act_month_usd) FILTER (WHERE act_month_usd > 0), 0) <> 0
            THEN CAST(COALESCE(SUM(act_month_usd) FILTER (WHERE act_month_usd > 0 AND rk <= 10), 0) AS DOUBLE)
                 / CAST(SUM(act_month_usd) FILTER (WHERE act_month_usd > 0) AS DOUBLE) END AS top10_share
FROM ranked GROUP BY 1
"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH {_MART},
cohorts AS (SELECT account_id, cal_month AS cohort_month FROM mart WHERE payment_status = 'First Payment'),
rows AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.cal_month) AS INTEGER) AS months_since,
           m.act_month_usd
    FROM mart m JOIN cohorts c ON c.account_id IS NOT DISTINCT FROM m.account_id
    WHERE m.cal_month >= c.cohort_month
),
agg AS (
    SELECT cohort_month, months_since, COUNT(*) AS cohort_accounts,
           COUNT(*) FILTER (WHERE act_month_usd > 0) AS paying_accounts,
           CAST(SUM(act_month_usd) AS DECIMAL(38,2)) AS act_total
    FROM rows GROUP BY 1, 2
)
SELECT a.*, CASE WHEN b.act_total <> 0 THEN CAST(a.act_total AS DOUBLE) / CAST(b.act_total AS DOUBLE) END
            AS retention
FROM agg a LEFT JOIN agg b ON b.cohort_month = a.cohort_month AND b.months_since = 0
"""

MRR_BY_PLAN_TIER_SQL = f"""
WITH {_facts_ctes(False)}
SELECT f.month_trunc, lower(trim(s.plan_tier)) AS tier,
       CAST(SUM(f.mrr_amount) AS DECIMAL(38,2)) AS mrr_usd,
       COUNT(*) FILTER (WHERE f.mrr_amount > 0) AS active_subscriptions,
       COUNT(DISTINCT f.account_id) FILTER (WHERE f.mrr_amount > 0) AS accounts
FROM facts f JOIN s ON s.subscription_id = f.subscription_id
GROUP BY 1, 2
"""

USAGE_VIOLATIONS_SQL = f"""
WITH {_DAILY}
SELECT subscription_id, MAX(account_id) AS account_id, usage_status,
       COUNT(DISTINCT cl_date) AS days, MIN(cl_date) AS first_day, MAX(cl_date) AS last_day
FROM daily WHERE usage_status LIKE 'Incorrect%'
GROUP BY subscription_id, usage_status
"""

USAGE_STATUS_DAILY_COUNTS_SQL = f"""
WITH {_DAILY}
SELECT cl_date, usage_status, COUNT(*) AS audit_rows,
       COUNT(DISTINCT subscription_id) AS subscriptions, COUNT(DISTINCT account_id) AS accounts
FROM daily GROUP BY 1, 2
"""
