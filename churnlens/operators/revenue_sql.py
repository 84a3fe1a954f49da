"""Reference SQL (DuckDB dialect) for the monthly revenue queries.

Each constant computes one query's result over the raw tables, registered as views under their own names. A
subscription's months are a list, and its first churn month decides which of them are billed.
"""

# ISO ``YYYY-MM-DD`` text to DATE, anything else NULL.
def _iso(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({col} AS DATE) END")


def _month(day: str) -> str:
    return f"CAST(date_trunc('month', {day}) AS DATE)"


STAGED_CTES = f"""
s AS (
    SELECT subscription_id, account_id, plan_tier, mrr_amount, {_iso('start_date')} AS start_date, {_iso('end_date')} AS end_date
    FROM subscriptions
),
u AS (SELECT subscription_id, {_iso('usage_date')} AS usage_date, usage_count FROM feature_usage),
c AS (SELECT account_id, {_iso('churn_date')} AS churn_date, refund_amount_usd FROM churn_events)"""

USAGE_BY_MONTH_SQL = f"""
WITH {STAGED_CTES}
SELECT subscription_id, {_month('usage_date')} AS usage_month, CAST(SUM(usage_count) AS BIGINT) AS usage_count
FROM u GROUP BY ALL
"""


def _facts_ctes(refund_once: bool) -> str:
    charged = "subscription_id = min(subscription_id) OVER (PARTITION BY account_id, month_trunc)" if refund_once else "true"
    return f"""{STAGED_CTES},
calendar_month AS (
    SELECT DISTINCT {_month('cl_date')} AS month_trunc FROM calendar
    WHERE cl_date >= least((SELECT min(usage_date) FROM u), (SELECT min(start_date) FROM s))
      AND cl_date <= greatest((SELECT max(usage_date) FROM u), (SELECT max(end_date) FROM s))
),
refunds AS (
    SELECT account_id, map(list(m ORDER BY m), list(refund ORDER BY m)) AS by_month
    FROM (SELECT account_id, {_month('churn_date')} AS m, coalesce(SUM(refund_amount_usd), 0) AS refund
          FROM c WHERE account_id IS NOT NULL AND churn_date IS NOT NULL GROUP BY ALL)
    GROUP BY account_id
),
uses AS (
    SELECT subscription_id, map(list(m ORDER BY m), list(n ORDER BY m)) AS by_month
    FROM (SELECT subscription_id, {_month('usage_date')} AS m, SUM(usage_count) AS n
          FROM u WHERE subscription_id IS NOT NULL AND usage_date IS NOT NULL GROUP BY ALL)
    GROUP BY subscription_id
),
lives AS (
    SELECT s.*, refunds.by_month AS refunded, uses.by_month AS used,
           [m FOR m IN (SELECT list(month_trunc) FROM calendar_month) IF m >= {_month('start_date')}] AS months
    FROM s LEFT JOIN refunds USING (account_id) LEFT JOIN uses USING (subscription_id)
    WHERE start_date IS NOT NULL
),
lines AS (
    SELECT *, unnest(months) AS month_trunc, list_min(list_intersect(map_keys(refunded), months)) AS first_churn FROM lives
),
actuals AS (
    SELECT subscription_id, account_id, month_trunc, start_date, coalesce(end_date, DATE '2999-01-01') AS end_date,
           CAST(coalesce(map_contains(refunded, month_trunc), false) AS INTEGER) AS is_churned,
           CAST(coalesce(month_trunc >= first_churn, false) AS INTEGER) AS churn_flg,
           CAST(due AS DECIMAL(38,2)) AS mrr_amount, CAST(refund AS DECIMAL(38,2)) AS refund_amount_usd,
           CAST(coalesce(map_extract_value(used, month_trunc), 0) AS BIGINT) AS usage_count,
           CAST(month_trunc = {_month('start_date')} AS INTEGER) AS is_started,
           CAST(IF(month_trunc > first_churn, 0, due) - refund AS DECIMAL(38,2)) AS act_month_usd
    FROM (SELECT *, IF(month_trunc > end_date, 0, coalesce(mrr_amount, 0)) AS due,
                 IF({charged}, coalesce(map_extract_value(refunded, month_trunc), 0), 0) AS refund
          FROM lines)
),
facts AS (SELECT * EXCLUDE (is_started, act_month_usd) FROM actuals),
rollup AS (
    SELECT account_id, month_trunc, max(is_churned) AS is_churned, max(is_started) AS is_started,
           CAST(SUM(mrr_amount) AS DECIMAL(38,2)) AS mrr_amount, CAST(SUM(refund_amount_usd) AS DECIMAL(38,2)) AS refund_amount_usd,
           CAST(SUM(act_month_usd) AS DECIMAL(38,2)) AS act_month_usd, CAST(SUM(usage_count) AS BIGINT) AS usage_count
    FROM actuals GROUP BY ALL
)"""


def _mart_sql(refund_once: bool) -> str:
    return f"""
WITH {_facts_ctes(refund_once)},
paying AS (
    SELECT account_id FROM rollup WHERE account_id IS NOT NULL
    GROUP BY account_id HAVING SUM(mrr_amount) > 0 AND SUM(act_month_usd) > 0
),
shown AS (SELECT month_trunc AS cal_month FROM calendar_month WHERE month_trunc >= (SELECT min(month_trunc) FROM rollup)),
kept AS (
    SELECT account_id, cal_month, coalesce(mrr_amount, 0) AS mrr_amount, coalesce(act_month_usd, 0) AS act_month_usd,
           coalesce(usage_count, 0) AS usage_count, coalesce(is_started, 0) AS is_started, coalesce(is_churned, 0) AS is_churned
    FROM (SELECT * FROM paying, shown) LEFT JOIN (SELECT *, month_trunc AS cal_month FROM rollup) USING (account_id, cal_month)
)
SELECT account_id, cal_month,
       CAST(mrr_amount AS DECIMAL(38,2)) AS mrr_amount,
       CAST(act_month_usd AS DECIMAL(38,2)) AS act_month_usd,
       CAST(usage_count AS BIGINT) AS usage_count,
       CAST(is_started AS INTEGER) AS is_started,
       CAST(is_churned AS INTEGER) AS is_churned,
       CASE WHEN highest = 0 THEN 'Before Activate'
            WHEN act_month_usd <> 0 AND paid_months = 1 THEN 'First Payment'
            ELSE CASE sign(act_month_usd - before)
                 WHEN 0 THEN IF(act_month_usd = 0, 'Suspended', 'Retain')
                 WHEN 1 THEN IF(before = 0, 'Reactivate', 'Expansion')
                 ELSE CASE WHEN before = 0 THEN 'Reactivate' WHEN act_month_usd = 0 THEN 'Stop Paying' ELSE 'Contraction' END
                 END
       END AS payment_status
FROM (SELECT *, lag(act_month_usd) OVER months AS before, max(act_month_usd) OVER months AS highest,
             count(*) FILTER (act_month_usd <> 0) OVER months AS paid_months
      FROM kept WINDOW months AS (PARTITION BY account_id ORDER BY cal_month))
"""


SUBSCRIPTION_MONTH_FACTS_SQL = f"""
WITH {_facts_ctes(False)}
SELECT subscription_id, account_id, month_trunc, start_date, end_date, is_churned, churn_flg,
       mrr_amount, refund_amount_usd, usage_count
FROM facts
"""

SUBSCRIPTION_MONTH_ACTUALS_SQL = f"""
WITH {_facts_ctes(False)}
SELECT subscription_id, account_id, month_trunc, start_date, end_date, is_churned, churn_flg,
       mrr_amount, refund_amount_usd, usage_count, is_started, act_month_usd
FROM actuals
"""

ACCOUNT_MONTH_ROLLUP_SQL = f"""
WITH {_facts_ctes(False)}
SELECT account_id, month_trunc, is_churned, is_started, mrr_amount, refund_amount_usd,
       act_month_usd, usage_count
FROM rollup
"""

MONTHLY_ACCOUNT_REVENUE_SQL = _mart_sql(False)
MONTHLY_ACCOUNT_REVENUE_REFUND_ONCE_SQL = _mart_sql(True)
