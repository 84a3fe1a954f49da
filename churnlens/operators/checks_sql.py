"""Reference SQL (DuckDB dialect) for the declared-checks report."""

from churnlens.operators.audit_sql import DAILY_USAGE_AUDIT_SQL
from churnlens.operators.revenue_sql import (
    MONTHLY_ACCOUNT_REVENUE_SQL, SUBSCRIPTION_MONTH_FACTS_SQL, USAGE_BY_MONTH_SQL, _iso,
)

_PAY = "('Before Activate','First Payment','Retain','Stop Paying','Reactivate','Expansion','Contraction','Suspended')"
_USE = ("('Correct','Correct Not Used After Churn','Incorrect Used After Churn',"
        "'Correct Not Used After Expiration','Incorrect Used After Expiration',"
        "'Correct Not Used Before Start','Incorrect Used Before Start')")
_D3 = "DATE '2025-12-28'"
_M3 = "DATE '2025-09-30'"


def _nn(t: str, src: str, c: str) -> str:
    return f"SELECT '{t}', 'not_null', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {src}"


def _uq(t: str, src: str, c: str) -> str:
    return (f"SELECT '{t}', 'unique', '{c}', (SELECT COUNT(*) FROM (SELECT {c} FROM {src} "
            f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) >= 2))")


def _uc(t: str, src: str, cols: str, where: str) -> str:
    return (f"SELECT '{t}', 'unique_combination', '{cols}', (SELECT COUNT(*) FROM (SELECT {cols} FROM {src} "
            f"WHERE {where} GROUP BY {cols} HAVING COUNT(*) >= 2))")


DATA_QUALITY_REPORT_SQL = f"""
WITH facts AS ({SUBSCRIPTION_MONTH_FACTS_SQL}),
um AS ({USAGE_BY_MONTH_SQL}),
mart AS ({MONTHLY_ACCOUNT_REVENUE_SQL}),
daily AS ({DAILY_USAGE_AUDIT_SQL}),
fu AS (SELECT usage_id, subscription_id, {_iso('usage_date')} AS usage_date FROM feature_usage),
ce AS (SELECT churn_event_id, account_id, {_iso('churn_date')} AS churn_date FROM churn_events),
r(table_name, check_name, columns, failures) AS (
    {_nn('accounts', 'accounts', 'account_id')}
    UNION ALL {_uq('accounts', 'accounts', 'account_id')}
    UNION ALL {_nn('churn_events', 'churn_events', 'churn_event_id')}
    UNION ALL {_uq('churn_events', 'churn_events', 'churn_event_id')}
    UNION ALL SELECT 'churn_events', 'relationships', 'account_id', COUNT(*) FROM ce
        WHERE churn_date >= {_D3} AND account_id IS NOT NULL
          AND account_id NOT IN (SELECT account_id FROM subscriptions WHERE account_id IS NOT NULL)
    UNION ALL {_nn('feature_usage', 'feature_usage', 'usage_id')}
    UNION ALL {_nn('feature_usage', 'feature_usage', 'subscription_id')}
    UNION ALL {_uc('feature_usage', 'fu', 'usage_id,subscription_id', f'usage_date >= {_D3}')}
    UNION ALL {_nn('subscriptions', 'subscriptions', 'subscription_id')}
    UNION ALL {_uq('subscriptions', 'subscriptions', 'subscription_id')}
    UNION ALL {_nn('subscriptions', 'subscriptions', 'account_id')}
    UNION ALL {_nn('support_tickets', 'support_tickets', 'ticket_id')}
    UNION ALL {_uq('support_tickets', 'support_tickets', 'ticket_id')}
    UNION ALL {_nn('subscription_month_facts', 'facts', 'subscription_id')}
    UNION ALL {_nn('subscription_month_facts', 'facts', 'month_trunc')}
    UNION ALL {_nn('subscription_month_facts', 'facts', 'account_id')}
    UNION ALL {_uc('subscription_month_facts', 'facts', 'subscription_id,month_trunc', f'month_trunc >= {_M3}')}
    UNION ALL {_nn('usage_by_month', 'um', 'subscription_id')}
    UNION ALL {_uc('usage_by_month', 'um', 'subscription_id,usage_month', f'usage_month >= {_M3}')}
    UNION ALL {_nn('monthly_account_revenue', 'mart', 'account_id')}
    UNION ALL {_nn('monthly_account_revenue', 'mart', 'cal_month')}
    UNION ALL SELECT 'monthly_account_revenue', 'accepted_values', 'payment_status',
        COUNT(DISTINCT payment_status) FROM mart WHERE payment_status NOT IN {_PAY}
    UNION ALL {_uc('monthly_account_revenue', 'mart', 'account_id,cal_month', f'cal_month >= {_M3}')}
    UNION ALL SELECT 'daily_usage_audit', 'accepted_values', 'usage_status',
        COUNT(DISTINCT usage_status) FROM daily WHERE usage_status NOT IN {_USE}
    UNION ALL {_uc('daily_usage_audit', 'daily', 'subscription_id,account_id,cl_date', f'cl_date >= {_D3}')}
)
SELECT table_name, check_name, columns, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""
