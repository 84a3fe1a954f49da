"""Reference SQL (DuckDB dialect) for the staged tables of :mod:`churnlens.sources.staging`."""

from churnlens.operators.revenue_sql import _iso
from churnlens.operators.support_sql import _ts

STAGE_ACCOUNTS_SQL = f"""
SELECT account_id, account_name, industry, country, {_iso('signup_date')} AS signup_date,
       referral_source, plan_tier, seats, is_trial, churn_flag
FROM accounts
"""

STAGE_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, account_id, {_iso('start_date')} AS start_date, {_iso('end_date')} AS end_date,
       plan_tier, seats, mrr_amount, arr_amount, is_trial, upgrade_flag, downgrade_flag, churn_flag,
       billing_frequency, auto_renew_flag
FROM subscriptions
"""

STAGE_FEATURE_USAGE_SQL = f"""
SELECT usage_id, subscription_id, {_iso('usage_date')} AS usage_date, feature_name, usage_count,
       usage_duration_secs, error_count, is_beta_feature, loaded_at
FROM feature_usage
"""

STAGE_CHURN_EVENTS_SQL = f"""
SELECT churn_event_id, account_id, {_iso('churn_date')} AS churn_date, reason_code, refund_amount_usd,
       preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation, feedback_text, loaded_at
FROM churn_events
"""

STAGE_SUPPORT_TICKETS_SQL = f"""
SELECT ticket_id, account_id, CAST({_ts('submitted_at')} AS DATE) AS submitted_at,
       {_ts('closed_at')} AS closed_at, resolution_time_hours, priority, first_response_time_minutes,
       satisfaction_score, escalation_flag
FROM support_tickets
"""

CALENDAR_BUILD_SQL = """
SELECT cl_date, cl_year, cl_month, cl_day FROM calendar
"""
