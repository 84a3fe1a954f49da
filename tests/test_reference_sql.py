"""Every query with reference SQL against it, on small and odd tables."""

import pytest

from churnlens.operators import activity_sql, audit_sql, checks_sql, churn_sql, concurrency_sql, credits_sql, intervals_sql, leakage_sql, patterns_sql, quality_sql, reports_sql, revenue_sql, support_sql, usage_sql
from churnlens.plans import jobs
from churnlens.sources import staging_sql
from tests.oracle import assert_same

CASES = [
    (jobs.usage_by_month, revenue_sql.USAGE_BY_MONTH_SQL),
    (jobs.subscription_month_facts, revenue_sql.SUBSCRIPTION_MONTH_FACTS_SQL),
    (jobs.subscription_month_actuals, revenue_sql.SUBSCRIPTION_MONTH_ACTUALS_SQL),
    (jobs.account_month_rollup, revenue_sql.ACCOUNT_MONTH_ROLLUP_SQL),
    (jobs.monthly_account_revenue, revenue_sql.MONTHLY_ACCOUNT_REVENUE_SQL),
    (jobs.monthly_account_revenue_refund_once, revenue_sql.MONTHLY_ACCOUNT_REVENUE_REFUND_ONCE_SQL),
    (jobs.daily_usage_audit, audit_sql.DAILY_USAGE_AUDIT_SQL),
    (jobs.daily_usage_audit_dedup_churn, audit_sql.DAILY_USAGE_AUDIT_DEDUP_CHURN_SQL),
    (jobs.mrr_movements, reports_sql.MRR_MOVEMENTS_SQL),
    (jobs.revenue_gap_by_month, reports_sql.REVENUE_GAP_BY_MONTH_SQL),
    (jobs.revenue_gap_by_account, reports_sql.REVENUE_GAP_BY_ACCOUNT_SQL),
    (jobs.starts_and_churns, reports_sql.STARTS_AND_CHURNS_SQL),
    (jobs.revenue_concentration, reports_sql.REVENUE_CONCENTRATION_SQL),
    (jobs.cohort_revenue_retention, reports_sql.COHORT_REVENUE_RETENTION_SQL),
    (jobs.mrr_by_plan_tier, reports_sql.MRR_BY_PLAN_TIER_SQL),
    (jobs.usage_violations, reports_sql.USAGE_VIOLATIONS_SQL),
    (jobs.usage_status_daily_counts, reports_sql.USAGE_STATUS_DAILY_COUNTS_SQL),
    (jobs.duplicate_id_values, quality_sql.DUPLICATE_ID_VALUES_SQL),
    (jobs.duplicate_usage_keys, quality_sql.DUPLICATE_USAGE_KEYS_SQL),
    (jobs.orphan_churn_accounts, quality_sql.ORPHAN_CHURN_ACCOUNTS_SQL),
    (jobs.referential_integrity_report, quality_sql.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (jobs.contract_date_anomalies, quality_sql.CONTRACT_DATE_ANOMALIES_SQL),
    (jobs.category_value_audit, quality_sql.CATEGORY_VALUE_AUDIT_SQL),
    (jobs.churn_day_repeats, quality_sql.CHURN_DAY_REPEATS_SQL),
    (jobs.feature_adoption_monthly, usage_sql.FEATURE_ADOPTION_MONTHLY_SQL),
    (jobs.feature_error_rates, usage_sql.FEATURE_ERROR_RATES_SQL),
    (jobs.late_usage_rows, usage_sql.LATE_USAGE_ROWS_SQL),
    (jobs.usage_anomaly_days, usage_sql.USAGE_ANOMALY_DAYS_SQL),
    (jobs.account_usage_summary, usage_sql.ACCOUNT_USAGE_SUMMARY_SQL),
    (jobs.support_ticket_sla, support_sql.SUPPORT_TICKET_SLA_SQL),
    (jobs.ticket_backlog_daily, support_sql.TICKET_BACKLOG_DAILY_SQL),
    (jobs.tickets_before_churn, support_sql.TICKETS_BEFORE_CHURN_SQL),
    (jobs.credit_usage_daily, credits_sql.CREDIT_USAGE_DAILY_SQL),
    (jobs.credit_top_users, credits_sql.CREDIT_TOP_USERS_SQL),
    (jobs.credit_by_query_type, credits_sql.CREDIT_BY_QUERY_TYPE_SQL),
    (jobs.credit_by_query_pattern, credits_sql.CREDIT_BY_QUERY_PATTERN_SQL),
    (jobs.last_features_before_ticket, activity_sql.LAST_FEATURES_BEFORE_TICKET_SQL),
    (jobs.active_customers_28_days, activity_sql.ACTIVE_CUSTOMERS_28_DAYS_SQL),
    (jobs.warehouse_peak_load, concurrency_sql.WAREHOUSE_PEAK_LOAD_SQL),
    (jobs.usage_paths_to_churn, patterns_sql.USAGE_PATHS_TO_CHURN_SQL),
    (jobs.revenue_leakage, leakage_sql.REVENUE_LEAKAGE_SQL),
    (jobs.month_close_restatement, leakage_sql.MONTH_CLOSE_RESTATEMENT_SQL),
    (jobs.premium_use_after_downgrade, leakage_sql.PREMIUM_USE_AFTER_DOWNGRADE_SQL),
    (jobs.churn_reason_summary, churn_sql.CHURN_REASON_SUMMARY_SQL),
    (jobs.churn_feedback_terms, churn_sql.CHURN_FEEDBACK_TERMS_SQL),
    (jobs.stage_accounts, staging_sql.STAGE_ACCOUNTS_SQL),
    (jobs.stage_subscriptions, staging_sql.STAGE_SUBSCRIPTIONS_SQL),
    (jobs.stage_feature_usage, staging_sql.STAGE_FEATURE_USAGE_SQL),
    (jobs.stage_churn_events, staging_sql.STAGE_CHURN_EVENTS_SQL),
    (jobs.stage_support_tickets, staging_sql.STAGE_SUPPORT_TICKETS_SQL),
    (jobs.calendar_build, staging_sql.CALENDAR_BUILD_SQL),
    (jobs.overlapping_subscriptions, intervals_sql.OVERLAPPING_SUBSCRIPTIONS_SQL),
    (jobs.subscription_survival_curve, intervals_sql.SUBSCRIPTION_SURVIVAL_CURVE_SQL),
    (jobs.data_quality_report, checks_sql.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    src = f"{data_dir}/{folder}"
    assert_same(job(spark, src), src, sql)
