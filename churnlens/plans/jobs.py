"""Runnable jobs: each reads the raw tables under a source folder and returns the
result of one query as a DataFrame.

Every job has the signature ``job(spark, source_dir)``. Raw tables are staged on
the fly (typed dates, see :mod:`churnlens.sources.staging`) and handed to the
operators; Catalyst prunes each scan to the columns the query needs. Jobs whose
result is a maintained table publish it whole under the session's shared work
folder (``spark.checkpoint.dir``) and return it read back from there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from churnlens.operators import (
    activity, audit, billing, checks, churn, companies, concurrency, credits, forecasts, intervals, leakage, patterns, quality, reports, revenue, support, usage,
)
from churnlens.operators.timeline import horizon
from churnlens.session import work_path
from churnlens.sources.calendar import build_calendar
from churnlens.sources.publish import publish
from churnlens.sources.staging import quarantine, stage
from churnlens.sources.tables import read_table


_EPOCH = _dt.date(1970, 1, 1)
_ONE_DAY = _dt.timedelta(days=1)


def staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return stage(read_table(spark, source_dir, name), name)


def _marts_inputs(spark: SparkSession, source_dir: str):
    return (staged(spark, source_dir, "subscriptions"), staged(spark, source_dir, "feature_usage"),
            staged(spark, source_dir, "churn_events"), read_table(spark, source_dir, "calendar"))


def warehouse_root(spark: SparkSession) -> str:
    return work_path(spark, "warehouse")


# -- monthly revenue ---------------------------------------------------------------------------

def usage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total usage count per subscription and calendar month."""
    return revenue.usage_by_month(staged(spark, source_dir, "feature_usage"))


def subscription_month_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subscription and month: MRR, account churn and refund, carried churn flag, usage."""
    return revenue.subscription_month_facts(*_marts_inputs(spark, source_dir))


def subscription_month_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription-month facts plus the start flag and imputed actual revenue."""
    return revenue.subscription_month_actuals(*_marts_inputs(spark, source_dir))


def account_month_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month sums of MRR, refunds, actual revenue and usage (no gap filling)."""
    return revenue.account_month_rollup(
        revenue.subscription_month_actuals(*_marts_inputs(spark, source_dir)))


def monthly_account_revenue_frame(spark: SparkSession, source_dir: str,
                                  refund_once: bool = False) -> DataFrame:
    """The monthly mart as a lazy DataFrame, without publishing it."""
    return revenue.monthly_account_revenue(*_marts_inputs(spark, source_dir),
                                           refund_once=refund_once)


def monthly_account_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly account revenue mart, published whole as a table."""
    return publish(monthly_account_revenue_frame(spark, source_dir),
                   warehouse_root(spark), "monthly_account_revenue")


def monthly_account_revenue_refund_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mart with each churn refund deducted once per account and month."""
    return publish(monthly_account_revenue_frame(spark, source_dir, refund_once=True),
                   warehouse_root(spark), "monthly_account_revenue_refund_once")


# -- daily usage audit -------------------------------------------------------------------------

def daily_usage_audit_frame(spark: SparkSession, source_dir: str,
                            dedupe_churn: bool = False) -> DataFrame:
    return audit.daily_usage_audit(*_marts_inputs(spark, source_dir), dedupe_churn=dedupe_churn)


def daily_usage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily usage audit mart, published whole as a table."""
    return publish(daily_usage_audit_frame(spark, source_dir),
                   warehouse_root(spark), "daily_usage_audit")


def daily_usage_audit_dedup_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily usage audit with one row per subscription and day, published whole."""
    return publish(daily_usage_audit_frame(spark, source_dir, dedupe_churn=True),
                   warehouse_root(spark), "daily_usage_audit_dedup_churn")


# -- reports over the marts --------------------------------------------------------------------

def mrr_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and payment status: accounts, actual revenue and its change."""
    return reports.mrr_movements(monthly_account_revenue_frame(spark, source_dir))


def revenue_gap_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected versus imputed actual revenue per month."""
    return reports.revenue_gap_by_month(monthly_account_revenue_frame(spark, source_dir))


def revenue_gap_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime expected versus imputed actual revenue per account."""
    return reports.revenue_gap_by_account(monthly_account_revenue_frame(spark, source_dir))


def starts_and_churns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: kept accounts that started, churned and paid."""
    return reports.starts_and_churns(monthly_account_revenue_frame(spark, source_dir))


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: share of actual revenue from the ten largest accounts."""
    return reports.revenue_concentration(monthly_account_revenue_frame(spark, source_dir))


def cohort_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue retention of First Payment cohorts."""
    return reports.cohort_revenue_retention(monthly_account_revenue_frame(spark, source_dir))


def mrr_by_plan_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracted MRR and active subscriptions per month and plan tier."""
    facts = revenue.subscription_month_facts(*_marts_inputs(spark, source_dir), carry=("plan_tier",))
    return reports.mrr_by_plan_tier(facts)


def usage_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subscription and violation type: days of use outside contract or after churn."""
    return reports.usage_violations(
        audit.daily_usage_audit(*_marts_inputs(spark, source_dir), used_only=True))


def usage_status_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and usage status: audit rows, subscriptions and accounts."""
    return reports.usage_status_daily_counts(audit.daily_usage_audit(*_marts_inputs(spark, source_dir), mark_copies=True))


# -- data quality --------------------------------------------------------------------------------

def duplicate_id_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id values occurring more than once in the raw accounts, subscriptions,
    churn events and support tickets."""
    return quality.duplicate_id_values(
        {t: read_table(spark, source_dir, t) for t in quality.ID_COLUMNS})


def duplicate_usage_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(usage_id, subscription_id) pairs in more than one usage row."""
    return quality.duplicate_usage_keys(read_table(spark, source_dir, "feature_usage"))


def orphan_churn_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rows whose account has no subscription."""
    return quality.orphan_churn_accounts(read_table(spark, source_dir, "churn_events"),
                                         read_table(spark, source_dir, "subscriptions"))


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and values for every id relationship among the raw tables."""
    names = {t for rel in quality.RELATIONSHIPS for t in (rel[0], rel[2])}
    return quality.referential_integrity_report({t: read_table(spark, source_dir, t) for t in names})


def contract_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions with missing, unparseable or reversed contract dates."""
    return quality.contract_date_anomalies(read_table(spark, source_dir, "subscriptions"))


def category_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category values that differ from their canonical spelling."""
    names = {t for t, _ in quality.CATEGORY_COLUMNS}
    return quality.category_value_audit({t: read_table(spark, source_dir, t) for t in names})


def churn_day_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with more than one churn row on one day."""
    return quality.churn_day_repeats(staged(spark, source_dir, "churn_events"))


# -- usage analytics -----------------------------------------------------------------------------

def current_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged usage reduced to the current version of each record."""
    return usage.current_usage(staged(spark, source_dir, "feature_usage"))


def feature_adoption_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and feature: active subscriptions and accounts, usage, beta flag."""
    return usage.feature_adoption_monthly(current_usage(spark, source_dir),
                                          read_table(spark, source_dir, "subscriptions"))


def feature_error_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error counts and error rate per feature."""
    return usage.feature_error_rates(current_usage(spark, source_dir))


def late_usage_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per usage month: rows, rows landed late and the largest delay."""
    return usage.late_usage_rows(staged(spark, source_dir, "feature_usage"))


def usage_anomaly_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with usage far above the subscription's own level."""
    return usage.usage_anomaly_days(current_usage(spark, source_dir))


def usage_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of steady weekly usage per subscription, to find lasting drops."""
    return patterns.usage_level_shifts(staged(spark, source_dir, "subscriptions"), current_usage(spark, source_dir))


def usage_paths_to_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders in which accounts use features before they churn, compared with accounts that stay."""
    return patterns.usage_paths_to_churn(staged(spark, source_dir, "subscriptions"), staged(spark, source_dir, "feature_usage"),
                                         staged(spark, source_dir, "churn_events"))


def approx_daily_active_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active subscriptions and accounts per day."""
    return usage.approx_daily_active_subscriptions(staged(spark, source_dir, "feature_usage"),
                                                   read_table(spark, source_dir, "subscriptions"))


def approx_usage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate usage-count quantiles per feature."""
    return usage.approx_usage_quantiles(current_usage(spark, source_dir))


def last_features_before_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each ticket's account last used before it."""
    return activity.last_features_before_ticket(
        staged(spark, source_dir, "support_tickets"), staged(spark, source_dir, "feature_usage"), read_table(spark, source_dir, "subscriptions"))


def active_customers_28_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions and accounts with use in the last 28 days, for each day."""
    return activity.active_customers(staged(spark, source_dir, "feature_usage"), read_table(spark, source_dir, "subscriptions"),
                                     read_table(spark, source_dir, "calendar"))


def active_accounts_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active and kept accounts for any mix of month, plan tier, country and industry."""
    return activity.active_accounts_cube(staged(spark, source_dir, "feature_usage"), read_table(spark, source_dir, "subscriptions"),
                                         read_table(spark, source_dir, "accounts"))


def account_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per account."""
    return usage.account_usage_summary(
        read_table(spark, source_dir, "accounts"), staged(spark, source_dir, "subscriptions"),
        current_usage(spark, source_dir), read_table(spark, source_dir, "support_tickets"),
        read_table(spark, source_dir, "churn_events"))


# -- support -------------------------------------------------------------------------------------

def support_ticket_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support service levels per submission month and priority."""
    return support.support_ticket_sla(staged(spark, source_dir, "support_tickets"))


def ticket_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open support tickets at the end of each calendar day."""
    return support.ticket_backlog_daily(staged(spark, source_dir, "support_tickets"),
                                        read_table(spark, source_dir, "calendar"))


def tickets_before_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support activity in the 90 days before each churn event."""
    return support.tickets_before_churn(staged(spark, source_dir, "churn_events"),
                                        staged(spark, source_dir, "support_tickets"))


def likely_same_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose names are nearly those of other accounts."""
    return companies.likely_same_company(read_table(spark, source_dir, "accounts"))


def deferred_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced, earned and deferred revenue per account and month."""
    return billing.deferred_revenue(staged(spark, source_dir, "subscriptions"), read_table(spark, source_dir, "calendar"))


# -- compute credits -----------------------------------------------------------------------------

def credit_usage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily compute credits and query counts."""
    return credits.credit_usage_daily(read_table(spark, source_dir, "query_log"))


def credit_top_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the three users who spent the most credits."""
    return credits.credit_top_users(read_table(spark, source_dir, "query_log"))


def credit_by_query_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly credits and elapsed time per query type and warehouse."""
    return credits.credit_by_query_type(read_table(spark, source_dir, "query_log"))


def credit_by_query_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits per recurring statement, whatever its literals."""
    return credits.credit_by_query_pattern(read_table(spark, source_dir, "query_log"))


def warehouse_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most queries at once, and busy hours, per warehouse and day."""
    return concurrency.peak_load(read_table(spark, source_dir, "query_log"))


def shared_credit_bill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits per user and day when queries that run together share their warehouse's cost."""
    return concurrency.shared_credit_bill(read_table(spark, source_dir, "query_log"))


# -- revenue leakage ------------------------------------------------------------------------------

def revenue_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of use outside the contract or after churn in which nothing was billed."""
    return leakage.revenue_leakage(*_marts_inputs(spark, source_dir))


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account months whose figures changed after their books closed."""
    return leakage.month_close_restatement(*_marts_inputs(spark, source_dir))


def premium_use_after_downgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that go on using features of a higher plan after a downgrade."""
    return leakage.premium_use_after_downgrade(staged(spark, source_dir, "subscriptions"),
                                               staged(spark, source_dir, "feature_usage"))


# -- churn ---------------------------------------------------------------------------------------

def churn_reason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn events, accounts and refunds per month and reason."""
    return churn.churn_reason_summary(staged(spark, source_dir, "churn_events"))


def churn_feedback_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Term counts in churn feedback per reason."""
    return churn.churn_feedback_terms(read_table(spark, source_dir, "churn_events"))


# -- staging -------------------------------------------------------------------------------------

def stage_feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stage one raw feed: publish the staged table and its quarantined date
    values, and return the staged table."""
    raw = read_table(spark, source_dir, table)
    root = warehouse_root(spark)
    publish(quarantine(raw, table), root, f"stage_{table}_quarantine")
    return publish(stage(raw, table), root, f"stage_{table}")


def stage_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged accounts: signup_date as DATE, bad dates quarantined."""
    return stage_feed(spark, source_dir, "accounts")


def stage_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged subscriptions: contract dates as DATE, bad dates quarantined."""
    return stage_feed(spark, source_dir, "subscriptions")


def stage_feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged feature usage: usage_date as DATE, bad dates quarantined."""
    return stage_feed(spark, source_dir, "feature_usage")


def stage_churn_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged churn events: churn_date as DATE, bad dates quarantined."""
    return stage_feed(spark, source_dir, "churn_events")


def stage_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tickets: submission date and closure timestamp typed, bad values quarantined."""
    return stage_feed(spark, source_dir, "support_tickets")


def calendar_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day calendar generated over the span of the given calendar table."""
    bounds = read_table(spark, source_dir, "calendar").agg(
        F.min("cl_date").alias("first"), F.max("cl_date").alias("last")).first()
    if bounds["first"] is None:
        return build_calendar(spark, bounds["first"] or _EPOCH, _EPOCH - _ONE_DAY)
    return build_calendar(spark, bounds["first"], bounds["last"])


# -- contract intervals --------------------------------------------------------------------------

def overlapping_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of one account's subscriptions with overlapping contract periods."""
    return intervals.overlapping_subscriptions(staged(spark, source_dir, "subscriptions"))


def renewal_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions linked into renewal chains."""
    return intervals.renewal_chains(spark, staged(spark, source_dir, "subscriptions"))


def subscription_survival_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kaplan-Meier survival of subscriptions by plan tier."""
    return intervals.subscription_survival_curve(staged(spark, source_dir, "subscriptions"))


# -- declared data checks ------------------------------------------------------------------------

def data_quality_report_frame(spark: SparkSession, source_dir: str,
                              as_of: _dt.date = checks.AS_OF) -> DataFrame:
    """The 25 declared checks over staged feeds, intermediates and both marts."""
    tables = {t: staged(spark, source_dir, t) for t in
              ("accounts", "subscriptions", "feature_usage", "churn_events", "support_tickets")}
    subs, use, chn = tables["subscriptions"], tables["feature_usage"], tables["churn_events"]
    cal = read_table(spark, source_dir, "calendar")
    daily = audit.daily_usage_audit(subs, use, chn, cal)
    hz = horizon(subs, use, cal)
    return checks.quality_report(
        tables, revenue.subscription_month_facts(subs, use, chn, cal, hz=hz), revenue.usage_by_month(use),
        revenue.monthly_account_revenue(subs, use, chn, cal, hz=hz), daily, as_of,
        audit.daily_usage_audit(subs, use, chn, cal, emit_from=as_of - _dt.timedelta(days=3)))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared checks, published as a table (see :mod:`churnlens.plans.cli`
    for the command that exits with failure when a check fails)."""
    return publish(data_quality_report_frame(spark, source_dir), warehouse_root(spark),
                   "data_quality_report")


# -- nightly refresh -----------------------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all feeds, rebuild intermediates, marts and checks, publish each whole."""
    from churnlens.plans.refresh import warehouse_refresh as run
    return run(spark, source_dir, warehouse_root(spark))


# -- churn risk model ----------------------------------------------------------------------------

def churn_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the churn classifier on held-in accounts, save it, log the test AUC,
    and return every account's churn probability."""
    import logging

    from churnlens.operators import models

    accounts = staged(spark, source_dir, "accounts")
    feats = models.account_features(accounts, staged(spark, source_dir, "subscriptions"),
                                     current_usage(spark, source_dir),
                                     staged(spark, source_dir, "support_tickets"))
    labels = accounts.groupBy("account_id").agg(F.max("churn_flag").alias("churn_flag"))
    test = F.substring(F.col("account_id"), -1, 1).isin("0", "1", "2", "3")
    model, scores, auc = models.train_churn_model(feats, labels, test)
    model.write().overwrite().save(work_path(spark, "models", "churn_risk", f"auc-{auc:.4f}"))
    logging.getLogger(__name__).warning("churn_risk_model test AUC %.4f", auc)
    return scores


# -- forecasts and segments ------------------------------------------------------------------------

def usage_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subscription's monthly usage for the next three months."""
    return forecasts.usage_forecast(staged(spark, source_dir, "subscriptions"), staged(spark, source_dir, "feature_usage"))


def mrr_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next quarter's expected and actual monthly revenue per account, from the published monthly mart."""
    return forecasts.mrr_forecast(monthly_account_revenue(spark, source_dir))


def account_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts in behavioural segments; logs how well the segments are separated."""
    import logging

    from churnlens.operators import segments

    activity = segments.account_activity(
        read_table(spark, source_dir, "accounts"), staged(spark, source_dir, "subscriptions"),
        current_usage(spark, source_dir), read_table(spark, source_dir, "support_tickets"))
    rows, silhouette = segments.segment_accounts(activity)
    logging.getLogger(__name__).warning("account_segmentation silhouette %.3f", silhouette)
    return rows
