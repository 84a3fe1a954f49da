"""Revenue that the books miss: unbilled use, months restated after their close, and
higher-plan features used after a downgrade.

Inputs are staged frames, as in :mod:`churnlens.operators.revenue`; usage and churn
rows also carry ``loaded_at`` where a close matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import OPEN_END
from churnlens.functions.text import norm_category
from churnlens.operators import audit, revenue
from churnlens.operators.revenue import MONEY
from churnlens.operators.timeline import date_array, horizon, spread_for_fan_out

TIERS = ("basic", "pro", "enterprise")

# The plan that a feature belongs to. Features not named here come with every plan.
FEATURE_TIERS = {
    "sso_login": "enterprise", "audit_log": "enterprise",
    "workflow_automation": "enterprise", "custom_fields": "enterprise",
    "api_access": "pro", "data_export": "pro", "alerts": "pro", "mobile_app": "pro",
}


def revenue_leakage(subs: DataFrame, usage: DataFrame, churn: DataFrame, calendar: DataFrame) -> DataFrame:
    """Subscription months with use outside the contract or after churn in which nothing was billed.

    ``leaked_usd`` is the subscription's full monthly amount. Only days with use are generated from
    the daily audit, and a subscription's billed months are one row. Spark would judge their size by the
    subscriptions before each became many months, and send all of them through the driver to every task;
    the hints keep these joins between partitions.
    """
    misuse = (audit.daily_usage_audit(subs, usage, churn, calendar, used_only=True)
              .where(F.startswith("usage_status", F.lit("Incorrect")))
              .groupBy("subscription_id", "account_id", F.trunc("cl_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("misuse_days")))
    billed = (revenue.subscription_month_actuals(subs, usage, churn, calendar)
              .where(F.col("act_month_usd") + F.col("refund_amount_usd") != 0)
              .groupBy("subscription_id").agg(F.collect_set("month_trunc").alias("billed")))
    amounts = subs.where(F.col("mrr_amount") > 0).select("subscription_id", F.col("mrr_amount").cast(MONEY).alias("leaked_usd"))
    return (misuse.join(amounts.hint("merge"), "subscription_id").join(billed.hint("merge"), "subscription_id", "left")
            .where(F.col("billed").isNull() | ~F.array_contains("billed", F.col("month")))
            .select("subscription_id", "month", "account_id", "misuse_days", "leaked_usd"))


def month_close(month: Column, days: int = 3) -> Column:
    """The instant at which a month's books close: ``days`` days after the month ends."""
    return F.date_add(F.add_months(month, 1), days).cast("timestamp_ntz")


def month_close_restatement(subs: DataFrame, usage: DataFrame, churn: DataFrame, calendar: DataFrame) -> DataFrame:
    """Account months whose revenue or usage differs between the month's close and today.

    The closed figures use only usage and churn rows that had landed by that month's own close. Both
    versions are worked out side by side on one time line per subscription, so the inputs are read once;
    usage and churn reach it as one entry per month.
    """
    usage_month, churn_month = F.trunc("usage_date", "month"), F.trunc("churn_date", "month")
    used = (usage.where(F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull())
            .groupBy("subscription_id", usage_month.alias("m"))
            .agg(F.sum("usage_count").alias("total"),
                 F.sum(F.when(F.col("loaded_at") < month_close(usage_month), F.col("usage_count"))).alias("closed"))
            .groupBy("subscription_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("m", F.struct("total", "closed")))).alias("_used")))
    refund = F.coalesce("refund_amount_usd", F.lit(0))
    churned = (churn.where(F.col("account_id").isNotNull() & F.col("churn_date").isNotNull())
               .groupBy("account_id", churn_month.alias("m"))
               .agg(F.min("loaded_at").alias("landed"), F.sum(refund).cast(MONEY).alias("total"),
                    F.sum(F.when(F.col("loaded_at") < month_close(churn_month), refund)).cast(MONEY).alias("closed"))
               .groupBy("account_id").agg(F.collect_list(F.struct("m", "landed", "total", "closed")).alias("_churn")))
    months = F.filter(date_array(horizon(subs, usage, calendar).months), lambda m: m >= F.trunc("start_date", "month"))
    rows = spread_for_fan_out(
        subs.where(F.col("start_date").isNotNull())
        .select("subscription_id", "account_id", "start_date", "end_date", "mrr_amount")
        .join(churned, "account_id", "left").join(used, "subscription_id", "left"), "subscription_id")
    rows = rows.withColumn("_months", months).withColumn(
        "_churn", F.filter("_churn", lambda c: F.array_contains("_months", c["m"])))
    rows = rows.select("*", F.explode("_months").alias("month_trunc"))

    month, zero = F.col("month_trunc"), F.lit(0).cast(MONEY)
    mrr = F.when(month <= F.coalesce("end_date", F.lit(OPEN_END)), F.coalesce("mrr_amount", zero)).otherwise(zero)
    before = F.filter("_churn", lambda c: c["m"] < month)
    this = F.try_element_at(F.filter("_churn", lambda c: c["m"] == month), F.lit(1))
    known_before = F.exists(before, lambda c: c["landed"] < month_close(month))
    counts = F.try_element_at("_used", month)

    def revenue_of(stopped: Column, refunded: Column) -> Column:
        billed = F.when(F.coalesce(stopped, F.lit(False)), zero).otherwise(mrr)
        return F.sum(billed - F.coalesce(refunded, zero)).cast(MONEY)

    def usage_of(count: Column) -> Column:
        return F.sum(F.coalesce(count, F.lit(0))).cast("bigint")

    return (rows.groupBy("account_id", "month_trunc")
            .agg(revenue_of(known_before, this["closed"]).alias("closed_act_usd"),
                 revenue_of(F.size(before) > 0, this["total"]).alias("final_act_usd"),
                 usage_of(counts["closed"]).alias("closed_usage"), usage_of(counts["total"]).alias("final_usage"))
            .where((F.col("closed_act_usd") != F.col("final_act_usd")) | (F.col("closed_usage") != F.col("final_usage"))))


def premium_use_after_downgrade(subs: DataFrame, usage: DataFrame,
                                feature_tiers: dict[str, str] = FEATURE_TIERS) -> DataFrame:
    """Per account and feature: days on which a feature of a higher plan was used after moving to a lower one.

    On such a day the account has running contracts, none of a sufficient plan, and one of a sufficient plan
    has ended before. An account's contracts are first reduced to one span per plan and start day, so even an
    account with most of all contracts meets its usage days with a list bounded by the days there are.
    """
    level = F.array_position(F.array(*map(F.lit, TIERS)), norm_category("plan_tier"))
    end = F.coalesce("end_date", F.lit(OPEN_END))
    spans = (subs.where(F.col("account_id").isNotNull() & (F.col("start_date") <= end) & (level > 0))
             .select("account_id", "start_date", end.alias("end"), F.explode(F.sequence(F.lit(1).cast("bigint"), level)).alias("serves"))
             .groupBy("account_id", "serves", "start_date").agg(F.max("end").alias("end"), F.min("end").alias("first_end"))
             .groupBy("account_id", "serves")
             .agg(F.collect_list(F.struct("start_date", "end")).alias("spans"), F.min("first_end").alias("first_end")))
    tiers = F.create_map(*[F.lit(x) for pair in feature_tiers.items() for x in pair])
    days = (usage.select("subscription_id", norm_category("feature_name").alias("feature"), "usage_date")
            .where(F.col("feature").isin(*feature_tiers) & F.col("usage_date").isNotNull()).distinct()
            .join(subs.select("subscription_id", "account_id"), "subscription_id")
            .select("account_id", "feature", "usage_date").distinct()
            .withColumn("required_tier", tiers[F.col("feature")])
            .withColumn("serves", F.array_position(F.array(*map(F.lit, TIERS)), F.col("required_tier"))))

    def running(spans_col: str) -> Column:
        return F.exists(spans_col, lambda s: F.col("usage_date").between(s["start_date"], s["end"]))

    any_plan = spans.where("serves = 1").select("account_id", F.col("spans").alias("all_spans"))
    return (days.join(spans, ["account_id", "serves"]).where(F.col("usage_date") > F.col("first_end"))
            .where(~running("spans")).join(any_plan, "account_id").where(running("all_spans"))
            .groupBy("account_id", "feature", "required_tier")
            .agg(F.count(F.lit(1)).alias("days"), F.min("usage_date").alias("first_day"), F.max("usage_date").alias("last_day")))
