"""Reports over the two marts: revenue movements and gaps, starts and churns,
revenue concentration, cohort retention, MRR by plan tier, usage violations and
daily status counts. All are aggregations of the marts' rows; none holds a whole
group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.ranking import top_k_per_group
from churnlens.functions.text import norm_category
from churnlens.operators.audit import day_bit

MONEY = "decimal(38,2)"


def mrr_movements(mart: DataFrame) -> DataFrame:
    """Per month and payment status: accounts, actual revenue, and the change
    against each account's previous mart month (0 before the first)."""
    w = Window.partitionBy("account_id").orderBy("cal_month")
    prev = F.lag("act_month_usd", 1, 0).over(w)
    return (mart.withColumn("_change", F.col("act_month_usd") - prev)
            .groupBy("cal_month", "payment_status")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("act_month_usd").cast(MONEY).alias("act_total"),
                 F.sum("_change").cast(MONEY).alias("act_change")))


def revenue_gap_by_month(mart: DataFrame) -> DataFrame:
    """Expected versus imputed actual revenue per month over all kept accounts."""
    return (mart.groupBy("cal_month")
            .agg(F.sum("mrr_amount").cast(MONEY).alias("expected_usd"),
                 F.sum("act_month_usd").cast(MONEY).alias("actual_usd"),
                 F.count(F.when(F.col("mrr_amount") > 0, 1)).alias("accounts"))
            .select("cal_month", "expected_usd", "actual_usd",
                    (F.col("expected_usd") - F.col("actual_usd")).cast(MONEY).alias("gap_usd"),
                    "accounts"))


def revenue_gap_by_account(mart: DataFrame) -> DataFrame:
    """Lifetime expected versus imputed actual revenue per account."""
    return (mart.groupBy("account_id")
            .agg(F.sum("mrr_amount").cast(MONEY).alias("expected_usd"),
                 F.sum("act_month_usd").cast(MONEY).alias("actual_usd"),
                 F.count(F.when(F.col("mrr_amount") > 0, 1)).alias("billed_months"),
                 F.count(F.when(F.col("mrr_amount") != F.col("act_month_usd"), 1)).alias("gap_months"))
            .select("account_id", "expected_usd", "actual_usd",
                    (F.col("expected_usd") - F.col("actual_usd")).cast(MONEY).alias("gap_usd"),
                    "billed_months", "gap_months"))


def starts_and_churns(mart: DataFrame) -> DataFrame:
    """Per month: kept accounts that started a subscription, churned, and paid."""
    return (mart.groupBy("cal_month")
            .agg(F.count(F.when(F.col("is_started") == 1, 1)).alias("started_accounts"),
                 F.count(F.when(F.col("is_churned") == 1, 1)).alias("churned_accounts"),
                 F.count(F.when(F.col("act_month_usd") != 0, 1)).alias("paying_accounts")))


def revenue_concentration(mart: DataFrame, k: int = 10) -> DataFrame:
    """Per month: share of positive actual revenue earned by the k largest accounts."""
    pos = F.when(F.col("act_month_usd") > 0, F.col("act_month_usd"))
    totals = (mart.groupBy("cal_month")
              .agg(F.count(pos).alias("paying_accounts"),
                   F.coalesce(F.sum(pos), F.lit(0)).cast(MONEY).alias("act_total")))
    top = (top_k_per_group(mart.select("cal_month", "account_id", "act_month_usd"), ["cal_month"],
                           [F.col("act_month_usd").desc(), F.col("account_id").asc_nulls_first()],
                           k, key_col="account_id")
           .groupBy("cal_month")
           .agg(F.coalesce(F.sum(pos), F.lit(0)).cast(MONEY).alias("top10_usd")))
    return (totals.join(top, "cal_month", "left")
            .select("cal_month", "paying_accounts", "act_total",
                    F.coalesce("top10_usd", F.lit(0).cast(MONEY)).alias("top10_usd"),
                    F.when(F.col("act_total") != 0,
                           F.coalesce("top10_usd", F.lit(0)).cast("double")
                           / F.col("act_total").cast("double")).alias("top10_share")))


def cohort_revenue_retention(mart: DataFrame) -> DataFrame:
    """Net revenue retention of cohorts by First Payment month, month by month."""
    w = Window.partitionBy("account_id")
    cohort = F.min(F.when(F.col("payment_status") == "First Payment", F.col("cal_month"))).over(w)
    rows = (mart.withColumn("cohort_month", cohort)
            .where(F.col("cohort_month").isNotNull() & (F.col("cal_month") >= F.col("cohort_month")))
            .withColumn("months_since",
                        F.months_between("cal_month", "cohort_month").cast("int")))
    agg = (rows.groupBy("cohort_month", "months_since")
           .agg(F.count(F.lit(1)).alias("cohort_accounts"),
                F.count(F.when(F.col("act_month_usd") > 0, 1)).alias("paying_accounts"),
                F.sum("act_month_usd").cast(MONEY).alias("act_total")))
    base = F.first(F.when(F.col("months_since") == 0, F.col("act_total")), ignorenulls=True).over(
        Window.partitionBy("cohort_month"))
    return agg.select(
        "cohort_month", "months_since", "cohort_accounts", "paying_accounts", "act_total",
        F.when(base != 0, F.col("act_total").cast("double") / base.cast("double")).alias("retention"))


def mrr_by_plan_tier(facts_with_tier: DataFrame) -> DataFrame:
    """Contracted MRR and active subscriptions per month and normalised plan tier.

    Input: subscription-month facts carrying the subscription's ``plan_tier``.
    """
    active = F.col("mrr_amount") > 0
    return (facts_with_tier.withColumn("tier", norm_category("plan_tier"))
            .groupBy("month_trunc", "tier")
            .agg(F.sum("mrr_amount").cast(MONEY).alias("mrr_usd"),
                 F.count(F.when(active, 1)).alias("active_subscriptions"),
                 F.countDistinct(F.when(active, F.col("account_id"))).alias("accounts")))


def usage_violations(daily: DataFrame) -> DataFrame:
    """Per subscription and 'Incorrect ...' status: distinct days, first and last day."""
    return (daily.where(F.col("usage_status").startswith("Incorrect"))
            .groupBy("subscription_id", "usage_status")
            .agg(F.max("account_id").alias("account_id"),
                 F.countDistinct("cl_date").alias("days"),
                 F.min("cl_date").alias("first_day"),
                 F.max("cl_date").alias("last_day"))
            .select("subscription_id", "account_id", "usage_status", "days", "first_day", "last_day"))


def usage_status_daily_counts(daily: DataFrame) -> DataFrame:
    """Per day and usage status: mart rows, distinct subscriptions and accounts.

    ``daily`` marks its copies (``is_copy``), so subscriptions are counted where they stand. Accounts are shuffled
    with one set of days, as bits, per month and status, not with their daily rows.
    """
    counts = daily.groupBy("cl_date", "usage_status").agg(
        F.count(F.lit(1)).alias("audit_rows"), F.count(F.when(~F.col("is_copy"), F.col("subscription_id"))).alias("subscriptions"))
    month = F.trunc("cl_date", "month")
    by_account = (daily.where(F.col("account_id").isNotNull()).groupBy("account_id", "usage_status", month.alias("month"))
                  .agg(F.bit_or(day_bit("cl_date", month)).alias("days")))
    per_day = [F.struct(F.date_add("month", i).alias("cl_date"), F.sum(F.getbit("days", F.lit(i))).alias("accounts")) for i in range(31)]
    accounts = (by_account.groupBy("usage_status", "month").agg(F.array(*per_day).alias("per_day"))
                .select("usage_status", F.inline("per_day")).where("accounts > 0"))
    return (counts.join(accounts, ["cl_date", "usage_status"], "left")
            .select("cl_date", "usage_status", "audit_rows", "subscriptions", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts")))
