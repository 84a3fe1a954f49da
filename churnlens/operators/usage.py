"""Product-usage analytics: current record versions, feature adoption and error
rates, load delays, anomalous days, approximate active counts and quantiles, and
an account profile.

Usage is the largest table, and one subscription can hold a tenth of its rows.
Each query therefore reduces usage with a key that includes the day, month or
feature before any join with subscriptions, so the busy subscription reaches
each shuffle as a handful of pre-aggregated rows per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.text import norm_category

USAGE_COLUMNS = ("usage_id", "subscription_id", "usage_date", "feature_name", "usage_count",
                 "usage_duration_secs", "error_count", "is_beta_feature", "loaded_at")


def current_usage(usage: DataFrame) -> DataFrame:
    """Current version of each usage record: per ``usage_id`` the row with the
    latest ``loaded_at``; rows equal in both are copies, kept once.

    One shuffle by ``usage_id``, carrying only the columns that the query reads.
    """
    newest = Window.partitionBy("usage_id").orderBy(F.desc_nulls_last("loaded_at"))
    return usage.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1").drop("_nth")


def feature_adoption_monthly(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Per usage month and feature: active subscriptions and accounts, usage and beta flag.

    ``usage`` holds current versions with typed dates.
    """
    per_sub = (usage.where(F.col("usage_date").isNotNull())
               .groupBy(F.trunc("usage_date", "month").alias("usage_month"),
                        norm_category("feature_name").alias("feature"), "subscription_id")
               .agg(F.sum("usage_count").alias("_total"),
                    F.max(F.col("usage_count") > 0).alias("_active"),
                    F.max("is_beta_feature").alias("_beta")))
    accounts = subs.select("subscription_id", "account_id")
    active = F.col("_active") & F.col("subscription_id").isNotNull()
    return (per_sub.join(accounts, "subscription_id", "left")
            .groupBy("usage_month", "feature")
            .agg(F.countDistinct(F.when(active, F.col("subscription_id"))).alias("active_subscriptions"),
                 F.countDistinct(F.when(active, F.col("account_id"))).alias("active_accounts"),
                 F.coalesce(F.sum("_total"), F.lit(0)).cast("bigint").alias("usage_total"),
                 F.coalesce(F.max("_beta"), F.lit(False)).alias("beta")))


def feature_error_rates(usage: DataFrame) -> DataFrame:
    """Per feature over current usage: rows, usage, errors, error rate, subscriptions."""
    return (usage.groupBy(norm_category("feature_name").alias("feature"))
            .agg(F.count(F.lit(1)).alias("usage_rows"),
                 F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("usage_total"),
                 F.coalesce(F.sum("error_count"), F.lit(0)).cast("bigint").alias("errors"),
                 F.countDistinct("subscription_id").alias("subscriptions"))
            .select("feature", "usage_rows", "usage_total", "errors",
                    F.when(F.col("usage_total") != 0,
                           F.col("errors").cast("double") / F.col("usage_total")).alias("error_rate"),
                    "subscriptions"))


def late_usage_rows(usage: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per usage month: all rows, rows that landed more than ``late_after_days``
    after their usage date, and the largest delay in days."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("usage_date"))
    return (usage.where(F.col("usage_date").isNotNull())
            .groupBy(F.trunc("usage_date", "month").alias("usage_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay > late_after_days, 1)).alias("late_rows"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def usage_anomaly_days(usage: DataFrame, min_days: int = 14, z_above: float = 3.0) -> DataFrame:
    """Days on which a subscription's total usage is far above its own level.

    Per subscription and day the usage is summed; per subscription the mean and
    population standard deviation over its days follow. Subscriptions with at
    least ``min_days`` days and a positive deviation report the days whose
    z-score exceeds ``z_above``. The per-subscription window sees at most one
    row per calendar day.
    """
    days = (usage.where(F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull())
            .groupBy("subscription_id", "usage_date")
            .agg(F.sum(F.coalesce("usage_count", F.lit(0))).cast("bigint").alias("day_total")))
    w = Window.partitionBy("subscription_id")
    scored = (days.withColumn("mean_total", F.avg("day_total").over(w))
              .withColumn("std_total", F.stddev_pop("day_total").over(w))
              .withColumn("_days", F.count(F.lit(1)).over(w)))
    return (scored.where((F.col("_days") >= min_days) & (F.col("std_total") > 0))
            .withColumn("z", (F.col("day_total") - F.col("mean_total")) / F.col("std_total"))
            .where(F.col("z") > z_above)
            .select("subscription_id", "usage_date", "day_total", "mean_total", "std_total", "z"))


def approx_daily_active_subscriptions(usage: DataFrame, subs: DataFrame,
                                      lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct subscriptions (and their accounts) with use per day.

    HyperLogLog sketches (Apache DataSketches) merge across tasks in fixed
    memory. With 2^14 buckets the relative standard error is about 0.8%, and the
    sketch counts exactly while it holds few distinct values. A day without positive use has 0.
    """
    rows = (usage.where(F.col("usage_date").isNotNull()).select("usage_date", "subscription_id", "usage_count")
            .join(subs.select("subscription_id", "account_id"), "subscription_id", "left"))

    def active(who: str) -> Column:
        sketch = F.hll_sketch_agg(F.when(F.col("usage_count") > 0, F.col(who)), lg_config_k)
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))

    return rows.groupBy("usage_date").agg(active("subscription_id").alias("active_subscriptions"),
                                          active("account_id").alias("active_accounts"))


def approx_usage_quantiles(usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-row usage counts per feature.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most 1 / ``accuracy`` of the row count.
    """
    q = F.percentile_approx("usage_count", [0.5, 0.9, 0.99], accuracy)
    return (usage.where(F.col("usage_count").isNotNull())
            .groupBy(norm_category("feature_name").alias("feature"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("feature", "rows", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def account_usage_summary(accounts: DataFrame, subs: DataFrame, usage: DataFrame,
                          tickets: DataFrame, churn: DataFrame,
                          as_of: _dt.date = _dt.date(2025, 12, 31)) -> DataFrame:
    """One profile row per account: subscriptions, active ones at ``as_of``,
    current usage total and last usage day, tickets, open tickets, churn events.

    Inputs are staged (typed dates); ``usage`` holds current versions. Each
    table is reduced to one row per account before the joins.
    """
    usage_per_sub = (usage.where(F.col("subscription_id").isNotNull())
                     .groupBy("subscription_id")
                     .agg(F.sum("usage_count").alias("_usage"), F.max("usage_date").alias("_last")))
    active = (F.col("start_date").isNotNull() & (F.col("start_date") <= F.lit(as_of))
              & (F.col("end_date").isNull() | (F.col("end_date") >= F.lit(as_of))))
    per_account_subs = (subs.where(F.col("account_id").isNotNull())
                        .join(usage_per_sub, "subscription_id", "left")
                        .groupBy("account_id")
                        .agg(F.count(F.lit(1)).alias("subscriptions"),
                             F.count(F.when(active, 1)).alias("active_subscriptions"),
                             F.sum("_usage").alias("usage_total"),
                             F.max("_last").alias("last_usage_date")))
    per_account_tickets = (tickets.groupBy("account_id")
                           .agg(F.count(F.lit(1)).alias("tickets"),
                                F.count(F.when(F.col("closed_at").isNull(), 1)).alias("open_tickets")))
    per_account_churn = (churn.groupBy("account_id")
                         .agg(F.countDistinct("churn_event_id").alias("churn_events")))
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return (ids.join(per_account_subs, "account_id", "left")
            .join(per_account_tickets, "account_id", "left")
            .join(per_account_churn, "account_id", "left")
            .select("account_id",
                    F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
                    F.coalesce("active_subscriptions", F.lit(0)).cast("bigint")
                    .alias("active_subscriptions"),
                    F.coalesce("usage_total", F.lit(0)).cast("bigint").alias("usage_total"),
                    "last_usage_date",
                    F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
                    F.coalesce("open_tickets", F.lit(0)).cast("bigint").alias("open_tickets"),
                    F.coalesce("churn_events", F.lit(0)).cast("bigint").alias("churn_events")))
