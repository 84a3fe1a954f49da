"""Patterns in how use develops: periods of steady weekly usage, and the order of features before churn."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from churnlens.functions.text import norm_category
from churnlens.operators.timeline import spread_for_fan_out

LAST_DAY = _dt.date(2025, 12, 31)
LEAST_SERIES = 8
LEAST_PERIOD = 4
PENALTY = 3.0
SERIES_AT_ONCE = 512


def period_ends(series: list[np.ndarray]) -> list[np.ndarray]:
    """Where the periods of each series end, so that squared distances from their means and a charge per period are least.

    A period has ``LEAST_PERIOD`` values or more and costs ``PENALTY`` times the series' variance times the logarithm
    of its length. The cheapest cut of every beginning follows from those of shorter beginnings; all series take each
    step together.
    """
    n = np.array([len(s) for s in series])
    x = np.zeros((len(n), n.max()))
    for k, s in enumerate(series):
        x[k, :len(s)] = s - s.mean()
    total, squares = (np.pad(np.cumsum(v, axis=1), ((0, 0), (1, 0))) for v in (x, x * x))
    charge = (PENALTY * squares[:, -1] / n * np.log(n))[:, None]
    best, start = np.full(total.shape, np.inf), np.zeros(total.shape, int)
    best[:, 0] = 0
    for j in range(LEAST_PERIOD, n.max() + 1):
        i = np.arange(j - LEAST_PERIOD + 1)
        cost = best[:, i] + charge + squares[:, [j]] - squares[:, i] - (total[:, [j]] - total[:, i]) ** 2 / (j - i)
        start[:, j] = cost.argmin(axis=1)
        best[:, j] = cost.min(axis=1)
    out = []
    for k, s in enumerate(series):
        ends = [len(s)]
        while s.min() < s.max() and start[k, ends[-1]]:
            ends.append(start[k, ends[-1]])
        out.append(np.array(ends[::-1], np.int32))
    return out


@F.pandas_udf(ArrayType(IntegerType()))
def _period_ends(weeks: pd.Series) -> pd.Series:
    order = np.argsort(weeks.map(len).to_numpy(), kind="stable")
    out = np.empty(len(weeks), object)
    for k in range(0, len(order), SERIES_AT_ONCE):
        some = order[k:k + SERIES_AT_ONCE]
        for place, ends in zip(some, period_ends([np.asarray(weeks.iloc[i], float) for i in some])):
            out[place] = ends
    return pd.Series(out)


def usage_level_shifts(subs: DataFrame, usage: DataFrame, last_day: _dt.date = LAST_DAY) -> DataFrame:
    """Periods of steady weekly usage per subscription, with the change from the period before.

    ``usage`` holds current versions with typed dates. A series has every whole week (Monday to Sunday) of the
    contract up to ``last_day``, 0 where nothing was used; those under ``LEAST_SERIES`` weeks are left out. Usage is
    summed by week before it meets the subscriptions, so a series is as long as its contract however much was used.
    """
    monday = F.date_trunc("week", "usage_date").cast("date")
    used = (usage.where(F.col("subscription_id").isNotNull() & (F.col("usage_date") <= F.lit(last_day)))
            .groupBy("subscription_id", monday.alias("_week")).agg(F.sum("usage_count").alias("_n")).where("_n != 0")
            .groupBy("subscription_id").agg(F.map_from_entries(F.collect_list(F.struct("_week", "_n"))).alias("_used")))
    first = F.next_day(F.date_sub("start_date", 1), "Mon")
    weeks = F.floor((F.datediff(F.least("end_date", F.lit(last_day)), "_first") + 1) / 7).cast("int")
    week = F.transform(F.sequence(F.lit(0), F.col("_weeks") - 1), lambda k: F.coalesce(F.try_element_at("_used", F.date_add("_first", k * 7)), F.lit(0)))
    long_enough = subs.select("subscription_id", "end_date", first.alias("_first")).withColumn("_weeks", weeks).where(F.col("_weeks") >= LEAST_SERIES)
    series = (spread_for_fan_out(long_enough, "subscription_id").join(used, "subscription_id", "left").select("subscription_id", "_first", week.alias("_series"))
              .withColumn("_ends", _period_ends("_series")))

    def mean(k):
        start = F.coalesce(F.get("_ends", k - 1), F.lit(0))
        size = F.get("_ends", k) - start
        return F.aggregate(F.slice("_series", start + 1, size), F.lit(0).cast("long"), lambda a, x: a + x) / size

    return (series.withColumn("_means", F.transform("_ends", lambda _, k: mean(k)))
            .select("subscription_id", "_first", "_ends", "_means", F.posexplode("_ends").alias("_k", "_end"))
            .withColumn("_start", F.coalesce(F.get("_ends", F.col("_k") - 1), F.lit(0)))
            .select("subscription_id", F.date_add("_first", F.col("_start") * 7).alias("first_week"),
                    (F.col("_end") - F.col("_start")).cast("long").alias("weeks"), F.get("_means", "_k").alias("weekly_usage"),
                    (F.get("_means", "_k") - F.get("_means", F.col("_k") - 1)).alias("change")))


def usage_paths_to_churn(subs: DataFrame, usage: DataFrame, churn: DataFrame, days: int = 90, least_percent: int = 5,
                         last_day: _dt.date = LAST_DAY) -> DataFrame:
    """Orders in which accounts used up to three features, each on a later day, in their last ``days`` days before churn.

    Kept accounts, those without any churn row, are compared over the days up to ``last_day``. Paths count once per
    account and are reported if ``least_percent`` of the churned accounts with use have them.

    Use is reduced to days per account and feature. A path can only be frequent if its features are, so rare ones go
    first; then each account is one row with at most ``days`` days per feature, and its paths are counted where it lies.
    """
    ends = churn.where("account_id is not null").groupBy("account_id").agg(F.min("churn_date").alias("_churned"))
    owners = (subs.where("account_id is not null").select("subscription_id", "account_id").join(ends.withColumn("_left", F.lit(True)), "account_id", "left")
              .withColumn("_last", F.when(F.col("_left"), F.col("_churned")).otherwise(F.lit(last_day))).where("_last is not null")
              .select("subscription_id", "account_id", F.col("_left").isNotNull().alias("_left"), "_last"))
    daily = usage.where("usage_date is not null").select("subscription_id", norm_category("feature_name").alias("feature"), "usage_date").distinct()
    used = (daily.join(owners, "subscription_id").where(F.col("usage_date").between(F.date_sub("_last", days - 1), F.col("_last")))
            .groupBy("account_id", "_left", "feature").agg(F.collect_set("usage_date").alias("_days")).checkpoint())
    churned, kept = used.agg(F.countDistinct(F.when(F.col("_left"), F.col("account_id"))), F.countDistinct(F.when(~F.col("_left"), F.col("account_id")))).first()

    def frequent(n: Column) -> Column:
        return (n > 0) & (n * 100 >= least_percent * churned)

    usual = used.groupBy("feature").agg(F.count_if("_left").alias("_n")).where(frequent(F.col("_n"))).select("feature")
    use = F.struct("feature", F.array_min("_days").alias("first"), F.array_max("_days").alias("last"), F.col("_days").alias("days"))
    accounts = (spread_for_fan_out(used.join(usual, "feature"), "account_id").groupBy("account_id", "_left").agg(F.collect_list(use).alias("_uses"))
                .select("_left", "_uses", F.explode("_uses").alias("_one")))
    one = F.col("_one.feature")

    def path(second, third) -> Column:
        return F.struct(one.alias("feature_1"), second.cast("string").alias("feature_2"), third.cast("string").alias("feature_3"))

    # The earliest day on which a path can be complete decides what may follow it.
    seconds = F.transform(F.filter("_uses", lambda u: u["last"] > F.col("_one.first")), lambda u: F.struct(
        u["feature"].alias("feature"), F.array_min(F.filter(u["days"], lambda d: d > F.col("_one.first"))).alias("reached")))
    thirds = F.transform("_seconds", lambda s: F.transform(F.filter("_uses", lambda u: u["last"] > s["reached"]), lambda u: path(s["feature"], u["feature"])))
    paths = F.concat(F.array(path(F.lit(None), F.lit(None))), F.transform("_seconds", lambda s: path(s["feature"], F.lit(None))), F.flatten(thirds))
    return (accounts.withColumn("_seconds", seconds).select("_left", F.inline(paths)).groupBy("feature_1", "feature_2", "feature_3")
            .agg(F.count_if("_left").alias("churned_accounts"), F.count_if(~F.col("_left")).alias("kept_accounts"))
            .where(frequent(F.col("churned_accounts")))
            .withColumns({"churned_share": F.col("churned_accounts") / F.lit(churned), "kept_share": F.try_divide("kept_accounts", F.lit(kept))}))
