"""Forecasts of monthly usage and revenue, learned from what followed in earlier months.

A forecast is a straight line from the recent level of a subscription or account to its value some months
later. The lines are fitted by least squares over all earlier months of all of them, one for each distance in
months and each state, so they are a few rows however large the history is. Steady values get a line near
"same as now"; erratic ones are drawn towards the usual level. The measure is the squared error, to which large misses count most.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import OPEN_END
from churnlens.operators.revenue import usage_by_month

LAST_MONTH = _dt.date(2025, 12, 1)
MONTHS_AHEAD = 3
USAGE_MEMORY = 12
LEAST_MONTHS = 100


def forecast(series: DataFrame, keys: list[str], month: str, state: str, value: str,
             memory: int = 1, ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Forecasts ``value`` of every key for the months after its last one.

    ``series`` has one row per key and month, without gaps, and is read twice; ``state`` has a few values only. The
    recent level is the mean over the last ``memory`` months. Lines are fitted for each state and order of magnitude of the level, so that the
    largest keys don't bend the others' lines. Returns ``keys``, ``month`` and ``value``, never below 0. Where fewer than ``LEAST_MONTHS`` earlier months were alike, the level stays.
    """
    past = Window.partitionBy(*keys).orderBy(month)
    level = F.avg(F.col(value).cast("double")).over(past.rowsBetween(1 - memory, Window.currentRow))
    following = F.array(*(F.struct(F.lit(k).alias("_ahead"), F.lead(F.col(value).cast("double"), k).over(past).alias("_then"))
                          for k in range(1, ahead + 1)))
    pairs = (series.select(*keys, month, state, level.alias("_level"), F.lead(month).over(past).isNull().alias("_last"), following.alias("_next"))
             .withColumn("_size", F.floor(F.log2(1 + F.abs("_level")))).select("*", F.inline("_next")).drop("_next"))
    like = [state, "_size", "_ahead"]
    lines = (pairs.where("_then IS NOT NULL").groupBy(*like)
             .agg(F.regr_slope("_then", "_level").alias("_slope"), F.regr_intercept("_then", "_level").alias("_base"),
                  F.avg("_then").alias("_mean"), F.count(F.lit(1)).alias("_months"))
             .where(F.col("_months") >= LEAST_MONTHS))
    fitted = F.coalesce(F.col("_base") + F.col("_slope") * F.col("_level"), "_mean", "_level")
    return (pairs.where("_last").join(lines, like, "left")
            .select(*keys, F.add_months(month, F.col("_ahead")).alias(month), F.greatest(F.lit(0.0), fitted).alias(value)))


def usage_history(subs: DataFrame, usage: DataFrame, last_month: _dt.date = LAST_MONTH) -> DataFrame:
    """Usage of each subscription in every month from its start or first use to ``last_month``, 0 where it had none.

    ``under_contract`` tells whether the contract runs beyond the month.
    """
    used = (usage_by_month(usage).where(F.col("subscription_id").isNotNull() & (F.col("usage_month") <= F.lit(last_month)))
            .groupBy("subscription_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("usage_month", "usage_count"))).alias("_used")))
    contracts = (subs.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id")
                 .agg(F.trunc(F.min("start_date"), "month").alias("_start"),
                      F.trunc(F.max(F.coalesce("end_date", F.lit(OPEN_END))), "month").alias("_end")))
    first = F.least("_start", F.array_min(F.map_keys("_used")))
    months = F.sequence(first, F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    return (contracts.join(used, "subscription_id", "left").where(first <= F.lit(last_month))
            .select("subscription_id", "_used", "_end", F.explode(months).alias("usage_month"))
            .select("subscription_id", "usage_month", (F.col("usage_month") < F.col("_end")).alias("under_contract"),
                    F.coalesce(F.try_element_at("_used", "usage_month"), F.lit(0)).alias("usage_count")))


def usage_forecast(subs: DataFrame, usage: DataFrame, last_month: _dt.date = LAST_MONTH) -> DataFrame:
    """Usage count of each subscription in the three months after ``last_month``, from its last year.

    Subscriptions that start later and were never used have no history and no forecast.
    """
    return forecast(usage_history(subs, usage, last_month), ["subscription_id"], "usage_month", "under_contract",
                    "usage_count", USAGE_MEMORY)


def mrr_forecast(mart: DataFrame, last_month: _dt.date = LAST_MONTH) -> DataFrame:
    """Expected and actual monthly revenue of each account in the quarter after ``last_month``.

    ``mart`` is the monthly account revenue. What follows depends on the account's payment status: a reactivated
    account behaves unlike one that never paid.
    """
    amounts = F.array(*(F.struct(F.lit(v).alias("_what"), F.col(v).alias("_usd")) for v in ("mrr_amount", "act_month_usd")))
    series = (mart.where(F.col("cal_month") <= F.lit(last_month)).select("account_id", "cal_month", "payment_status", F.inline(amounts))
              .withColumn("_state", F.concat_ws(" ", "_what", "payment_status")))
    ahead = forecast(series, ["account_id", "_what"], "cal_month", "_state", "_usd")
    return (ahead.groupBy("account_id", "cal_month")
            .agg(*(F.max(F.when(F.col("_what") == v, F.col("_usd"))).alias(v) for v in ("mrr_amount", "act_month_usd"))))
