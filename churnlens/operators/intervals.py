"""Contract-interval analytics: overlapping subscriptions, renewal chains and
Kaplan-Meier survival of contracts.

Inputs are staged subscriptions (typed dates). Pairwise relations are found with
bucketed range joins (equi-join on account and a time bucket, then the exact
condition), so an account with very many subscriptions only pairs those that
share a bucket, never all of its subscriptions with each other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.text import norm_category
from churnlens.session import shared_dir

AS_OF = _dt.date(2025, 12, 31)
SURVIVAL_AGES = (30, 90, 180, 365, 730)


def _periods(subs: DataFrame) -> DataFrame:
    return (subs.where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
            .select("subscription_id", "account_id", F.col("start_date").alias("s"),
                    F.col("end_date").alias("e")))


def overlapping_subscriptions(subs: DataFrame) -> DataFrame:
    """Pairs of one account's subscriptions whose periods share a day.

    A pair is found once, in the month where the later one starts: the later
    subscription is keyed by its start month, the earlier by every month it
    covers up to the last start month of any subscription.
    """
    p = _periods(subs).where(F.col("e").isNull() | (F.col("e") >= F.col("s")))
    last_start = p.agg(F.max(F.trunc("s", "month"))).scalar()
    cover = (p.withColumn("_last", last_start)
             .withColumn("_b", F.explode(F.sequence(
                 F.trunc("s", "month"),
                 F.least(F.trunc(F.coalesce("e", "_last"), "month"), F.col("_last")),
                 F.expr("INTERVAL 1 MONTH"))))
             .select(F.col("subscription_id").alias("x_id"), F.col("account_id").alias("x_acct"),
                     F.col("s").alias("x_s"), F.col("e").alias("x_e"), "_b"))
    later = p.select(F.col("subscription_id").alias("y_id"), F.col("account_id").alias("y_acct"),
                     F.col("s").alias("y_s"), F.col("e").alias("y_e"),
                     F.trunc("s", "month").alias("_yb"))
    cond = ((F.col("x_acct") == F.col("y_acct")) & (F.col("_b") == F.col("_yb"))
            & ((F.col("y_s") > F.col("x_s")) | ((F.col("y_s") == F.col("x_s")) & (F.col("y_id") > F.col("x_id"))))
            & (F.col("x_e").isNull() | (F.col("x_e") >= F.col("y_s"))))
    pairs = cover.join(later, cond)
    end = F.least("x_e", "y_e")
    return pairs.select(
        F.col("x_acct").alias("account_id"),
        F.least("x_id", "y_id").alias("subscription_a"),
        F.greatest("x_id", "y_id").alias("subscription_b"),
        F.col("y_s").alias("overlap_start"),
        end.alias("overlap_end"),
        (F.datediff(end, F.col("y_s")) + 1).cast("int").alias("overlap_days"))


def _block(d, width: int):
    return F.floor(F.datediff(d, F.lit("1970-01-01").cast("date")) / width)


def renewal_days(periods: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """``(account_id, e, s)``: days on which a contract of the account ends and another starts 1 to ``max_gap_days`` later.

    Works on distinct days, so it grows with an account's days and not with pairs of its subscriptions.
    """
    w = max_gap_days
    ends = (periods.where(F.col("e").isNotNull()).select("account_id", "e").distinct()
            .withColumn("_b", F.explode(F.array_distinct(F.array(
                _block(F.date_add("e", 1), w), _block(F.date_add("e", w), w))))))
    starts = periods.select("account_id", "s").distinct().withColumn("_b", _block(F.col("s"), w))
    return (ends.join(starts, ["account_id", "_b"])
            .where(F.datediff("s", "e").between(1, w)).select("account_id", "e", "s"))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component (``id``, ``label``).

    Iterative minimum-label propagation along edges, with a pointer jump (a node
    adopts its label's label) each round; it runs until no label changes. Each
    round's labels are checkpointed to the shared folder, which cuts lineage and
    keeps the rounds restartable after an executor loss.
    """
    shared_dir(spark)
    und = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
           .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
           .where(F.col("a") != F.col("b")).distinct().checkpoint())
    labels = nodes.groupBy("id").agg(F.min("id").alias("label")).checkpoint()
    while True:
        near = (und.join(labels.select(F.col("id").alias("a"), "label"), "a")
                .groupBy(F.col("b").alias("id")).agg(F.min("label").alias("_near")))
        merged = labels.join(near, "id", "left").select("id", F.least("label", "_near").alias("label"))
        hop = merged.select(F.col("id").alias("_l"), F.col("label").alias("_ll"))
        jumped = (merged.join(hop, merged["label"] == hop["_l"], "left")
                  .select("id", F.least("label", F.coalesce("_ll", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "id")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def renewal_chains(spark: SparkSession, subs: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """Each subscription's renewal chain: the connected group of the renewal
    relation, with its smallest id, size, earliest start and latest end (NULL
    when any member is open).

    All contracts that end on a day with a renewal are in one chain, and so are all that start on such a
    day. The graph therefore has these days as nodes; subscriptions only link their own two days.
    """
    shared_dir(spark)
    p = _periods(subs)
    days = renewal_days(p, max_gap_days).select(
        "account_id", "e", "s", F.concat_ws(" ", F.lit("end"), "e", "account_id").alias("_ended"),
        F.concat_ws(" ", F.lit("start"), "s", "account_id").alias("_started")).checkpoint()
    members = (p.join(days.select("account_id", "e", "_ended").distinct(), ["account_id", "e"], "left")
               .join(days.select("account_id", "s", "_started").distinct(), ["account_id", "s"], "left"))
    edges = (days.select(F.col("_ended").alias("src"), F.col("_started").alias("dst"))
             .unionByName(members.where("_ended IS NOT NULL AND _started IS NOT NULL")
                          .select(F.col("_ended").alias("src"), F.col("_started").alias("dst"))))
    nodes = days.select(F.col("_ended").alias("id")).union(days.select("_started"))
    labels = connected_components(spark, nodes, edges)
    members = (members.withColumn("id", F.coalesce("_ended", "_started")).join(labels, "id", "left")
               .withColumn("label", F.coalesce("label", F.concat_ws(" ", F.lit("alone"), "subscription_id"))))
    chains = (members.groupBy("label")
              .agg(F.min("subscription_id").alias("chain_id"), F.count(F.lit(1)).alias("chain_length"),
                   F.min("s").alias("chain_start"), F.max("e").alias("_max_end"), F.max(F.col("e").isNull()).alias("_open")))
    return (members.join(chains, "label")
            .select("subscription_id", "account_id", "chain_id", "chain_length", "chain_start",
                    F.when(~F.col("_open"), F.col("_max_end")).alias("chain_end")))


def subscription_survival_curve(subs: DataFrame, as_of: _dt.date = AS_OF,
                                ages: tuple[int, ...] = SURVIVAL_AGES) -> DataFrame:
    """Kaplan-Meier survival of contracts per normalised plan tier at fixed ages.

    Contracts ended by ``as_of`` are events at age end - start + 1; others are
    censored at ``as_of`` - start + 1. Contracts are first reduced to one row per
    (tier, age), so the per-tier window runs over distinct ages only.
    """
    s = subs.where(F.col("start_date").isNotNull() & (F.col("start_date") <= F.lit(as_of))
                   & ~(F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date"))))
    event = F.col("end_date").isNotNull() & (F.col("end_date") <= F.lit(as_of))
    age = F.when(event, F.datediff("end_date", "start_date") + 1).otherwise(
        F.datediff(F.lit(as_of), "start_date") + 1)
    per_age = (s.groupBy(norm_category("plan_tier").alias("tier"), age.alias("age"))
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(event, 1)).alias("d")))
    w = Window.partitionBy("tier").orderBy(F.col("age").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_age = per_age.withColumn("at_risk", F.sum("n").over(w))
    at = F.col("age_days")
    hit = (F.col("age") <= at) & (F.col("d") > 0)
    factor = F.lit(1.0) - F.col("d") / F.col("at_risk")
    grid = per_age.withColumn("age_days", F.explode(F.array(*[F.lit(a) for a in ages])))
    return (grid.groupBy("tier", "age_days")
            .agg(F.sum(F.when(hit & (factor > 0), F.log(factor))).alias("_log"),
                 F.max(hit & (factor <= 0)).alias("_zero"),
                 F.sum(F.when(F.col("age") >= at, F.col("n"))).alias("_risk"))
            .select("tier", F.col("age_days").cast("int").alias("age_days"),
                    F.when(F.col("_zero"), F.lit(0.0)).otherwise(F.exp(F.coalesce("_log", F.lit(0.0))))
                    .alias("survival"),
                    F.coalesce("_risk", F.lit(0)).cast("bigint").alias("at_risk")))
