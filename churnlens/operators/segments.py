"""Behavioural segments of accounts, by revenue, usage and support activity."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AS_OF = _dt.date(2025, 12, 31)
SIZES = (3, 4, 5, 6)
MEASURES = ("mrr_usd", "usage_90_days", "usage_total", "tickets", "escalations")


def account_activity(accounts: DataFrame, subs: DataFrame, usage: DataFrame, tickets: DataFrame,
                     as_of: _dt.date = AS_OF) -> DataFrame:
    """One row per account: running monthly revenue, usage in all and of late, tickets and escalations; 0 where none."""
    late = F.col("usage_date") > F.date_sub(F.lit(as_of), 90)
    used = (usage.groupBy("subscription_id")
            .agg(F.sum("usage_count").alias("total"), F.sum(F.when(late, F.col("usage_count"))).alias("late")))
    running = F.lit(as_of).between(F.col("start_date"), F.coalesce("end_date", F.lit(as_of)))
    per_subs = (subs.select("subscription_id", "account_id", F.when(running, F.col("mrr_amount")).alias("mrr"))
                .join(used, "subscription_id", "left").groupBy("account_id")
                .agg(F.sum("mrr").alias("mrr_usd"), F.sum("late").alias("usage_90_days"), F.sum("total").alias("usage_total")))
    per_tickets = tickets.groupBy("account_id").agg(F.count(F.lit(1)).alias("tickets"), F.count_if("escalation_flag").alias("escalations"))
    return (accounts.select("account_id").where("account_id IS NOT NULL").distinct()
            .join(per_subs, "account_id", "left").join(per_tickets, "account_id", "left")
            .select("account_id", *(F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in MEASURES)))


def segment_accounts(activity: DataFrame, sizes: tuple[int, ...] = SIZES, seed: int = 7) -> tuple[DataFrame, float]:
    """Adds ``segment`` to account activity; also returns the silhouette of the segments, from -1 to 1.

    K-means on the logarithms of the measures, so that accounts of like proportions come together. Of the given
    numbers of segments the one with the best silhouette is taken. Segments are numbered from 1 by falling mean revenue.
    """
    logs = activity.select("*", *(F.log1p(F.greatest(F.col(m), F.lit(0.0))).alias(f"_{m}") for m in MEASURES))
    scale = Pipeline(stages=[VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="_raw"),
                             StandardScaler(inputCol="_raw", outputCol="_point", withMean=True)])
    points = scale.fit(logs).transform(logs).select("account_id", *MEASURES, "_point").persist()
    quality = ClusteringEvaluator(featuresCol="_point", predictionCol="_cluster")
    tried = []
    for k in sizes:
        found = KMeans(k=k, seed=seed, featuresCol="_point", predictionCol="_cluster").fit(points).transform(points)
        tried.append((quality.evaluate(found), k, found))
    silhouette, _, best = max(tried, key=lambda t: t[:2])
    means = best.groupBy("_cluster").agg(F.avg("mrr_usd").alias("mrr")).sort(F.desc("mrr"), "_cluster").collect()
    number = F.create_map(*(F.lit(x) for n, row in enumerate(means, 1) for x in (row["_cluster"], n)))
    return best.select("account_id", number[F.col("_cluster")].alias("segment"), *MEASURES), silhouette
