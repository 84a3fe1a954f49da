"""Continuous versions of the usage, churn and query-history reports.

Each job reads a feed as a stream (any streaming DataFrame with the raw schema,
for example ``spark.readStream.schema(...).parquet(landing_folder)``) and
maintains a result table under a target folder:

* aggregations run without a lateness cut-off, so a row landing months late
  still updates its group; their state lives in the checkpoint folder;
* each micro-batch's changed groups are appended to the result table as one
  change named after the batch id, so a batch costs as much as it changes and
  one replayed after a failure applies nothing twice (read the table with
  :func:`churnlens.sources.changes.read_current` and its key below);
* the checkpoint records which input files each batch consumed, so a restart
  resumes after the last committed batch, neither skipping nor repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.dates import iso_date
from churnlens.functions.money import query_credits
from churnlens.sources.changes import append_changes, read_current

USAGE_KEY = ["subscription_id", "usage_month"]
CREDIT_KEY = ["window_start", "warehouse_name"]
ALERT_KEY = ["subscription_id"]


def _version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _run(spark: SparkSession, stream: DataFrame, mode: str, checkpoint: str, handler,
         available_now: bool = True) -> StreamingQuery:
    w = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(handler))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def usage_by_month_updates(usage_stream: DataFrame) -> DataFrame:
    """Streaming sum of usage per subscription and month; every row counts."""
    return (usage_stream
            .groupBy("subscription_id",
                     F.trunc(iso_date("usage_date"), "month").alias("usage_month"))
            .agg(F.sum("usage_count").cast("bigint").alias("usage_count")))


def run_usage_by_month(spark: SparkSession, usage_stream: DataFrame, root: str, checkpoint: str,
                       name: str = "usage_by_month_stream", available_now: bool = True) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(spark, root, name, USAGE_KEY, batch, _version(batch_id))
    return _run(spark, usage_by_month_updates(usage_stream), "update", checkpoint, handle, available_now)


def credit_hourly_updates(log_stream: DataFrame) -> DataFrame:
    """Streaming credits per hour window and warehouse."""
    return (log_stream
            .groupBy(F.window("start_ts", "1 hour").alias("w"), "warehouse_name")
            .agg(F.count(F.lit(1)).alias("queries"), F.sum(query_credits()).alias("credits"),
                 F.count(F.when(F.col("elapsed_ms").isNull(), 1)).alias("running"))
            .select(F.col("w.start").alias("window_start"), "warehouse_name", "queries", "credits",
                    "running"))


def run_credit_hourly(spark: SparkSession, log_stream: DataFrame, root: str, checkpoint: str,
                      name: str = "credit_usage_hourly_stream", available_now: bool = True) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_changes(spark, root, name, CREDIT_KEY, batch, _version(batch_id))
    return _run(spark, credit_hourly_updates(log_stream), "update", checkpoint, handle, available_now)


def run_churn_dedup(spark: SparkSession, churn_stream: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Pass each churn event on once, however often or late it is delivered.

    Deduplication state keeps every event id seen (churn events are few); the
    Parquet file sink with a checkpoint writes each batch exactly once.
    """
    deduped = churn_stream.dropDuplicates(["churn_event_id"])
    w = (deduped.writeStream.format("parquet").option("path", target)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def expired_usage_updates(usage_stream: DataFrame, subs: DataFrame) -> DataFrame:
    """Streaming state per subscription of usage dated after its contract end."""
    ends = (subs.select("subscription_id", iso_date("end_date").alias("end_date"))
            .where(F.col("end_date").isNotNull()))
    d = iso_date("usage_date")
    return (usage_stream.select("subscription_id", d.alias("usage_date"), "loaded_at")
            .join(ends, "subscription_id")
            .where(F.col("usage_date") > F.col("end_date"))
            .groupBy("subscription_id", "end_date")
            .agg(F.min("loaded_at").alias("first_alert_at"),
                 F.min("usage_date").alias("first_violation_date"),
                 F.max("usage_date").alias("last_violation_date"),
                 F.collect_set("usage_date").alias("_days"))
            .select("subscription_id", "end_date", "first_alert_at", "first_violation_date",
                    "last_violation_date", F.size("_days").cast("bigint").alias("violating_days")))


def run_expired_usage_alerts(spark: SparkSession, usage_stream: DataFrame, subs: DataFrame, root: str,
                             checkpoint: str, name: str = "expired_usage_alerts_stream",
                             available_now: bool = True) -> StreamingQuery:
    """Maintain the per-subscription violation table and emit each subscription's alert once.

    Alerts go to ``<root>/<name>_alerts``, which only grows: a subscription's row as it stood in the batch in
    which its first violating usage arrived. A batch's alerts are written before its changes, and a replayed
    batch writes neither again.
    """
    alerts = f"{name}_alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        seen = read_current(spark, root, alerts, ALERT_KEY)
        first = batch if seen is None else batch.join(seen, ALERT_KEY, "left_anti")
        append_changes(spark, root, alerts, ALERT_KEY, first, _version(batch_id))
        append_changes(spark, root, name, ALERT_KEY, batch, _version(batch_id))
        batch.unpersist()
    return _run(spark, expired_usage_updates(usage_stream, subs), "update", checkpoint, handle,
                available_now)
