"""Alerts for running subscriptions that nobody uses, kept right while usage arrives, however late.

Two tables are maintained (see :mod:`churnlens.sources.changes`): the days on which each subscription was used, and
the alerts. After each batch the silent stretches follow from the days of use alone, so neither the order of rows
nor repeats matter. A stretch becomes an alert once the feed has passed its 30th day. An alert that a late row
refutes is withdrawn, and one whose stretch only gets shorter is kept. Both tables know which batches they hold, so a
batch that comes again after a stop changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.dates import iso_date
from churnlens.sources.changes import append_changes, read_current

SILENT_DAYS = 30
HORIZON = _dt.date(2025, 12, 31)
USED, ALERTS = "days_of_use", "silence_alerts"
ALERT_KEY = ["subscription_id", "silent_from"]
COLUMNS = ["subscription_id", "account_id", "silent_from", "silent_to", "alert_date"]


def silent_stretches(subs: DataFrame, used: DataFrame, days: int = SILENT_DAYS, horizon: _dt.date = HORIZON) -> DataFrame:
    """The longest stretches of ``days`` or more running days without use, per subscription.

    ``subs`` are raw subscriptions and ``used`` has an array of dates, ``used_days``, per subscription. Stretches lie
    between neighbouring days of use, and the days before the start and after the end count as such.
    """
    start, end = iso_date("start_date"), F.least(iso_date("end_date"), F.lit(horizon))
    marks = F.array_sort(F.concat(F.array(F.date_sub("_start", 1), F.date_add("_end", 1)), F.filter(F.coalesce("used_days", F.array().cast("array<date>")), lambda d: d.between(F.col("_start"), F.col("_end")))))
    between = F.zip_with(F.slice("_marks", 1, F.size("_marks") - 1), F.slice("_marks", 2, F.size("_marks") - 1), lambda a, b: F.struct(
        F.date_add(a, 1).alias("silent_from"), F.date_sub(b, 1).alias("silent_to"), F.date_add(a, days).alias("alert_date")))
    return (subs.select("subscription_id", "account_id", start.alias("_start"), end.alias("_end")).where("_start <= _end")
            .join(used, "subscription_id", "left").withColumn("_marks", marks)
            .select("subscription_id", "account_id", F.inline(F.filter(between, lambda s: s["alert_date"] <= s["silent_to"]))))


def update_alerts(spark: SparkSession, subs: DataFrame, root: str, passed: _dt.date, version: str) -> None:
    """Send the alerts that are due on the day ``passed``, and withdraw those that no longer hold.

    New and changed alerts are written as the change ``version`` of the alert table: each is sent once.
    """
    used = read_current(spark, root, USED, ["subscription_id"])
    if used is None:
        used = spark.createDataFrame([], "subscription_id string, used_days array<date>")
    due = silent_stretches(subs, used.select("subscription_id", "used_days")).where(F.col("alert_date") <= F.lit(passed))
    sent = read_current(spark, root, ALERTS, ALERT_KEY)
    if sent is None:
        changed = due.withColumn("withdrawn", F.lit(False))
    else:
        old = sent.select(*ALERT_KEY, F.struct("account_id", "silent_to", "alert_date", "withdrawn").alias("old"))
        both = due.select(*ALERT_KEY, F.struct("account_id", "silent_to", "alert_date", F.lit(False).alias("withdrawn")).alias("new")).join(old, ALERT_KEY, "full")
        gone = F.col("old").withField("withdrawn", F.lit(True))
        changed = (both.withColumn("now", F.coalesce("new", gone)).where(~F.col("now").eqNullSafe(F.col("old"))).select(*ALERT_KEY, "now.*"))
    append_changes(spark, root, ALERTS, ALERT_KEY, changed.select(*COLUMNS, "withdrawn"), version)


def open_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that hold."""
    return read_current(spark, root, ALERTS, ALERT_KEY).where("not withdrawn").select(*COLUMNS)


def run_silence_alerts(spark: SparkSession, usage_stream: DataFrame, subs: DataFrame, root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain the alerts from the usage feed. The feed's clock is its latest load time so far."""
    days = (usage_stream.where("subscription_id is not null").groupBy("subscription_id")
            .agg(F.collect_set(iso_date("usage_date")).alias("used_days"), F.max("loaded_at").alias("seen")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = f"b{batch_id:012d}"
        append_changes(spark, root, USED, ["subscription_id"], batch, version)
        clock = read_current(spark, root, USED, ["subscription_id"]).agg(F.max("seen")).first()[0]
        if clock:
            update_alerts(spark, subs, root, clock.date() - _dt.timedelta(1), version)  # the day itself may still be used

    writer = days.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
