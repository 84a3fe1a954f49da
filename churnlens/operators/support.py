"""Support-ticket service levels, the daily open-ticket backlog and ticket
activity before churn.

Inputs are staged tickets (``submitted_at`` as DATE, ``closed_at`` as
TIMESTAMP_NTZ) unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.text import norm_category


def support_ticket_sla(tickets: DataFrame) -> DataFrame:
    """Per submission month and normalised priority: volume, closures, median
    resolution and first-response times, mean satisfaction and escalations.

    Medians are exact (``percentile`` keeps one count per distinct value and
    merges partial results across tasks).
    """
    return (tickets.groupBy(F.trunc("submitted_at", "month").alias("submitted_month"),
                            norm_category("priority").alias("priority"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count("closed_at").alias("closed"),
                 F.median("resolution_time_hours").cast("double").alias("median_resolution_hours"),
                 F.median("first_response_time_minutes").cast("double")
                 .alias("median_first_response_minutes"),
                 F.avg("satisfaction_score").alias("avg_satisfaction"),
                 F.count(F.when(F.col("escalation_flag"), 1)).alias("escalated")))


def ticket_backlog_daily(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open tickets at the end of each calendar day, with openings and closures.

    A ticket that is ever open at a day's end contributes +1 on its submission
    day and -1 on its closure day; the backlog is the running sum. Tickets are first
    reduced to one row per day, so the running sum runs over at most one row per
    distinct day, however many tickets there are.
    """
    t = tickets.where(F.col("submitted_at").isNotNull()).select(
        F.col("submitted_at").alias("s"), F.to_date("closed_at").alias("c"))
    opens = t.groupBy(F.col("s").alias("d")).agg(F.count(F.lit(1)).alias("opened"))
    closes = (t.where(F.col("c").isNotNull()).groupBy(F.col("c").alias("d"))
              .agg(F.count(F.lit(1)).alias("closed")))
    ever_open = t.where(F.col("c").isNull() | (F.col("c") > F.col("s")))
    delta = (ever_open.select(F.col("s").alias("d"), F.lit(1).alias("x"))
             .unionByName(ever_open.where(F.col("c").isNotNull())
                          .select(F.col("c").alias("d"), F.lit(-1).alias("x")))
             .groupBy("d").agg(F.sum("x").alias("delta")))
    days = calendar.select(F.col("cl_date").alias("d")).distinct()
    timeline = (delta.join(days.withColumn("_cal", F.lit(True)), "d", "full")
                .withColumn("open_tickets",
                            F.sum(F.coalesce("delta", F.lit(0))).over(
                                Window.orderBy("d").rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow))))
    return (timeline.where(F.col("_cal"))
            .join(opens, "d", "left").join(closes, "d", "left")
            .select(F.col("d").alias("cl_date"),
                    F.col("open_tickets").cast("bigint").alias("open_tickets"),
                    F.coalesce("opened", F.lit(0)).alias("opened"),
                    F.coalesce("closed", F.lit(0)).alias("closed")))


def tickets_before_churn(churn: DataFrame, tickets: DataFrame, days: int = 90) -> DataFrame:
    """Per churn event: the account's tickets dated within ``days`` before the
    churn date (both ends included), escalations, mean satisfaction and tickets
    still open at churn.

    A range join: tickets are keyed by (account, block of ``days + 1`` days) and
    each churn event looks up the two blocks its window can touch, so no account
    pairs every churn event with every ticket it ever filed.
    """
    width = days + 1
    events = (churn.where(F.col("churn_date").isNotNull())
              .select("churn_event_id", "account_id", "churn_date").distinct())
    ev = events.withColumn("_b", F.explode(F.array_distinct(F.array(
        _block(F.date_sub("churn_date", days), width), _block(F.col("churn_date"), width)))))
    tk = (tickets.where(F.col("submitted_at").isNotNull())
          .select(F.col("account_id").alias("_acct"), F.col("submitted_at").alias("_d"),
                  "escalation_flag", "satisfaction_score", "closed_at")
          .withColumn("_tb", _block(F.col("_d"), width)))
    in_window = (F.col("_d") >= F.date_sub("churn_date", days)) & (F.col("_d") <= F.col("churn_date"))
    per_event = (ev.join(tk, (F.col("account_id") == F.col("_acct")) & (F.col("_b") == F.col("_tb")))
                 .where(in_window)
                 .groupBy("churn_event_id")
                 .agg(F.count(F.lit(1)).alias("tickets"),
                      F.count(F.when(F.col("escalation_flag"), 1)).alias("escalated"),
                      F.avg("satisfaction_score").alias("avg_satisfaction"),
                      F.count(F.when(F.col("closed_at").isNull()
                                     | (F.to_date("closed_at") > F.col("churn_date")), 1))
                      .alias("open_at_churn")))
    return (events.join(per_event, "churn_event_id", "left")
            .select("churn_event_id", "account_id", "churn_date",
                    F.coalesce("tickets", F.lit(0)).alias("tickets"),
                    F.coalesce("escalated", F.lit(0)).alias("escalated"),
                    "avg_satisfaction",
                    F.coalesce("open_at_churn", F.lit(0)).alias("open_at_churn")))


def _block(d, width: int):
    """Index of the ``width``-day block holding date ``d``."""
    return F.floor(F.datediff(d, F.lit("1970-01-01").cast("date")) / width)
