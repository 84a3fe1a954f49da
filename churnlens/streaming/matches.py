"""Support tickets matched with the churn of their account while both feeds arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.dates import iso_date, iso_timestamp

WITHIN_DAYS = 90
LATE_DAYS = 120
ANNOUNCED_DAYS = 3650
MATCH = "ticket_id string, churn_event_id string, account_id string, ticket_date date, churn_date date, days_between int"


def ticket_churn_matches(tickets: DataFrame, churn: DataFrame) -> DataFrame:
    """Pairs of a ticket and a churn event of its account on the ticket's date or up to 90 days after it.

    Tickets arrive in order of their time and churn in order of its load time, up to 120 days late; later churn is
    left out. Either feed may be ahead. Ticket and churn are both kept until the feeds have passed the last time at
    which a partner can arrive. Churn may be announced, up to ten years before its date; its time is then the day on
    which it was loaded, so that it doesn't make other rows look late. Repeated churn events count once.
    """
    asked = (tickets.select("ticket_id", F.col("account_id").alias("ticket_account"), iso_timestamp("submitted_at").cast("date").alias("ticket_date"))
             .where("ticket_date is not null").withColumn("ticket_time", F.col("ticket_date").cast("timestamp")).withWatermark("ticket_time", "1 day"))
    loaded = F.col("loaded_at").cast("date")
    left = (churn.select("churn_event_id", "account_id", iso_date("churn_date").alias("churn_date"), loaded.alias("loaded"))
            .where((F.col("churn_date").isNotNull()) & (F.datediff("loaded", "churn_date") <= LATE_DAYS))
            .withColumn("churn_time", F.least("churn_date", "loaded").cast("timestamp")).drop("loaded")
            .withWatermark("churn_time", f"{LATE_DAYS + 1} days").dropDuplicates(["churn_event_id", "churn_time"]))
    near = F.expr(f"account_id = ticket_account and churn_date between ticket_date and date_add(ticket_date, {WITHIN_DAYS}) "
                  f"and churn_time >= ticket_time - interval {ANNOUNCED_DAYS} days and churn_time <= ticket_time + interval {WITHIN_DAYS} days")
    return asked.join(left, near).select("ticket_id", "churn_event_id", "account_id", "ticket_date", "churn_date",
                                         F.datediff("churn_date", "ticket_date").alias("days_between"))


def run_ticket_churn_matches(tickets: DataFrame, churn: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each match once to the Parquet folder ``target``, also across restarts."""
    writer = (ticket_churn_matches(tickets, churn).writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
