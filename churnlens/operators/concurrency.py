"""Queries that run at the same time: peak load of each warehouse, and cost shared between them.

Running queries are cut at full hours. An hour's queries then start and end within it, those carried over at its
first moment, so each hour of a warehouse is swept on its own and no warehouse or day is one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = "interval 1 hour"
MICROS_PER_HOUR = 3_600_000_000


def hourly_moves(log: DataFrame, *columns: str) -> DataFrame:
    """Two rows per query and hour in which it runs: ``at`` with ``move`` 1 where it starts and -1 where it ends.

    Adds ``running``, the number of queries from this row to the next, and ``span``, the microseconds between.
    A query without a positive duration never runs.
    """
    start, end = F.col("start_ts"), F.expr("start_ts + make_dt_interval(0, 0, 0, cast(elapsed_ms as decimal(18,3)) / 1000)")
    hour = F.expr("make_timestamp_ntz(year(start_ts), month(start_ts), day(start_ts), hour(start_ts), 0, 0)")
    cut = (log.where("elapsed_ms > 0 and start_ts is not null").select("warehouse_name", *columns, start.alias("s"), end.alias("e"), hour.alias("h"))
           .withColumn("hour", F.explode(F.expr(f"sequence(h, e, {HOUR})"))).where("hour < e"))
    bounds = F.array(F.struct(F.greatest("s", "hour").alias("at"), F.lit(1).alias("move")),
                     F.struct(F.least("e", F.expr(f"hour + {HOUR}")).alias("at"), F.lit(-1).alias("move")))
    moves = cut.select("warehouse_name", *columns, "hour", F.inline(bounds))
    order = Window.partitionBy("warehouse_name", "hour").orderBy("at", "move")
    running = F.sum("move").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return moves.withColumns({"running": running, "span": F.coalesce(F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(order)), F.lit(0))})


def peak_load(log: DataFrame) -> DataFrame:
    """Per warehouse and day the most queries at once, the first moment with that many, and the hours with any."""
    hours = hourly_moves(log).groupBy("warehouse_name", "hour").agg(
        F.max(F.struct("running", F.lit(0))).getField("running").alias("peak"),
        F.min(F.struct((-F.col("running")).alias("less"), F.col("at"))).getField("at").alias("peak_at"),
        F.sum(F.when(F.col("running") > 0, F.col("span")).otherwise(0)).alias("busy"))
    return hours.groupBy("warehouse_name", F.col("hour").cast("date").alias("run_date")).agg(
        F.max("peak").cast("bigint").alias("peak_queries"),
        F.min(F.struct((-F.col("peak")).alias("less"), F.col("peak_at"))).getField("peak_at").alias("peak_at"),
        (F.sum("busy") / MICROS_PER_HOUR).alias("busy_hours"))


def shared_credit_bill(log: DataFrame) -> DataFrame:
    """Per day, warehouse and user the credits of their queries when those that run together share the cost.

    ``so_far`` sums the time since the hour began, each stretch divided by the queries running in it. What a query
    costs is its rate times the difference of that sum between its end and its start.
    """
    moves = hourly_moves(log, "user_name", "credits_per_hour")
    before = Window.partitionBy("warehouse_name", "hour").orderBy("at", "move").rowsBetween(Window.unboundedPreceding, -1)
    share = F.when(F.col("running") > 0, F.col("span") / F.col("running")).otherwise(0.0)
    since = F.timestamp_diff("MICROSECOND", F.col("hour"), F.col("at"))
    rate = -F.col("move") * F.coalesce(F.col("credits_per_hour").cast("double"), F.lit(0.0)) / MICROS_PER_HOUR
    return (moves.withColumn("so_far", F.coalesce(F.sum(share).over(before), F.lit(0.0)))
            .groupBy(F.col("hour").cast("date").alias("usage_date"), "warehouse_name", "user_name")
            .agg(F.sum(rate * F.col("so_far")).alias("credits"), F.sum(rate * since).alias("unshared_credits")))
