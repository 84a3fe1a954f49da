"""Calendar-driven time lines shared by the monthly and daily marts.

The calendar is a dimension of one row per day; it does not grow with the data
(366 rows a year). Its days are fetched once as a sorted list (the size is
checked) and enter the plans as literal arrays, so per-entity time lines are
generated by a narrow ``explode`` instead of a shuffled or nested-loop join.
Gaps in the calendar are respected: a day or month that is not in the calendar
never appears on a time line.

The horizon of the monthly mart depends on the earliest and latest dates of all
usage and contracts; :func:`horizon` computes those bounds in one aggregate job
(two scalar rows reach the driver) before the mart's plan is built.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on calendar size accepted for literal time lines (about 270 years).
MAX_CALENDAR_DAYS = 100_000


def calendar_day_list(calendar: DataFrame) -> list[_dt.date]:
    """Sorted distinct calendar days, checked against :data:`MAX_CALENDAR_DAYS`."""
    days = F.sort_array(F.collect_set("cl_date"))
    guarded = F.when(F.size(days) <= MAX_CALENDAR_DAYS, days).otherwise(
        F.raise_error(F.lit(f"calendar exceeds {MAX_CALENDAR_DAYS} days")))
    return list(calendar.agg(guarded.alias("days")).first()["days"] or [])


def month_of(d: _dt.date) -> _dt.date:
    return d.replace(day=1)


def months_between_days(days: list[_dt.date], lo: _dt.date | None, hi: _dt.date | None) -> list[_dt.date]:
    """Sorted months holding a calendar day between ``lo`` and ``hi`` (inclusive)."""
    if lo is None or hi is None:
        return []
    return sorted({month_of(d) for d in days if lo <= d <= hi})


def date_array(values: list[_dt.date]) -> Column:
    """A literal ``array<date>`` column."""
    if not values:
        return F.array().cast("array<date>")
    return F.array(*[F.lit(v) for v in values])


def month_days_array(days: list[_dt.date]) -> Column:
    """A literal array of ``month`` (its first day) and ``days``, for the months that hold any of the sorted days."""
    months = [F.struct(F.lit(m).alias("month"), date_array(list(ds)).alias("days")) for m, ds in groupby(days, month_of)]
    return F.array(*months) if months else F.array().cast("array<struct<month:date,days:array<date>>>")


def empty_date_array() -> Column:
    return F.array().cast("array<date>")


@dataclass(frozen=True)
class Horizon:
    """Months of the monthly mart.

    ``months``: calendar months holding a calendar day between the earliest
    usage or start date and the latest usage or end date.
    ``dense``: calendar months between the first and the last month that any
    subscription has a row in (the mart's gap-filled range).
    """
    months: list[_dt.date]
    dense: list[_dt.date]


def horizon(subs: DataFrame, usage: DataFrame, calendar: DataFrame) -> Horizon:
    """Compute the mart horizon in one aggregate job over usage and subscriptions."""
    b = (usage.select(F.col("usage_date").alias("lo"), F.col("usage_date").alias("hi"),
                      F.lit(None).cast("date").alias("st"))
         .unionByName(subs.select(F.col("start_date").alias("lo"), F.col("end_date").alias("hi"),
                                  F.col("start_date").alias("st")))
         .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
              F.min(F.trunc("st", "month")).alias("first_start"))
         .first())
    days = calendar_day_list(calendar)
    months = months_between_days(days, b["lo"], b["hi"])
    present = [m for m in months if b["first_start"] is not None and m >= b["first_start"]]
    dense = months_between_days(days, present[0], present[-1]) if present else []
    return Horizon(months=months, dense=dense)


def spread_for_fan_out(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition entity rows before a time line multiplies them.

    A subscription becomes up to one row per calendar day, so tasks must be
    sized by the output, not by the small input: an explicit partition count
    (the session's shuffle partitions) keeps adaptive execution from
    coalescing these partitions by their pre-explode size.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key)
