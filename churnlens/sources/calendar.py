"""Generation of the day calendar."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_calendar(spark: SparkSession, first: _dt.date, last: _dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last`` (both included) with its
    Gregorian year, month and day; empty when ``last`` is before ``first``."""
    n = max((last - first).days + 1, 0)
    return (spark.range(0, n)
            .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("cl_date"))
            .select("cl_date", F.year("cl_date").alias("cl_year"), F.month("cl_date").alias("cl_month"),
                    F.dayofmonth("cl_date").alias("cl_day")))
