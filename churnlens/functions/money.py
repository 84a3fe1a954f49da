"""Warehouse compute-credit formula used by the credit reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000.0


def elapsed_hours(elapsed_ms="elapsed_ms") -> Column:
    c = F.col(elapsed_ms) if isinstance(elapsed_ms, str) else elapsed_ms
    return c.cast("double") / F.lit(MS_PER_HOUR)


def query_credits(elapsed_ms="elapsed_ms", rate="credits_per_hour") -> Column:
    """Credits of one query: elapsed hours times the hourly rate; NULL elapsed gives 0."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.coalesce(elapsed_hours(elapsed_ms) * r.cast("double"), F.lit(0.0))
