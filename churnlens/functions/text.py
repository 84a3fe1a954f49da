"""Normalisation of free-typed category values and tokenisation of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_category(c) -> Column:
    """Category text trimmed of outer blanks and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def norm_category_or(c, missing: str = "unknown") -> Column:
    """Like :func:`norm_category`, with NULL or blank mapped to ``missing``."""
    n = norm_category(c)
    return F.when(n.isNull() | (n == ""), F.lit(missing)).otherwise(n)
