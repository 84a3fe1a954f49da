"""Parsing of the raw feeds' text dates and timestamps.

Raw feeds deliver dates as text. Only ISO ``YYYY-MM-DD`` counts as a date; blank
text, other layouts (``YYYY/MM/DD``, ``DD.MM.YYYY``) and impossible days such as
``2023-02-30`` become NULL. Everything here is a built-in Spark expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# The end date given to open-ended contracts in the marts.
OPEN_END = _dt.date(2999, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Text in ISO ``YYYY-MM-DD`` form as a DATE; anything else is NULL."""
    c = _col(c)
    ok = (F.length(c) == 10) & c.rlike(ISO_DATE_RE)
    return F.when(ok, F.try_to_date(c, "yyyy-MM-dd"))


def is_unparseable_date(c) -> Column:
    """True for non-blank text that :func:`iso_date` cannot turn into a date."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != "") & iso_date(c).isNull()


def iso_timestamp(c) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` as TIMESTAMP_NTZ (no time zone); else NULL."""
    c = _col(c)
    ok = (F.length(c) == 19) & c.rlike(ISO_TIMESTAMP_RE)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(ok, ts)


def is_unparseable_timestamp(c) -> Column:
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != "") & iso_timestamp(c).isNull()


def month_start(c) -> Column:
    """First day of the month of a DATE column, as a DATE."""
    return F.trunc(_col(c), "month")


def open_end(c) -> Column:
    """A contract end date with open (NULL) ends replaced by 2999-01-01."""
    return F.coalesce(_col(c), F.lit(OPEN_END))
