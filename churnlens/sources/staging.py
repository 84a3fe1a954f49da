"""Staging of the raw feeds: typed dates, with unparseable values quarantined.

Staging keeps every raw row (repeats included) and changes nothing but the date
and time columns: ISO ``YYYY-MM-DD`` text becomes DATE; ticket times
``YYYY-MM-DD HH:MM:SS`` become a DATE (submission) or TIMESTAMP_NTZ (closure).
Text that does not parse becomes NULL, and the row's table, column and raw text
go to a quarantine table. NULL or blank text is simply NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import (
    is_unparseable_date, is_unparseable_timestamp, iso_date, iso_timestamp,
)


@dataclass(frozen=True)
class Cast:
    column: str
    kind: str  # "date", "timestamp" or "date_of_timestamp"

    def parsed(self) -> Column:
        c = F.col(self.column)
        if self.kind == "date":
            return iso_date(c)
        ts = iso_timestamp(c)
        return ts if self.kind == "timestamp" else F.to_date(ts)

    def failed(self) -> Column:
        c = F.col(self.column)
        return is_unparseable_date(c) if self.kind == "date" else is_unparseable_timestamp(c)


# Column order of each staged table and the casts applied to its text dates.
STAGED_COLUMNS: dict[str, tuple[str, ...]] = {
    "accounts": ("account_id", "account_name", "industry", "country", "signup_date",
                 "referral_source", "plan_tier", "seats", "is_trial", "churn_flag"),
    "subscriptions": ("subscription_id", "account_id", "start_date", "end_date", "plan_tier",
                      "seats", "mrr_amount", "arr_amount", "is_trial", "upgrade_flag",
                      "downgrade_flag", "churn_flag", "billing_frequency", "auto_renew_flag"),
    "feature_usage": ("usage_id", "subscription_id", "usage_date", "feature_name", "usage_count",
                      "usage_duration_secs", "error_count", "is_beta_feature", "loaded_at"),
    "churn_events": ("churn_event_id", "account_id", "churn_date", "reason_code",
                     "refund_amount_usd", "preceding_upgrade_flag", "preceding_downgrade_flag",
                     "is_reactivation", "feedback_text", "loaded_at"),
    "support_tickets": ("ticket_id", "account_id", "submitted_at", "closed_at",
                        "resolution_time_hours", "priority", "first_response_time_minutes",
                        "satisfaction_score", "escalation_flag"),
}

CASTS: dict[str, tuple[Cast, ...]] = {
    "accounts": (Cast("signup_date", "date"),),
    "subscriptions": (Cast("start_date", "date"), Cast("end_date", "date")),
    "feature_usage": (Cast("usage_date", "date"),),
    "churn_events": (Cast("churn_date", "date"),),
    "support_tickets": (Cast("submitted_at", "date_of_timestamp"),
                        Cast("closed_at", "timestamp")),
}

QUARANTINE_COLUMNS = ("table_name", "column_name", "raw_value", "row")


def stage(raw: DataFrame, table: str) -> DataFrame:
    """The staged form of a raw table: its columns in order, date columns typed.

    Lazy and narrow: it adds a projection to whatever plan reads the table.
    """
    casts = {c.column: c for c in CASTS[table]}
    return raw.select(*[casts[c].parsed().alias(c) if c in casts else F.col(c)
                        for c in STAGED_COLUMNS[table]])


def quarantine(raw: DataFrame, table: str) -> DataFrame:
    """Rows whose date text does not parse: one row per (row, failed column).

    ``row`` carries the whole raw row as JSON so it can be inspected and replayed.
    """
    parts = []
    for c in CASTS[table]:
        parts.append(raw.where(c.failed()).select(
            F.lit(table).alias("table_name"), F.lit(c.column).alias("column_name"),
            F.col(c.column).alias("raw_value"),
            F.to_json(F.struct(*[F.col(x) for x in STAGED_COLUMNS[table]])).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
