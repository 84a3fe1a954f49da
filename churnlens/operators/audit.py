"""Daily usage audit: per subscription and day, contract, usage and churn state,
and a label that flags product use outside the contract or after churn.

Inputs are staged frames:

* subscriptions: subscription_id, account_id, start_date, end_date, plan_tier
* feature_usage: subscription_id, usage_date
* churn_events: account_id, churn_date
* calendar: cl_date

Each subscription with a start date gets one row per calendar day from the 1st
of the month before its start month (``lead_months``), but not before ``since``,
to the calendar's last day. ``is_churned`` turns 1 on the first of those days on
which the account has a churn row and stays 1. Without ``dedupe_churn``, a day on
which the account has n > 1 churn rows appears n times, as the original mart did.

Plan shape. The daily time line is the largest output (subscriptions x days), so
it is never shuffled, and what a day costs decides the time. Usage is reduced to
one set of bits per subscription and month, with a bit for each day of use; churn
is reduced to one row per account. Both are joined to subscriptions at
subscription grain. A first narrow ``explode`` emits the months, a second one the
calendar days of a month; ``is_used`` is then one bit and ``is_churned`` a
comparison with the subscription's first churn day. No window runs over the daily
rows, and no array holds a whole time line.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import OPEN_END
from churnlens.operators.timeline import calendar_day_list, empty_date_array, month_days_array, spread_for_fan_out

SINCE = _dt.date(2023, 1, 1)
NEVER = _dt.date.max

USAGE_STATUSES = (
    "Correct",
    "Correct Not Used After Churn", "Incorrect Used After Churn",
    "Correct Not Used After Expiration", "Incorrect Used After Expiration",
    "Correct Not Used Before Start", "Incorrect Used Before Start",
)

DAILY_COLUMNS = (
    "subscription_id", "account_id", "cl_date", "subscription_tier", "start_date",
    "end_date", "is_used", "is_churned", "is_started", "usage_status",
)


def day_bit(day: str | Column, month: str | Column) -> Column:
    """The bit of a day in its month's set: 1 for the 1st, 2 for the 2nd, 4 for the 3rd and so on."""
    return F.call_function("shiftleft", F.lit(1), F.date_diff(day, month))


def has_day(days: str | Column, day: str | Column, month: str | Column) -> Column:
    """1 if a month's set of days holds the day, else 0."""
    return F.getbit(days, F.date_diff(day, month)).cast("int")


def usage_days(usage: DataFrame, first_day: Column | None = None) -> DataFrame:
    """One row per subscription: a map from month to the set of its days with a usage row, as bits.

    A row with usage count 0 still counts as use. The sets are aggregated in each task
    first, so a very busy subscription arrives at the shuffle as one row per month and task.
    """
    u = usage.where(F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull())
    if first_day is not None:
        u = u.where(F.col("usage_date") >= first_day)
    month = F.trunc("usage_date", "month")
    return (u.groupBy("subscription_id", month.alias("month")).agg(F.bit_or(day_bit("usage_date", month)).alias("days"))
            .groupBy("subscription_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "days"))).alias("used_days")))


def account_churn_days(churn: DataFrame) -> DataFrame:
    """One row per account: distinct churn days, and the days with n > 1 churn rows."""
    per_day = (churn.where(F.col("account_id").isNotNull() & F.col("churn_date").isNotNull())
               .groupBy("account_id", "churn_date").agg(F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("account_id")
            .agg(F.collect_list("churn_date").alias("churn_days"),
                 F.collect_list(F.when(F.col("n") > 1, F.struct(
                     F.col("churn_date").alias("d"), F.col("n").alias("n")))).alias("repeat_days")))


def usage_status(cl_date="cl_date", start="start_date", end="end_date",
                 used="is_used", churned="is_churned") -> Column:
    """Label of one subscription day: correct inside a contract of an active account.

    On any other day the product should rest, so the label says whether it did and why it should.
    """
    day = F.col(cl_date)

    def finding(reason: str) -> Column:
        return F.when(F.col(used) == 1, f"Incorrect Used {reason}").otherwise(f"Correct Not Used {reason}")
    return (F.when(day.between(F.col(start), F.col(end)), F.when(F.col(churned) == 1, finding("After Churn")).otherwise("Correct"))
            .when(day >= F.col(end), finding("After Expiration")).otherwise(finding("Before Start")))


def subscription_days(subs: DataFrame, usage: DataFrame, churn: DataFrame, calendar: DataFrame, since: _dt.date = SINCE) -> DataFrame:
    """All that the daily rows follow from, one row per subscription: its contract, days of use and churn days.

    ``churn`` counts on calendar days only. :func:`daily_rows` makes the days.
    """
    return (subs.where(F.col("start_date").isNotNull())
            .select("subscription_id", "account_id", "plan_tier", "start_date", "end_date")
            .join(usage_days(usage, F.lit(since)), "subscription_id", "left")
            .join(account_churn_days(on_calendar_days(churn, calendar, since)), "account_id", "left"))


def on_calendar_days(churn: DataFrame, calendar: DataFrame, since: _dt.date = SINCE) -> DataFrame:
    days = calendar.where(F.col("cl_date") >= F.lit(since)).select(F.col("cl_date").alias("churn_date"))
    return churn.join(days, "churn_date", "left_semi")


def daily_usage_audit(subs: DataFrame, usage: DataFrame, churn: DataFrame,
                      calendar: DataFrame, lead_months: int = 1,
                      since: _dt.date = SINCE, dedupe_churn: bool = False,
                      ordered: bool = False, used_only: bool = False,
                      emit_from: _dt.date | None = None, mark_copies: bool = False) -> DataFrame:
    """The daily usage audit mart (see the module docstring).

    ``used_only=True`` emits only the days with product use, once each: exactly
    the rows that can carry an 'Incorrect ...' label, for violation reports.
    ``emit_from`` emits only days on or after that date (the churn state still
    follows from the whole time line), for checks on recent rows. ``mark_copies``
    adds ``is_copy``: false for one row of each subscription and day, true for the
    others that repeated churn rows make.
    """
    out = daily_rows(subscription_days(subs, usage, churn, calendar, since), calendar, lead_months, since, dedupe_churn, used_only, emit_from, mark_copies)
    if ordered:
        out = out.orderBy("subscription_id", "account_id", "cl_date")
    return out


def daily_rows(per_sub: DataFrame, calendar: DataFrame, lead_months: int = 1, since: _dt.date = SINCE, dedupe_churn: bool = False,
               used_only: bool = False, emit_from: _dt.date | None = None, mark_copies: bool = False) -> DataFrame:
    """The audit's rows from those of :func:`subscription_days`."""
    emitted = [d for d in calendar_day_list(calendar) if d >= max(since, emit_from or since)]
    first = F.add_months(F.trunc("start_date", "month"), -lead_months)
    first_churn = F.array_min(F.filter(F.coalesce("churn_days", empty_date_array()), lambda d: d >= F.col("_first")))
    months = (spread_for_fan_out(per_sub, "subscription_id")
              .withColumn("_first", first)
              .withColumn("_first_churn", first_churn)
              .withColumn("_months", month_days_array(emitted))
              .select("*", F.explode(F.filter("_months", lambda m: m["month"] >= F.col("_first"))).alias("_m"))
              .withColumn("_used", F.coalesce(F.try_element_at("used_days", F.col("_m.month")), F.lit(0))))
    month_days = F.col("_m.days")
    if used_only:
        months = months.where("_used != 0")
    elif not dedupe_churn:
        # Days with several churn rows of the account are rare, so most months have no copies to add.
        repeats = F.filter("repeat_days", lambda x: F.array_contains("_m.days", x["d"]))
        copies = F.flatten(F.transform(repeats, lambda x: F.array_repeat(x["d"], (x["n"] - 1).cast("int"))))
        month_days = F.when(F.size("repeat_days") > 0, F.concat("_m.days", copies)).otherwise(month_days)
    # The days' array is made in a step of its own, as Spark compiles the second explode only if it takes a plain column.
    rows = months.select("subscription_id", "account_id", "plan_tier", "start_date", F.coalesce("end_date", F.lit(OPEN_END)).alias("end_date"),
                         F.coalesce("_first_churn", F.lit(NEVER)).alias("_churned_from"), "_used", F.col("_m.month").alias("_month"), month_days.alias("_days"), F.size("_m.days").alias("_once"))
    marks = [(F.col("_position") >= F.col("_once")).alias("is_copy")] if mark_copies else []
    out = rows.select("*", F.posexplode("_days").alias("_position", "cl_date")).select(
        "subscription_id", "account_id", "cl_date", F.col("plan_tier").alias("subscription_tier"), "start_date", "end_date",
        has_day("_used", "cl_date", "_month").alias("is_used"),
        (F.col("cl_date") >= F.col("_churned_from")).cast("int").alias("is_churned"),
        (F.col("cl_date") == F.col("start_date")).cast("int").alias("is_started"), *marks,
    )
    if used_only:
        out = out.where("is_used = 1")
    return out.withColumn("usage_status", usage_status()).select(*DAILY_COLUMNS, *(["is_copy"] if mark_copies else []))
