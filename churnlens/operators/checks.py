"""The declared data checks of the pipeline, evaluated in one report.

Twenty-five checks over the staged feeds, the intermediate tables and both
marts: not-NULL columns, unique ids, unique key combinations on recent rows,
one relationship on recent churn rows, and the accepted labels of both marts.
Checks of single columns share one aggregate per table; the report is the union
of all, so only one row per check reaches the driver.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.audit import USAGE_STATUSES
from churnlens.operators.revenue import PAYMENT_STATUSES

AS_OF = _dt.date(2025, 12, 31)
REPORT_COLUMNS = ("table_name", "check_name", "columns", "failures", "passed")


def recent_days(column: str, as_of: _dt.date, days: int = 3) -> Column:
    return F.col(column) >= F.lit(as_of - _dt.timedelta(days=days))


def recent_months(column: str, as_of: _dt.date, months: int = 3) -> Column:
    return F.col(column) >= F.add_months(F.lit(as_of), -months)


def _row(df: DataFrame, table: str, check: str, columns: str, failures: Column) -> DataFrame:
    return df.agg(failures.cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.lit(columns).alias("columns"), F.coalesce("failures", F.lit(0)).alias("failures"))


def in_one_pass(df: DataFrame, table: str, not_null: tuple[str, ...] = (), accepted: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Several checks of single columns in one aggregate over the table.

    Failures are NULL rows of the columns in ``not_null``, and distinct non-NULL values outside the ``accepted`` ones.
    """
    found = [("not_null", c, F.count_if(F.col(c).isNull())) for c in not_null]
    found += [("accepted_values", c, F.size(F.collect_set(F.when(~F.col(c).isin(*values), F.col(c))))) for c, values in (accepted or {}).items()]
    rows = F.array(*(F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("columns"),
                              failures.cast("bigint").alias("failures")) for check, column, failures in found))
    return df.agg(rows.alias("rows")).select(F.inline("rows"))


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Failures: non-NULL values that occur in two or more rows."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count >= 2")
    return _row(dup, table, "unique", column, F.count(F.lit(1)))


def unique_combination(df: DataFrame, table: str, columns: list[str],
                       recent: Column | None = None) -> DataFrame:
    """Failures: key combinations (NULLs equal) occurring twice or more."""
    if recent is not None:
        df = df.where(recent)
    dup = df.groupBy(*columns).count().where("count >= 2")
    return _row(dup, table, "unique_combination", ",".join(columns), F.count(F.lit(1)))


def relationship(child: DataFrame, table: str, column: str, parent: DataFrame, field: str,
                 recent: Column | None = None) -> DataFrame:
    """Failures: (recent) child rows whose non-NULL key is absent from the parent."""
    if recent is not None:
        child = child.where(recent)
    keys = parent.select(F.col(field).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_k"), "left_anti")
    return _row(orphans, table, "relationships", column, F.count(F.lit(1)))


def quality_report(staged: dict[str, DataFrame], facts: DataFrame, usage_months: DataFrame,
                   monthly: DataFrame, daily: DataFrame, as_of: _dt.date = AS_OF,
                   recent_daily: DataFrame | None = None) -> DataFrame:
    """Evaluate the 25 checks; one row per check with its failures and verdict.

    Labels are checked in the whole marts; only the keys of recent rows are. ``recent_daily`` may give the recent
    days of the daily mart, so that it isn't built whole a second time.
    """
    s = staged
    last_days = (daily if recent_daily is None else recent_daily).where(recent_days("cl_date", as_of))
    checks = [
        in_one_pass(s["accounts"], "accounts", ("account_id",)),
        unique(s["accounts"], "accounts", "account_id"),
        in_one_pass(s["churn_events"], "churn_events", ("churn_event_id",)),
        unique(s["churn_events"], "churn_events", "churn_event_id"),
        relationship(s["churn_events"], "churn_events", "account_id", s["subscriptions"], "account_id",
                     recent_days("churn_date", as_of)),
        in_one_pass(s["feature_usage"], "feature_usage", ("usage_id", "subscription_id")),
        unique_combination(s["feature_usage"], "feature_usage", ["usage_id", "subscription_id"],
                           recent_days("usage_date", as_of)),
        in_one_pass(s["subscriptions"], "subscriptions", ("subscription_id", "account_id")),
        unique(s["subscriptions"], "subscriptions", "subscription_id"),
        in_one_pass(s["support_tickets"], "support_tickets", ("ticket_id",)),
        unique(s["support_tickets"], "support_tickets", "ticket_id"),
        in_one_pass(facts, "subscription_month_facts", ("subscription_id", "month_trunc", "account_id")),
        unique_combination(facts, "subscription_month_facts", ["subscription_id", "month_trunc"],
                           recent_months("month_trunc", as_of)),
        in_one_pass(usage_months, "usage_by_month", ("subscription_id",)),
        unique_combination(usage_months, "usage_by_month", ["subscription_id", "usage_month"],
                           recent_months("usage_month", as_of)),
        in_one_pass(monthly, "monthly_account_revenue", ("account_id", "cal_month"), {"payment_status": PAYMENT_STATUSES}),
        unique_combination(monthly, "monthly_account_revenue", ["account_id", "cal_month"],
                           recent_months("cal_month", as_of)),
        in_one_pass(daily, "daily_usage_audit", accepted={"usage_status": USAGE_STATUSES}),
        unique_combination(last_days, "daily_usage_audit", ["subscription_id", "account_id", "cl_date"]),
    ]
    return (reduce(DataFrame.unionByName, checks)
            .withColumn("passed", F.col("failures") == 0)
            .select(*REPORT_COLUMNS))
