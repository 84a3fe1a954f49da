"""A small hand-worked case that reaches every payment and usage label.

The expected rows were derived by hand from the rules, not by running code.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators import audit
from churnlens.sources.staging import stage
from churnlens.sources.tables import raw_schema


def _cal(spark, first=dt.date(2022, 12, 1), last=dt.date(2023, 6, 30), skip=()):
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    return spark.createDataFrame([(d, d.year, d.month, d.day) for d in days if d not in skip],
                                 raw_schema("calendar"))


SUBS = [  # subscription_id, account_id, start, end, mrr
    ("sub1", "A1", "2023-02-10", "2023-03-15", 100), ("sub2", "A1", "2023-05-01", None, 50),
    ("sub3", "A1", "2023-06-20", "2023-06-25", 30), ("sub4", "A2", "2023-01-05", None, 200),
    ("sub5", "A2", "2023-01-20", "2023-01-31", 40), ("sub6", "A3", "2023-01-01", None, 0),
    ("sub7", "A4", "2023-02-01", "2023-02-28", 10), ("sub8", "A4", "2023-04-01", None, 60),
]
CHURN = [("C1", "A2", "2023-03-10", 25), ("C2", "A4", "2023-02-15", 20), ("C3", "A4", "2023-02-15", 10)]
USAGE = [("U1", "sub1", "2023-01-25", 3), ("U2", "sub1", "2023-02-12", 5), ("U3", "sub1", "2023-02-12", 2),
         ("U4", "sub1", "2023-04-02", 4), ("U5", "sub4", "2023-03-10", 1), ("U6", "sub4", "2023-05-05", 0)]


def _frames(spark, subs=SUBS, churn=CHURN, usage=USAGE):
    s = spark.createDataFrame(
        [(i, a, st, en, "Pro", 1, Decimal(m), Decimal(m * 12), False, False, False, False, "monthly", True)
         for i, a, st, en, m in subs], raw_schema("subscriptions"))
    c = spark.createDataFrame(
        [(i, a, d, "budget", Decimal(r), False, False, False, None, dt.datetime(2023, 7, 1))
         for i, a, d, r in churn], raw_schema("churn_events"))
    u = spark.createDataFrame(
        [(i, sub, d, "dashboard", n, 10, 0, False, dt.datetime(2023, 7, 1)) for i, sub, d, n in usage],
        raw_schema("feature_usage"))
    return stage(s, "subscriptions"), stage(u, "feature_usage"), stage(c, "churn_events")


MONTHLY = [  # account, month, mrr, act, usage, started, churned, status
    ("A1", 1, 0, 0, 0, 0, 0, "Before Activate"), ("A1", 2, 100, 100, 7, 1, 0, "First Payment"),
    ("A1", 3, 100, 100, 0, 0, 0, "Retain"), ("A1", 4, 0, 0, 4, 0, 0, "Stop Paying"),
    ("A1", 5, 50, 50, 0, 1, 0, "Reactivate"), ("A1", 6, 80, 80, 0, 1, 0, "Expansion"),
    ("A2", 1, 240, 240, 0, 1, 0, "First Payment"), ("A2", 2, 200, 200, 0, 0, 0, "Contraction"),
    ("A2", 3, 200, 150, 1, 0, 1, "Contraction"), ("A2", 4, 200, 0, 0, 0, 0, "Stop Paying"),
    ("A2", 5, 200, 0, 0, 0, 0, "Suspended"), ("A2", 6, 200, 0, 0, 0, 0, "Suspended"),
    ("A4", 1, 0, 0, 0, 0, 0, "Before Activate"), ("A4", 2, 10, -20, 0, 1, 1, "Before Activate"),
    ("A4", 3, 0, 0, 0, 0, 0, "Before Activate"), ("A4", 4, 60, 60, 0, 1, 0, "Reactivate"),
    ("A4", 5, 60, 60, 0, 0, 0, "Retain"), ("A4", 6, 60, 60, 0, 0, 0, "Retain"),
]

DAILY_LABELS = ["Correct", "Correct Not Used Before Start", "Incorrect Used Before Start",
                "Correct Not Used After Churn", "Incorrect Used After Churn",
                "Correct Not Used After Expiration", "Incorrect Used After Expiration"]
DAILY = {
    "sub1": (34, 39, 1, 0, 0, 106, 1), "sub2": (61, 30, 0, 0, 0, 0, 0), "sub3": (6, 50, 0, 0, 0, 5, 0),
    "sub4": (64, 4, 0, 111, 2, 0, 0), "sub5": (12, 19, 0, 0, 0, 150, 0), "sub6": (181, 0, 0, 0, 0, 0, 0),
    "sub7": (14, 31, 0, 15, 0, 122, 0), "sub8": (91, 31, 0, 0, 0, 0, 0),
}


def _monthly_rows(df):
    return sorted((r.account_id, r.cal_month.month, float(r.mrr_amount), float(r.act_month_usd),
                   r.usage_count, r.is_started, r.is_churned, r.payment_status) for r in df.collect())


def _label_counts(df):
    rows = df.groupBy("subscription_id", "usage_status").count().collect()
    out = {k: [0] * len(DAILY_LABELS) for k in DAILY}
    for r in rows:
        out[r.subscription_id][DAILY_LABELS.index(r.usage_status)] = r["count"]
    return {k: tuple(v) for k, v in out.items()}


def test_daily_mart_label_counts(spark):
    s, u, c = _frames(spark)
    daily = audit.daily_usage_audit(s, u, c, _cal(spark))
    assert daily.count() == 1180
    assert _label_counts(daily) == DAILY
    open_ends = {r.subscription_id for r in daily.where(F.col("end_date") == dt.date(2999, 1, 1))
                 .select("subscription_id").distinct().collect()}
    assert open_ends == {"sub2", "sub4", "sub6", "sub8"}


def test_daily_mart_dedupe_churn(spark):
    s, u, c = _frames(spark)
    daily = audit.daily_usage_audit(s, u, c, _cal(spark), dedupe_churn=True)
    assert daily.count() == 1179
    assert daily.groupBy("subscription_id", "cl_date").count().where("count > 1").count() == 0


def test_daily_mart_compiles_the_step_that_makes_days(spark):
    """Every day of every subscription passes this step, so interpreting it would cost more than all else."""
    s, u, c = _frames(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what is compiled
    try:
        plan = audit.daily_usage_audit(s, u, c, _cal(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    last_explode = next(line for line in plan.splitlines() if "Generate " in line)
    assert "*(" in last_explode.split("Generate")[0]


def test_missing_calendar_day_drops_the_churn_day(spark):
    s, u, c = _frames(spark)
    daily = audit.daily_usage_audit(s, u, c, _cal(spark, skip=(dt.date(2023, 3, 10),)))
    assert daily.where((F.col("subscription_id") == "sub4") & (F.col("is_churned") == 1)).count() == 0
