"""Forecasts on held-out months, and the separation of account segments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators import forecasts, segments
from churnlens.plans import jobs

CUT = dt.date(2025, 9, 1)


def squared_errors(actual, forecast, keys, month, value):
    """Mean squared error of the forecast and of "same as the last known month"."""
    last = actual.where(F.col(month) == F.lit(CUT)).select(*keys, F.col(value).cast("double").alias("_last"))
    rows = (actual.select(*keys, month, F.col(value).cast("double").alias("_true"))
            .join(forecast.select(*keys, month, value), [*keys, month]).join(last, keys))
    return rows.agg(F.avg((F.col("_true") - F.col(value)) ** 2), F.avg((F.col("_true") - F.col("_last")) ** 2)).first()


def test_usage_forecast_beats_the_last_month(spark, data_dir):
    src = f"{data_dir}/sf0.1"
    subs, usage = jobs.staged(spark, src, "subscriptions"), jobs.staged(spark, src, "feature_usage")
    ahead = forecasts.usage_forecast(subs, usage, CUT)
    ours, same = squared_errors(forecasts.usage_history(subs, usage), ahead, ["subscription_id"], "usage_month", "usage_count")
    assert ours < same


def test_revenue_forecast_beats_the_last_month(spark, data_dir):
    mart = jobs.monthly_account_revenue(spark, f"{data_dir}/sf0.1")
    ahead = forecasts.mrr_forecast(mart, CUT)
    ours, same = squared_errors(mart, ahead, ["account_id"], "cal_month", "act_month_usd")
    assert ours < same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_key_gets_three_months(spark, data_dir, folder):
    for job, key, month in ((jobs.usage_forecast, "subscription_id", "usage_month"), (jobs.mrr_forecast, "account_id", "cal_month")):
        rows = job(spark, f"{data_dir}/{folder}")
        seen = rows.groupBy(key).agg(F.sort_array(F.collect_list(month)).alias("months")).select("months").distinct().collect()
        assert [r.months for r in seen] == [[dt.date(2026, m, 1) for m in (1, 2, 3)]]
        assert rows.where(" OR ".join(f"{c} IS NULL OR {c} < 0" for c, t in rows.dtypes if t == "double")).count() == 0


def test_lines_follow_the_state(spark):
    """A third of the keys ended in March, a third end in June, the others go on as they are."""
    rows = []
    for k in range(1200):
        end = (3, 6, 99)[k % 3]
        rows += [(k, dt.date(2025, m, 1), "ending" if m == end else "ended" if m > end else "on", 0.0 if m > end else 64.0 + k % 60)
                 for m in range(1, 7)]
    series = spark.createDataFrame(rows, "key int, month date, state string, value double")
    got = {(r.key, r.month.month): r.value for r in forecasts.forecast(series, ["key"], "month", "state", "value").collect()}
    assert len(got) == 3600
    assert all(got[k, m] == pytest.approx(0, abs=1e-6) for k in range(1200) if k % 3 < 2 for m in (7, 8, 9))


def test_segments_are_apart(spark, data_dir):
    src = f"{data_dir}/sf0.1"
    activity = segments.account_activity(
        jobs.read_table(spark, src, "accounts"), jobs.staged(spark, src, "subscriptions"),
        jobs.current_usage(spark, src), jobs.read_table(spark, src, "support_tickets"))
    rows, silhouette = segments.segment_accounts(activity)
    assert silhouette > 0.4
    assert rows.count() == rows.select("account_id").distinct().count() == activity.count()
    means = [r[1] for r in rows.groupBy("segment").agg(F.avg("mrr_usd")).sort("segment").collect()]
    assert means == sorted(means, reverse=True)
