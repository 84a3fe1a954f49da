"""Periods of steady usage against every possible cut, on made-up series."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from churnlens.operators import patterns


def cheapest(x):
    """The least cost of any cut into periods of four or more, by trying them all."""
    charge = 3 * np.var(x) * math.log(len(x))

    def rest(start):
        if start == len(x):
            return 0.0
        return min((cost(x, start, end) + charge + rest(end) for end in range(start + 4, len(x) + 1)), default=math.inf)

    return rest(0)


def cost(x, start, end):
    return sum((v - np.mean(x[start:end])) ** 2 for v in x[start:end])


def test_no_cut_is_cheaper():
    r = random.Random(2)
    series = [np.array([r.randrange(9) + 40 * (k > n // 2) * (n % 3) for k in range(n)], float) for n in range(8, 23)]
    for x, ends in zip(series, patterns.period_ends(series)):
        starts = [0, *ends[:-1]]
        assert ends[-1] == len(x) and all(e - s >= 4 for s, e in zip(starts, ends))
        found = sum(cost(x, s, e) for s, e in zip(starts, ends)) + len(ends) * 3 * np.var(x) * math.log(len(x))
        assert found == pytest.approx(cheapest(x))


def test_periods_of_subscriptions(spark):
    day = dt.date
    subs = spark.createDataFrame([
        ("drop", day(2024, 1, 2), day(2024, 6, 30)), ("steady", day(2025, 11, 3), None), ("short", day(2025, 12, 1), None),
        ("unknown", None, None), ("backwards", day(2025, 1, 1), day(2024, 1, 1))], "subscription_id string, start_date date, end_date date")
    rows = [("drop", day(2024, 1, 8) + dt.timedelta(k), 10) for k in range(12 * 7)]
    rows += [("drop", day(2024, 1, 7), 999), ("drop", None, 999), ("drop", day(2024, 1, 9), None), (None, day(2024, 1, 9), 5), ("nobody", day(2024, 1, 9), 5)]
    usage = spark.createDataFrame(rows, "subscription_id string, usage_date date, usage_count long")
    got = sorted(map(tuple, patterns.usage_level_shifts(subs, usage).collect()))
    assert got == [("drop", day(2024, 1, 8), 12, 70.0, None), ("drop", day(2024, 4, 1), 13, 0.0, -70.0), ("steady", day(2025, 11, 3), 8, 0.0, None)]
    assert patterns.usage_level_shifts(subs, usage.where("false")).where("change is not null").count() == 0
    assert patterns.usage_level_shifts(subs.where("false"), usage).count() == 0


def test_paths_of_empty_tables(spark):
    subs = spark.createDataFrame([("s", "a")], "subscription_id string, account_id string")
    usage = spark.createDataFrame([("s", dt.date(2025, 12, 1), "x")], "subscription_id string, usage_date date, feature_name string")
    churn = spark.createDataFrame([("a", dt.date(2025, 12, 5))], "account_id string, churn_date date")
    assert [tuple(r) for r in patterns.usage_paths_to_churn(subs, usage, churn).collect()] == [("x", None, None, 1, 0, 1.0, None)]
    assert patterns.usage_paths_to_churn(subs, usage, churn.where("false")).count() == 0
    assert patterns.usage_paths_to_churn(subs, usage.where("false"), churn).count() == 0
