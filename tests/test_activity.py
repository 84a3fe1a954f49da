"""Active accounts by traits, and shared query cost, against plain loops over the same rows."""

import datetime as dt
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from churnlens.operators import concurrency, quality
from churnlens.plans import jobs
from churnlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cube_equals_plain_sets(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    months = F.trunc("usage_date", "month")
    used = (jobs.staged(spark, src, "feature_usage").join(read_table(spark, src, "subscriptions").select("subscription_id", "account_id"), "subscription_id")
            .where("usage_date is not null and account_id is not null").select("account_id", months.alias("m")).distinct().collect())
    traits = {r["account_id"]: tuple((v or "").strip(" ").lower() or "unknown" for v in (r["plan_tier"], r["country"], r["industry"]))
              for r in read_table(spark, src, "accounts").collect()}
    cells = defaultdict(set)
    for r in used:
        for cell in product((r["m"], None), *((t, "*") for t in traits.get(r["account_id"], ("unknown",) * 3))):
            cells[cell].add(r["account_id"])
    want = {c: (len(a), None if c[0] is None else len(a & cells.get(((c[0] - dt.timedelta(1)).replace(day=1), *c[1:]), set()))) for c, a in list(cells.items())}
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.active_accounts_cube(spark, src).collect()}
    assert got == want


def test_shared_cost(spark):
    """Made-up queries, checked second by second."""
    at = dt.datetime(2025, 3, 1, 23, 59, 0)
    rows = [("w", "a", 0, 90_000, 36), ("w", "b", 30, 60_000, 72), ("w", "a", 30, 10_000, 36), ("w", None, 90, 5_000, None), ("v", "a", 10, 1_000, 3600), ("w", "c", 5, 0, 9), ("w", "c", 5, None, 9)]
    log = spark.createDataFrame([(w, u, at + dt.timedelta(seconds=s), ms, r) for w, u, s, ms, r in rows],
                                "warehouse_name string, user_name string, start_ts timestamp_ntz, elapsed_ms long, credits_per_hour int")
    want = defaultdict(lambda: [0.0, 0.0])
    for second in range(200):
        for w in "vw":
            running = [r for r in rows if r[0] == w and r[3] and r[2] <= second < r[2] + r[3] / 1000]
            for _, user, _, _, rate in running:
                cell = want[(at + dt.timedelta(seconds=second)).date(), w, user]
                cell[0] += (rate or 0) / 3600 / len(running)
                cell[1] += (rate or 0) / 3600
    got = {tuple(r[:3]): list(r[3:]) for r in concurrency.shared_credit_bill(log).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_category_values_differ_by_case_or_outer_white_space(spark):
    """Made-up plan tiers; most rows end with a blank."""
    values = ["Pro "] * 3 + ["Pro", "pro\t", "PRO", None, "Basic"]
    frames = {t: spark.createDataFrame([], ", ".join(f"{c} string" for u, c in quality.CATEGORY_COLUMNS if u == t)) for t, _ in quality.CATEGORY_COLUMNS}
    frames["subscriptions"] = spark.createDataFrame([(v, "monthly") for v in values], "plan_tier string, billing_frequency string")
    got = {(r["raw_value"], r["canonical"], r["rows"]) for r in quality.category_value_audit(frames).collect()}
    assert got == {("Pro ", "Pro ", 3), ("pro\t", "Pro ", 1), ("PRO", "Pro ", 1)}
