"""Approximate counts and quantiles against exact results within their allowed error."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import usage
from churnlens.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_within_error(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    got = jobs.approx_daily_active_subscriptions(spark, src)
    u = jobs.staged(spark, src, "feature_usage").where(
        F.col("usage_date").isNotNull())
    subs = jobs.read_table(spark, src, "subscriptions").select("subscription_id", "account_id")
    exact = (u.join(subs, "subscription_id", "left").groupBy("usage_date")
             .agg(*(F.countDistinct(F.when(F.col("usage_count") > 0, F.col(c))).alias(a)
                  for c, a in (("subscription_id", "xs"), ("account_id", "xa")))))
    rows = got.join(exact, "usage_date", "full").collect()
    assert rows
    for r in rows:
        for est, true in ((r.active_subscriptions, r.xs), (r.active_accounts, r.xa)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usage_quantiles_within_rank_error(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    got = {r.feature: r for r in jobs.approx_usage_quantiles(spark, src).collect()}
    cur = usage.current_usage(jobs.staged(spark, src, "feature_usage"))
    values = (cur.where(F.col("usage_count").isNotNull())
              .groupBy(F.lower(F.trim("feature_name")).alias("feature"))
              .agg(F.sort_array(F.collect_list("usage_count")).alias("v")).collect())
    assert len(values) == len(got)
    for row in values:
        v, n, r = row.v, len(row.v), got[row.feature]
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, (row.feature, q, est)
            lo, hi = (q - 0.01) * n, (q + 0.01) * n
            assert any(lo <= k <= hi for k in range(ranks[0], ranks[-1] + 1)) or \
                (ranks[0] <= hi and ranks[-1] >= lo)
