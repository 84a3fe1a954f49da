"""Deferred revenue against running sums of invoices and earnings, month by month."""

from collections import defaultdict

import pytest

from churnlens.plans import jobs
from churnlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_running_sums(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    shown = {r[0].year * 12 + r[0].month - 1 for r in read_table(spark, src, "calendar").select("cl_date").collect()}
    invoiced, earned = defaultdict(int), defaultdict(int)
    for s in jobs.staged(spark, src, "subscriptions").collect():
        if s.start_date:
            first = s.start_date.year * 12 + s.start_date.month - 1
            last = s.end_date.year * 12 + s.end_date.month - 1 if s.end_date else max(shown) + 24
            annual = (s.billing_frequency or "").strip(" ").lower() == "annual"
            for m in range(first, last + 1):
                earned[s.account_id, m] += s.mrr_amount or 0
                if not annual:
                    invoiced[s.account_id, m] += s.mrr_amount or 0
                elif (m - first) % 12 == 0:
                    invoiced[s.account_id, m] += (s.mrr_amount or 0) * min(12, last + 1 - m)
    want = {}
    for account in {a for a, _ in earned}:
        deferred = 0
        for m in range(min(m for a, m in earned if a == account), max(shown) + 1):
            deferred += invoiced[account, m] - earned[account, m]
            row = invoiced[account, m], earned[account, m], deferred
            if m in shown and any(row):
                want[account, m] = row
    got = {(r[0], r[1].year * 12 + r[1].month - 1): tuple(r[2:]) for r in jobs.deferred_revenue_monthly(spark, src).collect()}
    assert got == want
