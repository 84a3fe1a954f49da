"""Renewal chains against a brute-force union-find, on built rows and on the tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators import intervals
from churnlens.plans import jobs
from churnlens.sources.staging import stage
from churnlens.sources.tables import raw_schema


def brute_chains(rows):
    """rows: (id, account, start, end) with dates or None; returns id -> chain tuple."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[3] is not None and 1 <= (b[2] - a[3]).days <= 31:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r)
    out = {}
    for members in groups.values():
        ends = [m[3] for m in members]
        chain = (min(m[0] for m in members), len(members), min(m[2] for m in members),
                 None if any(e is None for e in ends) else max(ends))
        for m in members:
            out[m[0]] = (m[1],) + chain
    return out


def _d(s):
    return dt.date.fromisoformat(s) if s else None


# Built rows: a branching chain, a reversed contract, an open member, another
# account on the same dates, a null account, and a gap of exactly 31 and 32 days.
ROWS = [
    ("s01", "A", "2023-01-01", "2023-01-31"), ("s02", "A", "2023-02-01", "2023-12-31"),
    ("s03", "A", "2023-02-15", "2023-03-01"), ("s04", "A", "2024-01-31", None),
    ("s05", "A", "2023-03-20", "2023-03-10"), ("s06", "B", "2023-02-01", "2023-02-28"),
    ("s07", None, "2023-02-01", None), ("s08", "C", "2023-01-01", "2023-01-01"),
    ("s09", "C", "2023-02-01", "2023-02-02"), ("s10", "C", "2023-03-06", "2023-04-01"),
    ("s11", "A", None, "2023-01-01"),
]


def test_built_rows_match_brute_force(spark):
    raw = spark.createDataFrame(
        [(i, a, s, e, "Pro", 1, Decimal(1), Decimal(12), False, False, False, False, "monthly", True)
         for i, a, s, e in ROWS], raw_schema("subscriptions"))
    got = {r.subscription_id: (r.account_id, r.chain_id, r.chain_length, r.chain_start, r.chain_end)
           for r in intervals.renewal_chains(spark, stage(raw, "subscriptions")).collect()}
    expect = brute_chains([(i, a, _d(s), _d(e)) for i, a, s, e in ROWS])
    assert got == expect
    assert got["s01"][1:3] == ("s01", 5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, data_dir, folder):
    subs = jobs.staged(spark, f"{data_dir}/{folder}", "subscriptions")
    rows = [(r.subscription_id, r.account_id, r.start_date, r.end_date)
            for r in subs.select("subscription_id", "account_id", "start_date", "end_date").collect()]
    got = {r.subscription_id: (r.account_id, r.chain_id, r.chain_length, r.chain_start, r.chain_end)
           for r in jobs.renewal_chains(spark, f"{data_dir}/{folder}").collect()}
    assert got == brute_chains(rows)
    assert any(v[2] > 1 for v in got.values())
