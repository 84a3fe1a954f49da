"""Similar account names against a comparison of all pairs."""

import pytest

from churnlens.operators.companies import likely_same_company
from churnlens.sources.tables import read_table

MADE_UP = [("a1", "Acme Holdings International"), ("a2", " ACME  holdings\tinternational "), ("a3", "Acme Holdings Internationale"), ("a4", "ab"), ("a5", "AB"),
           ("a6", None), ("a7", " "), ("a8", "aaaa"), ("a9", "aaaaaa"), ("a1", "Acme Holdings International"), ("b1", "Zebra"), ("b2", "École du Nord et du Sud"), ("b3", "école du nord et du sud.")]


def plain(rows):
    names = {i: " ".join(n.lower().split()) for i, n in rows if n and n.split()}
    pieces = {i: {n[k:k + 3] for k in range(max(len(n) - 2, 1))} for i, n in names.items()}
    out = {}
    for a, x in pieces.items():
        near = sorted((-len(x & y) / len(x | y), b) for b, y in pieces.items() if b != a and 5 * len(x & y) >= 4 * len(x | y))
        if near:
            out[a] = (len(near), near[0][1], pytest.approx(-near[0][0]))
    return out


@pytest.mark.parametrize("folder", [None, "sf0.01", "odd"])
def test_equals_all_pairs(spark, data_dir, folder):
    accounts = read_table(spark, f"{data_dir}/{folder}", "accounts") if folder else spark.createDataFrame(MADE_UP, "account_id string, account_name string")
    rows = [(r["account_id"], r["account_name"]) for r in accounts.select("account_id", "account_name").collect()]
    assert {r[0]: tuple(r[1:]) for r in likely_same_company(accounts).collect()} == plain(rows)
