import random
import re
from collections import Counter
from itertools import permutations

import pytest

from churnlens.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int, text string"


def plain_report(rows, labels):
    """Applies the filters one by one, in every order."""
    good, toxic = ({i for i, q, t in labels if (q, t)[k] == 1} for k in (0, 1))
    last, fails = 1 << 63, []
    for doc_id, text, source in rows:
        t, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        earlier = any((other[1] or "") == t and (last if other[0] is None else other[0]) < (last if doc_id is None else doc_id) for other in rows)
        failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), re.search(r"[#$%&*|]", t), earlier)
        fails.append((source or "", doc_id, {f for f, bad in zip("ABCDE", failed) if bad}))
    out = {}
    for part in {f[0] for f in fails}:
        own, shapley = [f for f in fails if f[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[2]]
                left = [d for d in left if f not in d[2]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(f in d[2] for d in own) - len(gone), sum(d[2] == {f} for d in own),
                                                   sum(d[1] in good for d in gone), sum(d[1] in toxic for d in gone), f]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return {k: tuple(v) for k, v in out.items()}


def made_up_rows():
    """Texts made up to fail every mix of filters, some of them copies."""
    pick = random.Random(5)
    texts = [None, "", "Short", "#"]
    for k in range(40):
        words = [f"w{pick.randrange(40 if k % 3 else 4000)}" for _ in range(pick.choice([150, 199, 200, 260]))]
        texts.append(pick.choice([" ", "\t", "\x0b\n"]).join(words) + pick.choice(["", "", " $", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2]))
    rows = [(k, pick.choice(texts), pick.choice(["s", "t", None, ""])) for k in range(150)]
    return rows + [(None, "Short", "s"), (3, rows[3][1], "t"), (3, "Short", "t")]


def test_equals_filters_applied_in_every_order(spark):
    rows, labels = made_up_rows(), [(k, k % 2, k % 5 == 0) for k in range(0, 170, 3)]
    frame = spark.createDataFrame([(a, b, None, c, "x") for a, b, c in rows], "doc_id long, text string, hash string, source string, mask string")
    rated = spark.createDataFrame([(a, b, int(c), "x") for a, b, c in labels], LABELS)
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.interactions(frame, rated).collect()}
    assert got == plain_report(rows, labels)


@pytest.mark.parametrize("docs_per_bucket", [1, 100_000])
def test_copies_are_found_whatever_the_sketch_holds(spark, monkeypatch, docs_per_bucket):
    monkeypatch.setattr(filter_audit, "DOCS_PER_BUCKET", docs_per_bucket)
    rows = spark.range(3000).selectExpr("id doc_id", "cast(pmod(id, 1000 + id % 1000) as string) text", "'s' source")
    texts = {}
    for doc_id, text, _ in rows.collect():
        texts.setdefault(text, []).append(doc_id)
    copies = {r["id"] for r in filter_audit.masks(rows, spark.createDataFrame([], LABELS)).where("mask & 16 != 0").collect()}
    assert copies == {i for ids in texts.values() for i in ids if i > min(ids)}


def test_no_documents(spark, docs):
    assert filter_audit.interactions(docs([]), spark.createDataFrame([], LABELS)).count() == 0
