"""Near-duplicate documents and embeddings, and repeated passages, against brute force."""

import random

import numpy as np
import pytest

from churnlens.llm import lattice_dedup, simhash, substring_dedup
from churnlens.llm.common import smallest_reachable


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randrange(2, 9))) for _ in range(n))


def classes(n, pairs):
    return smallest_reachable(n, np.array([a for a, _ in pairs], int), np.array([b for _, b in pairs], int))


def test_trie_join_finds_all_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(1 << 63, size=30, dtype=np.uint64)
    near = np.concatenate([base ^ (np.uint64(1) << rng.integers(64, size=30, dtype=np.uint64)) for _ in range(6)])
    bits = np.unique(np.concatenate([base, near, near ^ np.uint64(5)]))
    got = {tuple(sorted(p)) for p in zip(*map(list, simhash.close_pairs(np.zeros(len(bits), int), bits, 3)))}
    want = {(i, j) for i in range(len(bits)) for j in range(i + 1, len(bits)) if int(bits[i] ^ bits[j]).bit_count() <= 3}
    assert got == want


def test_simhash_groups_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 4)  # so that groups are cut into blocks
    long = prose(3, 400)
    rows = [(k + 10, long + " " + prose(k, 2)) for k in range(12)] + [(50 + k, prose(k + 99, 80)) for k in range(10)]
    rows += [(1, None), (2, ""), (3, " \n"), (4, "Two Words"), (5, "two words"), (5, "two words"), (None, prose(7, 30))]
    got = simhash.near_duplicates(docs(rows)).collect()
    assert len(got) == len(rows)
    bits = [simhash.fingerprint(t) for _, t in rows]
    root = classes(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 3])
    ids = {}
    for (doc, _), r in zip(rows, root):
        ids.setdefault(r, set()).add(doc)
    want = sorted((str(doc), f"{b:016x}", str(min(ids[r] - {None}, default=None))) for (doc, _), b, r in zip(rows, bits, root))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want
    kept = [r.doc_id for r in simhash.keep_one_each(docs(rows)).collect()]
    assert kept.count(None) == 1 and sorted(filter(None, kept)) == sorted({int(w[2]) for w in want if w[2] != "None"})


@pytest.mark.parametrize("cell_rows", [8, 1024])
def test_embedding_links_match_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(lattice_dedup, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, *(base[:6] + rng.normal(scale=0.03, size=(6, 16)) for _ in range(5)), base[:3], base[:2] * 7])
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [1.0] * 15 + [float("nan")]), (904, [1.0] * 15 + [None]), (905, [1.0, 2.0])]
    got = {r.vec_id: r for r in lattice_dedup.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = classes(len(x), list(zip(*np.nonzero(near))))
    assert [got[k].n_links for k in range(len(x))] == near.sum(1).tolist()
    assert [got[k].component_id for k in range(len(x))] == root.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k, _ in odd)


def test_shared_passages_stay_in_one_document(docs):
    passage, short = prose(1, 60), prose(2, 15)
    rows = [(k, f"{prose(k + 10, 50)} {passage} {prose(k + 30, 50)} {short}") for k in range(5)]
    clean = [(20, prose(70, 200)), (21, prose(71, 5) + " " + short), (22, None), (23, ""), (24, "one"), (24, "one")]
    got = substring_dedup.remove_repeats(docs(rows + clean)).collect()
    texts = dict(rows + clean)
    cut = [r for r in got if r.removed_words]
    assert len(cut) == 4 and all(r.doc_id < 5 and passage not in r.text and 24 <= r.removed_words <= 60 for r in cut)
    for r in cut:  # only words of the passage went
        head, tail = texts[r.doc_id].split(passage)
        assert r.text.startswith(head) and r.text.endswith(tail.lstrip()) and r.n_chars == len(r.text)
    assert all(r.text == texts[r.doc_id] for r in got if not r.removed_words) and len(got) == len(rows + clean)


@pytest.mark.parametrize("unit", ["spam", "buy now", "0 | 1"])
def test_repetitive_passages_give_equal_chunks(unit):
    passage = " ".join([unit] * 400)

    def chunks(seed):
        data = f"{prose(seed, 50)} {passage} {prose(seed + 1, 50)}".encode()
        start = substring_dedup.chunk_starts(data).tolist()
        return [data[a:b].rstrip() for a, b in zip(start, [*start[1:], len(data)])]

    one, other = chunks(100), set(chunks(200))
    assert sum(len(c.split()) for c in one if c in other) >= len(passage.split()) - 20


def test_empty_tables(spark, docs):
    none = docs([(1, "x")]).where("false")
    assert simhash.near_duplicates(none).count() == simhash.keep_one_each(none).count() == substring_dedup.remove_repeats(none).count() == 0
    assert lattice_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
