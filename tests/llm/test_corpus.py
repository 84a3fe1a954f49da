"""Packing, mixing, sharding, quality, licences, fingerprints and token counts on small rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from churnlens.llm import curriculum, licenses, packing, quality, sharding, syncmers, token_counts

WORDS = ["the", "of", "Thing,", "running", "über", "éléphant.", "日本語", "it's", "42", "x", "###", "a.b", "\n", "<|endoftext|>"]


def text(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture
def odd(docs):
    rows = [(k, text(k, 1 + k * 7 % 90), "en", f"s{k % 4}") for k in range(60)]
    rows += [(60, None), (61, ""), (62, " \n"), (63, text(1, 9000), None, None), (64, "x"), (64, "x"), (None, "x y")]
    return docs(rows), rows


def test_packing_is_exact_and_gapless(odd):
    df, rows = odd
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, got = Tokenizer.from_file(path), packing.pack(df, capacity=256).collect()
    want = Counter()
    for r in rows:
        ids = np.array(whole.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4")
        want.update((r[0], s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for s in range(0, len(ids), 256))
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 256
    assert len(sequences) <= 1 + -(-sum(r.length for r in got) // 256)


def test_texts_are_encoded_together_and_words_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    signs = ["a", "É", "ß", "s", "'s", "'", "-", ".", "=", "<", "<|endoftext|>", " ", "\n", "\x1c", "\u0301", "\u0338", "\u2026", "1", "日", "THE"]
    r, asked = random.Random(7), Counter()
    texts = [None, "", " ", *("".join(r.choice(signs) for _ in range(r.randrange(12))) for _ in range(3000))]

    class Counted(packing.WordIds):
        def __getitem__(self, word):
            asked[word] += 1
            return super().__getitem__(word)

    got = list(packing.cut_tokens(texts, Counted(path), 5, 1))
    whole = Tokenizer.from_file(path)
    for text, pieces in zip(texts, got, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert pieces == [ids[s:s + 5].tobytes() for s in range(0, len(ids), 5)]
    assert set(asked.values()) == {1}


def test_workers_keep_no_words_after_packing(odd):
    def held(batches):
        import gc

        for b in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(len(x) for x in gc.get_objects() if type(x).__name__ == "WordIds")]})

    df, _ = odd
    packing.pack(df).collect()
    assert df.sparkSession.range(0, 64, 1, 8).mapInArrow(held, "n long").agg({"n": "sum"}).first()[0] == 0


def test_best_fit_equals_one_by_one():
    r = random.Random(5)
    for _ in range(50):
        counts = {r.randrange(1, 41): r.randrange(1, 9) for _ in range(r.randrange(1, 12))}
        gaps = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fit = min((g for g in gaps if g >= length), default=None)
                if fit is None:
                    gaps.append(40 - length)
                else:
                    gaps[gaps.index(fit)] -= length
        used = Counter()
        for length, _, n, each, first, _ in packing.best_fit(counts, 40):
            for k in range(n):
                used[first + k // each] += length
        assert sorted(40 - u for u in used.values()) == sorted(gaps)


def test_mix_meets_targets(odd):
    df, rows = odd
    got = curriculum.plan_mix(df).collect()
    assert len(got) == len(rows)
    sizes, taken, most = Counter(), Counter(), Counter()
    for r in got:
        assert r.taken == r["size"] * len(r.positions) <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions)
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        most[r.source] = max(most[r.source], r["size"])
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, left, target = {s: k % 3 + 1 for k, s in enumerate(names)}, sum(sizes.values()), {}
    while True:  # fix sources above their limit until none is
        open_ = [s for s in names if s not in target]
        over = [s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 3 * sizes[s]]
        if not over:
            target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
            break
        target |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
    assert {r.source: r.target for r in got} == pytest.approx(target)
    assert all(abs(taken[s] - target[s]) <= most[s] / 2 + 1 for s in names)
    assert curriculum.mix(df).columns == df.columns


def test_schedule_inverse(spark):
    from pyspark.sql import functions as F
    knots = ((0.0, 0.0), (0.25, 2.0), (0.5, 0.0), (1.0, 1.0))
    t = np.linspace(0, 1, 20001)
    area = np.cumsum(np.interp(t, *zip(*knots)))
    shares = [0.0, 0.1, 0.5, 0.7, 0.99]
    got = [r.t for r in spark.createDataFrame([(s,) for s in shares], "s double").select(curriculum.time_of(F.col("s"), knots).alias("t")).collect()]
    assert got == pytest.approx(np.interp(np.array(shares) * area[-1], area, t), abs=2e-3)


def test_shards_are_even_and_gapless(docs):
    rows = [(k, text(k, 40)) for k in range(600)] + [(1000 + k, "copy " * 40) for k in range(300)] + [(1, None), (None, ""), (2, "x"), (2, "x")]
    got = sharding.shard(docs(rows), shards=8).collect()
    bytes_, slots = Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 16 and r.text_crc32 == zlib.crc32((r.text or "").encode())
        bytes_[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and sorted(bytes_) == list(range(8))
    assert max(bytes_.values()) - min(bytes_.values()) <= 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_keep_equal_texts_together(docs):
    rows = [(1000 * k + c, text(k, 30)) for k in range(300) for c in range(1 + k % 4)]
    placed, bytes_ = defaultdict(set), Counter()
    for r in sharding.shard(docs(rows), shards=20).collect():
        placed[r.text].add(r.shard)
        bytes_[r.shard] += r["size"]
    assert all(len(s) == 1 for s in placed.values())
    assert max(bytes_.values()) <= 1.25 * sum(bytes_.values()) / 20


def test_quality_keeps_trusted_prose_and_rejects_junk(spark, docs):
    r = random.Random(8)
    syllables = ["ta", "re", "mi", "son", "el", "na", "ver", "o"]

    def prose(n):
        return " ".join("".join(r.choice(syllables) for _ in range(r.randrange(1, 4))) for _ in range(n))

    good = [(k, prose(120)) for k in range(60)]
    junk = [(100 + k, prose(80).upper().replace(" ", "!! ") + " $$$ %%%") for k in range(10)]
    held_out = [(200 + k, prose(100)) for k in range(20)]
    other = [(300, None), (301, ""), (302, "mi"), (None, prose(50)), (303, prose(60), "xx")]
    labels = spark.createDataFrame([(k, 1, 0) for k, _ in good] + [(k, 0, 0) for k, _ in junk] + [(200, None, 0)], "doc_id long, quality int, toxic int")
    df = docs(good + junk + held_out + other)
    kept = {x.doc_id for x in quality.rated(df, labels).where("keep").collect()}
    assert not kept & {k for k, _ in junk} and {k for k, _ in held_out} | {300, 301, 302, 303, None} <= kept
    assert len(kept & {k for k, _ in good}) >= 59
    assert quality.rated(df, labels.where("false")).where("not keep").count() == 0


def test_more_trusted_text_teaches_more_word_pairs(spark, docs):
    r = random.Random(3)
    words = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    follows = {w: r.sample(words, 2) for w in words}

    def prose(n):
        out = [r.choice(words)]
        while len(out) < n:
            out.append(r.choice(follows[out[-1]]))
        return out

    good = [(k, " ".join(prose(150))) for k in range(80)]
    ordered = prose(200)
    mixed = r.sample(ordered, len(ordered))
    df = docs([*good, (100, " ".join(ordered)), (101, " ".join(mixed))])

    def perplexities(n):
        labels = spark.createDataFrame([(k, 1, 0) for k in range(n)], "doc_id long, quality int, toxic int")
        return {x.doc_id: x.perplexity for x in quality.rated(df, labels).where("doc_id >= 100").collect()}

    few, many = perplexities(8), perplexities(80)
    assert many[100] < 0.8 * many[101] and many[100] < 0.8 * few[100]


def test_quality_frees_the_pairs_of_texts_that_are_not_trusted(spark, docs):
    r = random.Random(5)
    df = docs([(k, " ".join("".join(r.choice("abcdefgh") for _ in range(7)) for _ in range(20_000))) for k in range(20)])
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f.getName(): f.length() for f in map(files.apply, range(files.length())) if f.getName().startswith("shuffle")}

    old = shuffled()
    assert quality.rated(df, labels).count() == 20
    assert sum(n for name, n in shuffled().items() if name not in old) < 1_000_000  # the texts have 3.2 MB


def test_quality_tells_trusted_documents_from_others_in_their_slot(spark, docs, monkeypatch):
    r = random.Random(6)
    df = docs([(k, " ".join(r.choice(["ta", "remi", "son", "elna", "ver"]) for _ in range(60))) for k in range(90)])
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(90)], "doc_id long, quality int, toxic int")
    expected = {x.doc_id: x.perplexity for x in quality.rated(df, labels).collect()}
    monkeypatch.setattr(quality, "SLOTS", 64)
    assert {x.doc_id: x.perplexity for x in quality.rated(df, labels).collect()} == pytest.approx(expected)


def test_licences(docs):
    s = licenses.SENTENCES
    mit = "/*\n * " + s["mit-grant"].replace("copy of", "copy\n * of") + "\n *\n * " + s["mit-keep-notice"] + "\n */"
    bsd = "\n\n".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    rows = [(1, "Some text here.\n" + s["mit-notice"]), (2, mit), (3, bsd), (4, bsd + "\n\n" + s["bsd-no-endorsement"]),
            (5, s["mit-keep-notice"] + "\n\n" + s["mit-grant"]), (6, "a licence is a licence"), (7, None), (8, ""), (9, s["apache-notice"].upper())]
    got = {r.doc_id: r.licenses for r in licenses.scan(docs(rows)).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: ["BSD-2-Clause"], 4: ["BSD-3-Clause"], 5: [], 6: [], 7: [], 8: [], 9: ["Apache-2.0"]}


def test_licence_headers_as_published(docs):
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software"""
    bsd = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer in the
 *    documentation and/or other materials provided with the distribution.
 */"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file"""
    rows = [(1, apache), (2, bsd), (3, mpl), (4, "Licensed under the Apache\nLicense, Version 2.0."), (5, "It is not licensed under the MIT License.")]
    got = {r.doc_id: r.licenses for r in licenses.scan(docs(rows)).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["BSD-2-Clause"], 3: ["MPL-2.0"], 4: ["Apache-2.0"], 5: []}


def test_licences_with_holders_and_whole_texts(docs):
    bsd = "\n".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    end = " nor the\nnames of its contributors may be used to endorse or promote products derived from\nthis software without specific prior written permission."
    apache = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""
    gpl = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc."""
    rows = [(k, f"{bsd}\n3. Neither the name of {who}{end}") for k, who in enumerate(("the copyright holder", "Example Inc.", "the\nUniversity of Example, City"))]
    rows += [(3, apache), (4, gpl), (5, "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions")]
    got = {r.doc_id: r.licenses for r in licenses.scan(docs(rows)).collect()}
    assert got == {**dict.fromkeys(range(3), ["BSD-3-Clause"]), 3: ["Apache-2.0"], 4: ["GPL-3.0"], 5: ["MPL-2.0"]}


def alike(a, b):
    a, b = set(a.split()), set(b.split())
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_follow_edits(odd):
    df, rows = odd
    got = sorted(syncmers.edit_report(df).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    texts = [r[1] or "" for r in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))]
    edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, texts[1:] + texts[:1])]
    assert [r.edited_sha256 for r in got] == [hashlib.sha256(e.encode()).hexdigest() for e in edited]
    by_text = defaultdict(set)
    for r, t in zip(got, texts):
        by_text[t].add(r.fingerprint)
        assert r.n_chars == len(t) and r.near_edited == pytest.approx(alike(r.fingerprint, r.edited_fingerprint))
    for r, after in zip(got, got[1:] + got[:1]):
        assert r.near_next == pytest.approx(alike(r.fingerprint, after.fingerprint))
    assert all(len(f) == 1 for f in by_text.values())


def test_anchors_locate_a_shared_passage(docs):
    r = random.Random(4)
    a, b, passage = ([f"w{r.randrange(10**9)}" for _ in range(n)] for n in (3000, 4000, 40))
    rows = [(1, " ".join(a[:2000] + passage + a[2000:])), (2, " ".join(b[:500] + passage + b[500:]))]
    found = defaultdict(dict)
    for x in syncmers.anchors(docs(rows)).collect():
        found[x.doc_id][x.hash] = x.position
    common = [(found[1][h], found[2][h]) for h in found[1].keys() & found[2].keys()]
    inside = [(x, y) for x, y in common if x - y == 1500 and 2000 <= x < 2040]
    assert len(inside) >= 10 and len(common) - len(inside) <= 2


def test_anchors_are_closed_syncmers(spark, docs):
    from pyspark.sql import functions as F
    r = random.Random(9)
    words = [f"w{r.randrange(40)}" for _ in range(300)]
    rank = {x.w: x.h for x in spark.createDataFrame([(w,) for w in set(words)], "w string").select("w", F.xxhash64("w").alias("h")).collect()}
    want = [k for k in range(298) if min(range(3), key=lambda i: rank[words[k + i]]) != 1 or rank[words[k + 1]] in (rank[words[k]], rank[words[k + 2]])]
    assert [x.position for x in syncmers.anchors(docs([(1, " ".join(words))])).collect()] == want


def test_anchors_of_unspaced_and_very_short_texts(docs):
    r = random.Random(6)
    han = "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(300))
    short = [(10 + k, f"a{k} b{k} c{k}") for k in range(30)]
    found = defaultdict(set)
    for x in syncmers.anchors(docs([(1, han), (2, "一" + han), *short])).collect():
        found[x.doc_id].add(x.hash)
    assert len(found[1] & found[2]) >= 0.95 * len(found[1])
    assert all(found[k] for k, _ in short) and len({min(found[k]) for k, _ in short}) == 30


def test_token_counts_equal_the_tokenizer(odd):
    df, rows = odd
    vocabulary = token_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *vocabulary.items()]
    whole = Tokenizer(models.Unigram(pieces, 0, True))
    whole.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex("[\\t-\\r ]+"), "removed"), pre_tokenizers.Metaspace()])
    got = Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(df).collect())
    assert got == Counter((r[0], len(whole.encode(r[1] or "").ids)) for r in rows)


def test_equal_scores_prefer_the_longer_last_piece():
    # "ab" + "c" and "a" + "bc" score alike, as do three single letters and two pieces
    counts = token_counts.WordCounts({"▁": -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0})
    assert counts[b"abc"] == 3


def test_empty_tables(spark, docs):
    none = docs([(1, "x")]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (packing.pack(none), curriculum.mix(none), sharding.shard(none), quality.rated(none, labels), licenses.scan(none),
                   syncmers.edit_report(none), token_counts.count_tokens(none)):
        assert result.count() == 0
