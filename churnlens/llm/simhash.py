"""Near-duplicate documents by SimHash: a binary trie of fingerprints joined with itself."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import component_ids, paired_cells, smallest_reachable, whole_groups, word_blocks

SEED = 42
# The 64 bits in five blocks. Fingerprints that differ in at most 3 bits agree on two whole blocks at least.
BLOCKS = [((1 << 13) - 1) << at for at in (0, 13, 26, 39)] + [((1 << 12) - 1) << 52]
MAX_BITS = 3
CELL_ROWS = 1024


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over shingles of words: a bit is 1 if it is 1 in over half the shingles' hashes.

    A to Z are lower-cased. Fewer words than ``shingle`` make one shingle; no word at all gives 0.
    """
    ones, total, held = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text):
        held += map(bytes.lower, words)
        if len(held) >= shingle:
            texts = map(b" ".join, zip(*(held[i:] for i in range(shingle))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, texts, repeat(SEED)), np.uint64)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += len(hashes)
            held = held[len(held) - shingle + 1:]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(held), SEED) if held else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint (a long with the same 64 bits) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in b["text"]), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "node"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, node long")


def close_pairs(group: np.ndarray, bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose bits differ in at most ``most`` places.

    ``bits`` are distinct within a group and sorted, so that a node of the group's binary trie is a range of
    rows. All pairs of nodes go down one level at a time and carry the bits that differ so far; a pair beyond
    ``most`` is dropped with everything below it.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], len(group)]
    a0, a1, b0, b1, off = starts, ends, starts, ends, np.zeros(len(starts), np.int8)
    found = []
    for level in range(63, -1, -1):
        ones = np.r_[0, np.cumsum((bits >> np.uint64(level)) & np.uint64(1), dtype=np.int64)]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0  # a node paired with itself gives its two children once
        a0, a1, b0, b1, off = (np.concatenate(x) for x in (
            (a0, am, a0, am[other]), (am, a1, am, a1[other]), (b0, bm, bm, b0[other]), (bm, b1, b1, bm[other]),
            (off, off, off + 1, off[other] + 1)))
        alone = (a1 - a0 == 1) & (b1 - b0 == 1)
        leaf = alone & (a0 != b0)
        i, j = a0[leaf], b0[leaf]
        near = np.bitwise_count(bits[i] ^ bits[j]) <= most
        found.append((i[near], j[near]))
        go = (a1 > a0) & (b1 > b0) & (off <= most) & ~alone
        a0, a1, b0, b1, off = a0[go], a1[go], b0[go], b1[go], off[go]
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _links(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches):
            group, bits = t["group"].to_numpy(), t["node"].to_numpy().view(np.uint64)
            order = np.lexsort((bits, group))
            group, bits = group[order], bits[order]
            root = smallest_reachable(len(bits), *close_pairs(group, bits, most))
            joined = np.flatnonzero(root != np.arange(len(root)))
            nodes = bits.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[root[joined]])], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Groups documents whose SimHash fingerprints differ in at most 3 bits, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of the
    group. Documents with the same fingerprint are one class, and only classes are compared. The top of the
    trie is walked for ten orders of the bits: in each, two of five blocks come first and must agree, which
    holds for at least one order of every pair within 3 bits. Below that, each group's trie is joined with
    itself. From a group only links that join its members are kept, never all its pairs.

    Texts that are null, empty or blank have fingerprint zero and link like any other. A document without
    ``doc_id`` keeps its row; a group of only such documents has no ``component_id``. Other columns are
    ignored. An empty table gives an empty result.
    """
    marked = fingerprints(docs, shingle).checkpoint()
    classes = marked.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    orders = [F.struct(F.lit(k).alias("order"), F.col("node").bitwiseAND(F.lit(x | y if x | y < 1 << 63 else (x | y) - (1 << 64))).alias("top"))
              for k, (x, y) in enumerate(combinations(BLOCKS, 2))]
    cells = classes.select("node", F.explode(F.array(*orders)).alias("c")).select("node", "c.*")
    links = paired_cells(cells, ["order", "top"], "node", CELL_ROWS).select("group", "node").mapInArrow(_links(MAX_BITS), "a long, b long")
    named = component_ids(classes, links).select("node", "component_id")
    return marked.join(named, "node", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, with all its columns.

    Of rows that repeat a ``doc_id`` one stays. A row without ``doc_id`` can't be told apart and stays.
    """
    first = (near_duplicates(docs, shingle).where("doc_id = component_id")
             .select("doc_id", F.lit(True).alias("_first")).distinct())
    known = docs.where("doc_id is not null").join(first, "doc_id").drop("_first").dropDuplicates(["doc_id"])
    return known.select(docs.columns).union(docs.where("doc_id is null"))
