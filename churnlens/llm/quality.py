"""Quality filter: perplexity under a Kneser-Ney model of trusted text.

Word pairs are counted over all trusted texts in a table that grows with them and stays in shards. What a pair's
counts leave over goes to a small model of spelling, which knows every word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import RDD, Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import byte_blocks
from churnlens.session import work_path

ORDER = 4
SYMBOL_BITS = 6
GRAMS = 1 << ORDER * SYMBOL_BITS
# Marks that share a symbol; each letter a to z has its own, and so have capitals, digits and blanks.
MARKS = [".", ",", "'\"", "-", "()[]{}<>", "!", "?", ":;", "#", "$", "%", "&", "*", "|", "@", "/\\", "_", "+=", "~^`"]
QUANTILE = 0.99
MARGIN = 1.15
PRIOR_BYTES = 100
SHARD_BYTES = 24_000_000
BLOCK_BYTES = 3_000_000
PIECE_BYTES = 1 << 18
COMMON = 2000
SLOTS = 1 << 26
TURNS = 2
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
GEAR = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GEAR[IS_BLANK] = 0
STEP = 0x9E3779B97F4A7C15
HALF = np.uint64(32)


def symbol_table() -> np.ndarray:
    """The 64 symbols of the 256 bytes."""
    table = np.zeros(256, np.int32)
    table[97:123] = np.arange(1, 27)
    table[65:91], table[48:58] = 27, 28
    for k, marks in enumerate(MARKS):
        table[list(marks.encode())] = 29 + k
    table[192:], table[128:192] = 48, 49 + np.arange(64) % 15
    return table


SYMBOLS = symbol_table()


def gram_codes(text: str | bytes | None) -> Iterator[np.ndarray]:
    """For each byte of a text the code of its symbol and the three before it; blanks come before the first."""
    last = np.zeros(ORDER - 1, np.int32)
    for _, data in byte_blocks(text, PIECE_BYTES):
        s = np.concatenate([last, SYMBOLS[np.frombuffer(data, np.uint8)]])
        code = s[:len(s) - ORDER + 1]
        for k in range(1, ORDER):
            code = code << SYMBOL_BITS | s[k:len(s) - ORDER + 1 + k]
        yield code
        last = s[len(s) - ORDER + 1:]


def slot() -> Column:
    """The slot of a ``doc_id``, one of ``SLOTS``."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SLOTS))


def taken_slots(ids: DataFrame) -> np.ndarray:
    """One bit for each slot that some ``doc_id`` takes: 8 MB, however many ids there are."""
    words = (ids.select(slot().alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 AS int)))").alias("bits")).toPandas())
    bits = np.zeros(SLOTS // 64, "<i8")
    bits[words["at"].to_numpy(np.int64)] = words["bits"]
    return bits.view(np.uint8)


def _packed(taken: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compresses the texts in taken slots for an exchange; Spark's own compression hardly shrinks prose."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = zstandard.ZstdCompressor(level=3).compress
        for b in batches:
            at = b["slot"].to_numpy()
            rows = np.flatnonzero(taken.value[at >> 3] >> (at & 7) & 1)
            yield pa.RecordBatch.from_arrays([b["doc_id"].take(rows), b["doc"].take(rows), pa.array([packed(b["text"][k].as_py() or b"") for k in rows.tolist()], pa.binary())], ["doc_id", "doc", "packed"])
    return pack


def gram_counts(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all grams in some texts and how often each occurs."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        code, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return code, np.bincount(place, np.concatenate([n for _, n in parts]), len(code)).astype(np.int64)

    total, held, size = (np.zeros(0, np.int32), np.zeros(0, np.int64)), [], 0
    for text in texts:
        for codes in gram_codes(text):
            held.append(codes)
            size += len(codes)
            if size >= PIECE_BYTES:
                total, held, size = merged([total, np.unique(np.concatenate(held), return_counts=True)]), [], 0
    return merged([total, np.unique(np.concatenate(held), return_counts=True)]) if held else total


def spelling(texts: RDD, spark: SparkSession) -> np.ndarray:
    """Interpolated modified Kneser-Ney model of how the trusted ones of ``(doc, packed, good)`` spell: minus the log probability of each gram's last symbol.

    For each order the counts are joined with the sums of their contexts, in Spark, partitioned by context. The
    alphabet has 64 symbols, so this part of the model has at most 64**4 entries (32 MB); only it comes to the driver.
    """
    def counted(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        unpack = zstandard.ZstdDecompressor().decompress
        code, n = gram_counts(unpack(packed) for _, packed, good in rows if good)
        return zip(code.tolist(), n.tolist())

    grams = spark.createDataFrame(texts.mapPartitions(counted), "gram long, n long", verifySchema=False).groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    orders = []
    for order in range(ORDER, 0, -1):
        if order < ORDER:  # below the top order a gram counts once for each symbol seen before it
            grams = grams.groupBy(F.col("gram").bitwiseAND(F.lit((1 << order * SYMBOL_BITS) - 1)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        few = grams.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()
        y = few[0] / (few[0] + 2 * few[1]) if few[0] else 0.0
        less = [0.0, *(min(max(k - (k + 1) * y * few[k] / few[k - 1], 0.0), k) if few[k - 1] else 0.0 for k in (1, 2, 3))]
        discount = F.element_at(F.array(*map(F.lit, less[1:])), F.least("n", F.lit(3)).cast("int"))
        context = grams.withColumn("context", F.shiftright("gram", SYMBOL_BITS)).withColumn("discount", discount)
        sums = context.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest"))
        seen = context.join(sums, "context").select("gram", ((F.col("n") - F.col("discount")) / F.col("total")).alias("p"), "rest")
        orders.append(seen.toPandas())
    p = np.full(1, 1 / (1 << SYMBOL_BITS), np.float32)
    for order, seen in enumerate(reversed(orders), 1):
        gram, rest = seen["gram"].to_numpy(), np.ones(1 << (order - 1) * SYMBOL_BITS, np.float32)
        rest[gram >> SYMBOL_BITS] = seen["rest"]
        lower = p if order == 1 else p.reshape(-1, 1 << SYMBOL_BITS)
        if order == 1:
            p = np.repeat(rest * lower, 1 << SYMBOL_BITS)
        else:  # a context's estimate falls back on that of the context without its first symbol
            p = (rest.reshape(-1, len(lower), 1) * lower).reshape(-1)
        p[gram] += seen["p"].to_numpy(np.float32)
    return (-np.log(np.maximum(p, 1e-9))).astype(np.float16)


@lru_cache(1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``STEP`` and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, x, np.uint64)]) for x in (STEP, pow(STEP, -1, 1 << 64)))


def word_hashes(b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and their 32-bit hashes. A character of a script written without blanks begins a word."""
    blank = IS_BLANK[b]
    at = np.flatnonzero(~blank & (np.r_[True, blank[:-1]] | (b >= 0xE3)))
    up, down = powers(1 << max(len(b), PIECE_BYTES + 1).bit_length())
    total = np.r_[np.uint64(0), np.cumsum(GEAR[b] * up[:len(b)])]
    h = (total[np.r_[at[1:], len(b)]] - total[at]) * down[at]
    return at, (h ^ h >> HALF) * np.uint64(0xD6E8FEB86659FD93) >> HALF


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that are at least one in ``COMMON`` of some texts, with their counts; the bytes of all texts stand under -1."""
    def counted(data: bytes) -> pa.RecordBatch:
        word, n = np.unique(word_hashes(np.frombuffer(data, np.uint8))[1], return_counts=True)
        often = n * COMMON >= n.sum()
        return pa.RecordBatch.from_arrays([pa.array(np.r_[-1, word[often].astype(np.int64)]), pa.array(np.r_[len(data), n[often]])], ["word", "n"])

    held, size = [], 0
    for b in batches:
        for text in b["text"]:
            for _, piece in byte_blocks(text.as_py(), PIECE_BYTES):
                held.append(piece)
                size += len(piece)
                if size >= PIECE_BYTES:
                    yield counted(b" ".join(held))
                    held, size = [], 0
    if size:
        yield counted(b" ".join(held))


def words_of(pieces: list[bytes], table: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each word of some pieces of text: its piece, the word before (0 at the start), the word, and what spelling it costs; then the cost of each whole piece."""
    b = np.frombuffer(b"   ".join([b"", *pieces, b""]), np.uint8)
    begin = np.cumsum([3, *(len(p) + 3 for p in pieces)])
    s, code = SYMBOLS[b], 0
    for k in range(ORDER):
        code = code << SYMBOL_BITS | s[k:len(s) - ORDER + 1 + k]
    cost = np.r_[np.zeros(ORDER - 1), table[code]]
    upto = np.r_[0, np.cumsum(cost)]
    whole = upto[begin[1:] - 3] - upto[begin[:-1]]
    blank = IS_BLANK[b]
    cost[blank & np.r_[True, blank[:-1]]] = 0  # a word ends with one blank
    upto = np.r_[0, np.cumsum(cost)]
    at, word = word_hashes(b)
    piece = np.searchsorted(begin, at, "right") - 1
    before = np.r_[np.uint64(0), word[:-1]][:len(word)]
    before[np.r_[True, piece[1:] != piece[:-1]][:len(word)]] = 0
    return piece, before, word, upto[np.r_[at[1:], len(b)][:len(at)]] - upto[at], whole


def _planes(x: np.ndarray) -> bytes:
    """An array's first bytes, then its second ones and so on, which compress better."""
    return np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def packed_pairs(key: np.ndarray, doc: np.ndarray, n: np.ndarray, nats: np.ndarray, trusted: int) -> bytes:
    """Pairs of a block of documents, sorted by pair and document, small enough to be exchanged.

    The first ``trusted`` documents of the block are the trusted ones; of ``nats`` only theirs is kept, once for each pair.
    """
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    low, code = np.unique((key[first] & np.uint64(0xFFFFFFFF)).astype(np.uint32), return_inverse=True)
    nats = nats[first[doc[first] < trusted]].astype(np.float16)
    columns = [np.diff((key[first] >> HALF).astype(np.uint32), prepend=np.uint32(0)), code.astype(np.uint32), np.diff(np.r_[first, len(key)]).astype(np.uint32),
               doc.astype(np.uint32), n.astype(np.uint32), np.diff(low, prepend=np.uint32(0)), nats]
    return zstandard.ZstdCompressor(level=3).compress(np.array([len(first), len(key), len(low), len(nats), trusted], np.int64).tobytes() + b"".join(map(_planes, columns)))


def unpacked_pairs(data: bytes) -> tuple[np.ndarray, ...]:
    """The pairs, documents and numbers, and the nats, which are 0 for documents that aren't trusted."""
    raw = zstandard.ZstdDecompressor().decompress(data)
    pairs, rows, words, known, trusted = np.frombuffer(raw, np.int64, 5).tolist()
    at, out = 40, []
    for kind, n in ((np.uint32, pairs),) * 3 + ((np.uint32, rows),) * 2 + ((np.uint32, words), (np.float16, known)):
        size = np.dtype(kind).itemsize
        out.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8, n * size, at).reshape(size, n).T).view(kind).reshape(n))
        at += n * size
    high, code, many, doc, n, low, some = out
    key = np.cumsum(high, dtype=np.uint32).astype(np.uint64) << HALF | np.cumsum(low, dtype=np.uint32)[code]
    nats = np.zeros(pairs)
    nats[doc[np.cumsum(many) - many] < trusted] = some
    return np.repeat(key, many), doc.astype(np.int64), n.astype(np.int64), np.where(doc < trusted, np.repeat(nats, many), 0)


class PairCounts:
    """The part of the pair table that one shard holds.

    A pair's key begins with the word before, so that a shard has all pairs of it. Very common words are the
    exception (``spread``): their pairs are dealt by the second word, and their sums come from all shards.
    """

    def __init__(self, blocks: list[bytes], spread: bool):
        parts = [(k[c > 0], n[c > 0], c[c > 0]) for k, _, n, c in map(unpacked_pairs, blocks)]
        key, n, nats = (np.concatenate(x) if parts else np.zeros(0, t) for x, t in zip(zip(*parts) if parts else ((),) * 3, (np.uint64, np.int64, float)))
        self.spread = spread
        self.key, first, place = np.unique(key, return_index=True, return_inverse=True)
        self.n, self.nats = np.bincount(place, n, len(self.key)), nats[first]
        self.before, place = np.unique(self.context(self.key), return_inverse=True)
        self.total, self.kinds = np.bincount(place, self.n, len(self.before)), np.bincount(place, minlength=len(self.before))

    def context(self, key: np.ndarray) -> np.ndarray:
        return key & np.uint64(0xFFFFFFFF) if self.spread else key >> HALF

    def gains(self, block: bytes, discount: float) -> np.ndarray:
        """What the pairs change in the cost of each document of a block. A trusted document's own words don't count for it."""
        key, doc, times, cost = unpacked_pairs(block)
        if not len(self.key) or not len(key):
            return np.zeros(0)
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        n, own = np.where(self.key[at] == key, self.n[at], 0.0), np.flatnonzero(cost > 0)
        n[own] -= times[own]
        context = self.context(key)
        place = np.minimum(np.searchsorted(self.before, context), len(self.before) - 1)
        known = self.before[place] == context
        total, kinds = np.where(known, self.total[place], 0.0), np.where(known, self.kinds[place], 0.0)
        _, group = np.unique(place[own] * (doc.max() + 1) + doc[own], return_inverse=True)
        total[own] -= np.bincount(group, times[own])[group] if len(own) else 0
        kinds[own] -= np.bincount(group, n[own] <= 0)[group] if len(own) else 0
        total, seen = np.maximum(total, 1), total > 0
        p = np.maximum(n - discount, 0) / total * np.exp(np.minimum(self.nats[at], 600)) + discount * kinds / total
        return np.bincount(doc, np.where(seen, -np.log(np.maximum(p, 1e-9)), 0) * times)


def free_shuffle(rdd: RDD) -> None:
    """Deletes the shuffled files behind an RDD, which Spark keeps for as long as the driver knows it. Used again, it is computed again."""
    rdd._jrdd.rdd().cleanShuffleDependencies(True)


def write_costs(texts: RDD, others: list[RDD], often: dict[int, int], table: Broadcast, spark: SparkSession, folder: str) -> None:
    """Writes ``doc``, ``_nats`` (minus the log probability of the text) and ``_good`` of those ``(doc, text, good)`` that aren't empty.

    Every document's word pairs go to the shards of the pair table, summed up and packed by blocks of documents.
    There the trusted ones are counted and all are looked up; one sum for each document comes back. ``texts``
    has all trusted documents. ``others`` are looked up one after another, so that only one's pairs take up disk.
    ``often`` has the most common words and, under -1, the bytes of all texts.
    """
    often = dict(often)
    shards = max(12, -(-often.pop(-1, 0) // SHARD_BYTES))
    common = np.array(sorted({0, *often}), np.uint64)

    def send(turn: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        number = turn << 56 | TaskContext.get().partitionId() << 32
        docs, good, pieces, owners, size, parts, nats = [], [], [], [], 0, [], []

        def read() -> None:
            piece, before, word, cost, whole = words_of(pieces, table.value)
            parts.append((np.array(owners, np.int32)[piece], before.astype(np.uint32), word.astype(np.uint32), cost.astype(np.float32)))
            nats.append((np.array(owners), whole))

        def block() -> Iterator[tuple]:
            doc, before, word, cost = map(np.concatenate, zip(*parts))
            trusted = np.array(good)
            ranked = np.argsort(~trusted, kind="stable")  # the trusted ones come first
            if not trusted[:trusted.sum()].all():
                doc = np.argsort(ranked)[doc].astype(np.int32)
                order = np.argsort(doc, kind="stable")
                doc, before, word, cost = doc[order], before[order], word[order], cost[order]
            cost = np.maximum(cost, np.float32(0.01))
            usual = np.isin(before, common)
            for spread, rest in ((0, ~usual), (1, usual)):
                first, second = (word, before) if spread else (before, word)
                key = first[rest].astype(np.uint64) << HALF | second[rest]
                order = np.argsort(key, kind="stable")
                key, d, c = key[order], doc[rest][order], cost[rest][order]
                new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (d[1:] != d[:-1])][:len(key)])
                n = np.diff(np.r_[new, len(key)])
                key, d, c = key[new], d[new], c[new]
                cuts = np.searchsorted((key >> HALF) * np.uint64(shards) >> HALF, np.arange(shards + 1, dtype=np.uint64))
                yield from ((k, (number, spread, packed_pairs(key[a:b], d[a:b], n[a:b], c[a:b], int(trusted.sum())))) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a)
            whole = np.bincount(np.concatenate([o for o, _ in nats]), np.concatenate([x for _, x in nats]), len(docs))
            yield number % shards, (number, 2, np.array(docs, np.int64)[ranked].tobytes() + whole[ranked].tobytes() + trusted[ranked].tobytes())

        held = 0
        for doc, data, trust in rows:
            if not data:
                continue
            docs.append(doc)
            good.append(bool(trust))
            for _, piece in byte_blocks(data, PIECE_BYTES):
                pieces.append(piece)
                owners.append(len(docs) - 1)
                size += len(piece)
                if size >= PIECE_BYTES:
                    read()
                    held, size, pieces, owners = held + size, 0, [], []
            if held >= BLOCK_BYTES:
                if pieces:
                    read()
                yield from block()
                number += 1
                docs, good, pieces, owners, size, parts, nats, held = [], [], [], [], 0, [], [], 0
        if pieces:
            read()
        if docs:
            yield from block()

    dealt = texts.mapPartitions(partial(send, 0)).partitionBy(shards, int)

    def held_by(rows) -> tuple[list, list[PairCounts]]:
        rows = [r for _, r in rows]
        return rows, [PairCounts([d for number, kind, d in rows if kind == spread and not number >> 56], bool(spread)) for spread in (0, 1)]

    def summed(rows):
        _, counts = held_by(rows)
        once, twice = (sum(int((c.n == k).sum()) for c in counts) for k in (1, 2))
        yield once, twice, counts[1].before, counts[1].total, counts[1].kinds

    found = dealt.mapPartitions(summed).collect()
    free_shuffle(texts)
    once, twice = sum(x[0] for x in found), sum(x[1] for x in found)
    discount = once / (once + 2 * twice) if once and twice else 0.75
    before, place = np.unique(np.concatenate([x[2] for x in found]), return_inverse=True)
    total, kinds = (np.bincount(place, np.concatenate([x[k] for x in found]), len(before)) for k in (3, 4))

    def looked_up(turn, rows):
        rows, counts = held_by(rows)
        at = np.searchsorted(before, counts[1].before)
        counts[1].total, counts[1].kinds = total[at], kinds[at]
        rows = sorted((r for r in rows if r[0] >> 56 == turn), key=lambda r: r[:2])
        for block, parts in groupby(rows, lambda r: r[0]):
            gain = np.zeros(0)
            for _, kind, data in parts:
                if kind == 2:
                    yield block, (None, data)
                    continue
                more = counts[kind].gains(data, discount)
                gain, more = (gain, more) if len(gain) >= len(more) else (more, gain)
                gain[:len(more)] += more
            docs = np.flatnonzero(gain)
            yield block, (docs.astype(np.uint32).tobytes(), gain[docs].astype(np.float32).tobytes())

    def added(group):
        parts = list(group[1])
        data = next(d for docs, d in parts if docs is None)
        n = len(data) // 17
        nats = np.frombuffer(data, np.float64, n, 8 * n).copy()
        for docs, gain in parts:
            if docs is not None:
                nats[np.frombuffer(docs, np.uint32)] += np.frombuffer(gain, np.float32)
        return zip(np.frombuffer(data, np.int64, n).tolist(), np.maximum(nats, 0).tolist(), np.frombuffer(data, bool, n, 16 * n).tolist())

    for turn, more in enumerate([None, *others]):
        new = more and more.mapPartitions(partial(send, turn)).partitionBy(shards, int)
        rows = (dealt.union(new) if new else dealt).mapPartitions(partial(looked_up, turn)).groupByKey(shards).flatMap(added)
        (spark.createDataFrame(rows, "doc long, nats double, good boolean", verifySchema=False).groupBy("doc")
         .agg(F.min("nats").alias("_nats"), F.max("good").alias("_good")).write.mode("append").parquet(folder))
        if new:
            free_shuffle(new)


def language() -> Column:
    """The two or three letters that begin a language tag, or nothing: at most 26**3 + 26**2 + 1 values."""
    return F.regexp_extract(F.lower(F.coalesce("lang", F.lit(""))), r"^([a-z]{2,3})(?![a-z0-9])", 1)


def rated(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """Rates documents by how much a model of trusted text is surprised by them.

    Trusted are the documents that ``labels`` (``doc_id, quality, toxic``) calls good and not toxic in every row.
    Adds ``perplexity`` per byte, ``most``, the highest one that the language allows, and ``keep``; these replace
    columns of the same names. The limit is ``margin`` times the ``quantile`` of the language's trusted documents;
    a language without any takes the highest limit of the others, and without any trusted document all are kept.
    A text's average is taken together with ``PRIOR_BYTES`` bytes as usual in its language, so that a few odd
    words don't condemn a short text. Null and empty texts are kept.
    """
    trusted = (labels.groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("toxic").alias("t")).where("q = 1 and t = 0")
               .select(F.col("doc_id").cast("long"), F.lit(True).alias("good")))
    spark, key = docs.sparkSession, F.xxhash64("doc_id", "text")
    often = docs.select(F.col("text").cast("binary")).mapInArrow(_common, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(COMMON).collect()
    folder = work_path(spark, "quality", uuid.uuid4().hex)
    trusted.write.parquet(f"{folder}/trusted")
    trusted = spark.read.parquet(f"{folder}/trusted")
    # Only texts that may be trusted move to learn whether they are; both models read the same exchange.
    taken = spark.sparkContext.broadcast(taken_slots(trusted))
    texts = docs.select(F.col("doc_id").cast("long"), key.alias("doc"), slot().alias("slot"), F.col("text").cast("binary").alias("text"))
    moved = (texts.mapInArrow(_packed(taken), "doc_id long, doc long, packed binary")
             .join(trusted.hint("merge"), "doc_id", "left").select("doc", "packed", "good").rdd)
    model = spark.sparkContext.broadcast(spelling(moved, spark))

    def untaken(rows: Iterator[tuple]) -> Iterator[tuple]:
        bits = taken.value
        return ((doc, text, False) for doc, at, text in rows if not bits[at >> 3] >> (at & 7) & 1)

    def unpacked(rows: Iterator[tuple]) -> Iterator[tuple]:
        unpack = zstandard.ZstdDecompressor().decompress
        return ((doc, unpack(packed), good) for doc, packed, good in rows)

    others = [texts.where(F.col("slot") % TURNS == k).select("doc", "slot", "text").rdd.mapPartitions(untaken) for k in range(TURNS)]
    write_costs(moved.mapPartitions(unpacked), others, {r["word"]: r["n"] for r in often}, model, spark, f"{folder}/costs")
    lang, size = language(), F.coalesce(F.octet_length("text"), F.lit(0))
    rows = (docs.withColumns({"_doc": key, "_lang": lang, "_bytes": size})
            .join(spark.read.parquet(f"{folder}/costs").withColumnRenamed("doc", "_doc"), "_doc", "left").withColumn("_nats", F.coalesce("_nats", F.lit(0.0))))
    known = rows.where("_good").select("_lang", "_bytes", "_nats").checkpoint()
    usual = known.groupBy("_lang").agg((F.sum("_nats") / F.greatest(F.sum("_bytes"), F.lit(1))).alias("_usual"))
    everywhere = known.agg(F.sum("_nats") / F.greatest(F.sum("_bytes"), F.lit(1))).first()[0]
    prior = F.coalesce("_usual", F.lit(everywhere).cast("double"), F.lit(0.0))
    perplexity = F.exp((F.col("_nats") + PRIOR_BYTES * prior) / (F.col("_bytes") + PRIOR_BYTES))
    limits = (known.join(F.broadcast(usual), "_lang").groupBy("_lang", "_usual")
              .agg((F.percentile_approx(perplexity, quantile, 10_000) * margin).alias("_most")).checkpoint())
    highest = limits.agg(F.max("_most")).first()[0]
    return rows.join(F.broadcast(limits), "_lang", "left").withColumns({"perplexity": perplexity, "most": F.coalesce("_most", F.lit(highest).cast("double"))}).withColumn(
        "keep", F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(True)) | (F.col("_bytes") == 0)).drop(
        "_doc", "_lang", "_bytes", "_nats", "_good", "_usual", "_most")
