"""How five text filters interact: what each removes, repeats or would remove alone, in every order of use."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import word_blocks

FILTERS = "ABCDE"  # short text, repeated words, capitals, odd marks, copy of an earlier text; bit k of a mask is filter k
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
BUCKET_SLOTS = 1 << 15
DOCS_PER_BUCKET = 2048
MOST_BUCKETS = 1 << 16
LAST = (1 << 63) - 1


def text_mask(text: str) -> int:
    """The filters A to D that a text fails.

    A: under 200 words. B: fewer than half of its words are different. C: over 2 % of its characters are A to Z.
    D: it holds one of ``#$%&*|``.
    """
    words, different, data = 0, set(), text.encode("utf-8", "surrogatepass")
    for block in word_blocks(text):
        words += len(block)
        different.update(block)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (words < 200, 100 * len(different) < 50 * words, 100 * capitals > 2 * len(text), len(data.translate(None, MARKS)) < len(data))
    return sum(fail << k for k, fail in enumerate(fails))


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        masks = pa.array([text_mask(t.as_py()) for t in b["text"]], pa.int32())
        yield pa.RecordBatch.from_arrays([b["id"], b["part"], b["hash"], masks], ["id", "part", "hash", "mask"])


def slots(buckets: int) -> tuple[Column, Column, Column]:
    """A text's bucket of the sketch and its two counters there, one in each half."""
    h, half = F.col("hash"), BUCKET_SLOTS // 2
    return F.pmod(h, F.lit(buckets)), F.pmod(F.shiftright(h, 20), F.lit(half)), F.pmod(F.shiftright(h, 40), F.lit(half)) + half


def repeated_slots(hashes: DataFrame, buckets: int) -> DataFrame:
    """Counting Bloom sketch of all texts: per bucket a bitmap of the counters that two or more texts touched.

    Every task counts its own texts and the counts are added up. Only counters above 1 are kept, as bits.
    """
    bucket, one, two = slots(buckets)
    return (hashes.select(bucket.alias("bucket"), F.explode(F.array(one, two)).alias("slot"))
            .groupBy("bucket", "slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .groupBy("bucket").agg(F.bitmap_construct_agg("slot").alias("bits")))


def is_set(slot: Column) -> Column:
    byte = F.conv(F.hex(F.substr("bits", (F.floor(slot / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (slot % 8).cast("int")) == 1


def masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, part, mask, good, toxic`` of every document; ``mask`` has a bit for each filter that its whole text fails.

    A text fails E if a smaller ``doc_id`` has the same text. A sketch of all texts clears most that occur once.
    The others are grouped by their full text, and each group's smallest id passes. The sketch has 16 counters
    for each document, up to 2**16 buckets of 4 KB; beyond some 10**9 documents it clears fewer texts, with the
    same results.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"),
                        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))
    rows = known.mapInArrow(_masked, "id long, part string, hash long, mask int").checkpoint()
    buckets = min(max(rows.count() // DOCS_PER_BUCKET, 1), MOST_BUCKETS)
    sketch = F.broadcast(repeated_slots(rows, buckets).checkpoint())  # at most 2**16 bitmaps of 4 KB
    bucket, one, two = slots(buckets)

    def possible_copies(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", bucket).join(sketch, "bucket").where(is_set(one) & is_set(two)).drop("bucket", "bits")

    firsts = possible_copies(known.select("id", "hash", "text")).groupBy("text").agg(F.min("id").alias("id")).select("id", F.xxhash64("text").alias("hash"))
    copies = possible_copies(rows.select("id", "hash")).join(firsts, ["id", "hash"], "left_anti").distinct().withColumn("copy", F.lit(COPY))
    rated = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    none = F.lit(False)
    return (rows.join(copies, ["id", "hash"], "left").join(rated, "id", "left")
            .select("id", "part", F.col("mask").bitwiseOR(F.coalesce("copy", F.lit(0))).alias("mask"),
                    F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic")))


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each ``part`` (source), order of the five filters and step: how many documents that step keeps and removes.

    ``redundant`` fail the step's filter but are gone already, ``unique_fails`` fail it alone, ``good_lost`` and
    ``toxic_lost`` are removed here and labelled so, and ``shapley`` sums what the filter removes over all 120 orders.

    Null texts are empty, a null source is the part ``''``, and a null ``doc_id`` counts as the largest. Rows that
    repeat an id are all counted, and aren't copies of each other. Without documents there are no rows. Other
    columns are ignored, and so are labels of unknown documents.

    A document matters only by its mask, so the texts' 32 masks are counted by part and labels, and all steps
    are sums over these counts.
    """
    n, mask, bit, before = F.col("n"), F.col("mask"), F.col("bit"), F.col("before")
    counts = masks(docs, labels).groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    spark, whole = docs.sparkSession, (1 << len(FILTERS)) - 1
    steps = [(1 << k, gone) for k in range(len(FILTERS)) for gone in range(whole + 1) if not gone >> k & 1]
    orders = [("".join(order), i + 1, 1 << FILTERS.index(f), sum(1 << FILTERS.index(x) for x in order[:i]))
              for order in permutations(FILTERS) for i, f in enumerate(order)]
    fails, reached = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(before) == 0
    share = F.lit(len(orders) // len(FILTERS)) / F.bit_count("mask")  # each filter that a text fails comes first equally often

    def total(condition: Column, value: Column = n) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    pairs = F.array(*(F.struct(F.lit(b).alias("bit"), F.lit(g).alias("before")) for b, g in steps))
    sums = counts.select("*", F.inline(pairs)).groupBy("part", "bit", "before").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"), total(~reached & fails).alias("redundant"),
        total(mask == bit).alias("unique_fails"), total(reached & fails & F.col("good")).alias("good_lost"),
        total(reached & fails & F.col("toxic")).alias("toxic_lost"), total(fails, n * share).alias("shapley"))
    table = spark.createDataFrame(orders, "filter_order string, step int, bit int, before int")
    return sums.join(F.broadcast(table), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
