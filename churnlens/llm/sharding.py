"""Even shards by histogram sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import running_total

ROW_BYTES = 16
KEY_BITS = 63
PROBE_BITS = 9
ID_BITS = 27  # a multiple of the probe bits, so that a round ends where texts part


def sort_key() -> Column:
    """63-bit key: 36 bits of the text's hash, so that equal texts are neighbours, then 27 of the ``doc_id``'s."""
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - KEY_BITS + ID_BITS)
    return F.shiftleft(text, ID_BITS).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def row_bytes() -> Column:
    """Bytes a document takes in a shard: its text in UTF-8 (null: none) and a fixed head."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def splitters(rows: DataFrame, shards: int, tolerance: float, whole: float) -> list[int]:
    """Keys that cut ``rows`` (``key``, ``size``) into ranges of nearly equal size.

    Each round counts the exact bytes in equal steps of the key inside the ranges where splitters still lie,
    at most ``shards`` times 512 sums. A splitter is settled when the bytes below a step's edge are within
    ``tolerance`` of a shard of its aim, or when the step holds one row, one key, or copies of one text that weigh
    at most ``whole`` of a shard.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    open_at = {k: (0, 0) for k in range(1, shards)}  # splitter: the prefix that holds it, bytes below that
    shift, done = KEY_BITS, {}
    while open_at and total:
        shift -= PROBE_BITS
        inside = sorted({p for p, _ in open_at.values()})
        step = F.shiftright("key", shift)
        sums: dict[int, list[tuple[int, int, int]]] = {}
        near = rows.where(F.shiftright("key", shift + PROBE_BITS).isin(inside)) if shift + PROBE_BITS < KEY_BITS else rows
        for r in near.groupBy(step.alias("step")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect():
            sums.setdefault(r.step >> PROBE_BITS, []).append((r.step, r.size, r.n))
        for steps in sums.values():
            steps.sort()
        for k, (prefix, below) in list(open_at.items()):
            aim = total * k / shards
            for at, size, n in sums[prefix]:
                if below + size >= aim:
                    break
                below += size
            edge, off = (at, aim - below) if aim - below <= below + size - aim else (at + 1, below + size - aim)
            if off <= tolerance * total / shards or n == 1 or not shift or (shift == ID_BITS and size <= whole * total / shards):
                done[k] = edge << shift
                del open_at[k]
            else:
                open_at[k] = (at, below)
    return sorted(done.values())


def shard(docs: DataFrame, shards: int = 40, tolerance: float = 0.002, whole: float = 0.25) -> DataFrame:
    """Puts every document in one of ``shards`` shards of nearly equal bytes.

    Returns the documents with ``size`` (bytes), ``text_crc32`` (a null text counts as empty), ``shard`` and
    ``slot`` (place in the shard, from 0 without gaps); these replace columns of the same names. Equal texts
    share a shard unless they weigh more than ``whole`` of one together; a shard may be lighter or heavier by as much
    for their sake. Heavier groups are split where evenness needs it. A document
    larger than a shard leaves its neighbours smaller. Repeated rows are separate documents. An empty table
    gives an empty result.
    """
    narrow = docs.select(sort_key().alias("key"), row_bytes().alias("size")).checkpoint()
    cuts = splitters(narrow, shards, tolerance, whole)
    number = sum((F.when(F.col("_key") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    placed = docs.withColumns({
        "size": row_bytes(), "text_crc32": F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")),
        "_key": sort_key(), "_id": F.coalesce(F.col("doc_id").cast("string"), F.lit(""))}).withColumn("shard", number.cast("int"))
    return running_total(placed, "shard", ["_id", "_key", "text_crc32"], 1, "slot").drop("_key", "_id")


def write_shards(docs: DataFrame, path: str, shards: int = 40, files: int = 8) -> None:
    """Writes the shards as Parquet folders ``shard=N`` of about ``files`` files each, in one exchange."""
    placed = shard(docs, shards)
    (placed.repartition(shards * files, "shard", F.pmod("slot", F.lit(files)))
     .write.partitionBy("shard").parquet(path))
