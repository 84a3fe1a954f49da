"""Removal of passages that repeat across documents, by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import byte_blocks

GEAR = np.random.default_rng(7).integers(1 << 32, size=256, dtype=np.uint32)
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
GEAR[IS_BLANK] = GEAR[32]
RADIUS = 3
REPEAT_WORDS = 16
LEAST_WORDS = 24
LENGTH_BITS = 24


def chunk_starts(data: bytes) -> np.ndarray:
    """Where the chunks of some UTF-8 text begin: word starts whose rolling hash is the lowest nearby.

    The gear hash of the 16 bytes before a word start decides: it must be below those of the 3 words before and
    of the 3 after. So equal passages have equal chunks but for a few words at their ends, wherever they stand.
    A character of a script written without blanks counts as a word. Where one to three words repeat over and
    over, hashes are tied; there a chunk begins with the repetition, after every 16 words of it, and at its end.
    """
    b = np.frombuffer(data, np.uint8)
    blank = IS_BLANK[b]
    word = ~blank & np.r_[True, blank[:-1]] | (b >= 0xE3)
    word[0] = False
    at = np.flatnonzero(word)
    h = GEAR[b]
    for k in (1, 2, 4, 8):
        h[k:] += h[:-k] << np.uint32(k)
    v = np.pad(h[at - 1].astype(np.int64), RADIUS, constant_values=1 << 32)
    n, low = len(at), np.ones(len(at), bool)
    for k in range(1, RADIUS + 1):
        low &= (v[RADIUS:RADIUS + n] < v[RADIUS - k:RADIUS - k + n]) & (v[RADIUS:RADIUS + n] <= v[RADIUS + k:RADIUS + k + n])
    tied = np.zeros(n, bool)
    for k in range(1, RADIUS + 1):
        tied[k:] |= v[RADIUS + k:RADIUS + n] == v[RADIUS:RADIUS + n - k] if n > k else False
    begins, ends = tied & ~np.r_[False, tied[:-1]][:n], tied & ~np.r_[tied[1:], False][:n]
    place = np.arange(n) - np.maximum.accumulate(np.where(begins, np.arange(n), 0)) if n else np.arange(0)
    low = np.where(tied, (place % REPEAT_WORDS == 0) | ends, low)
    return np.r_[0, at[low]]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        docs, places, digests = [], [], []
        for doc, text in zip(b["doc"].to_pylist(), b["text"]):
            for at, data in byte_blocks(text.as_py()):
                start = chunk_starts(data)
                end = np.r_[start[1:], len(data)]
                docs.append(np.full(len(start), doc))
                places.append((start + at) << LENGTH_BITS | (end - start))
                digests += [xxhash.xxh3_64_intdigest(data[s:e].rstrip()) for s, e in zip(start.tolist(), end.tolist())]
            if len(digests) > 200_000:
                yield _batch(docs, places, digests)
                docs, places, digests = [], [], []
        if digests:
            yield _batch(docs, places, digests)


def _batch(docs: list, places: list, digests: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(docs)), pa.array(np.concatenate(places)), pa.array(np.array(digests, np.uint64).view(np.int64))],
        ["doc", "place", "digest"])


def cut(text: str, places: list[int], least_words: int) -> tuple[str, int]:
    """The text without its runs of repeated chunks of ``least_words`` or more, and the number of words gone."""
    data, kept, at, gone = text.encode("utf-8", "surrogatepass"), [], 0, 0
    places = sorted(places)
    starts = [p >> LENGTH_BITS for p in places]
    ends = [s + (p & (1 << LENGTH_BITS) - 1) for s, p in zip(starts, places)]
    k = 0
    while k < len(places):
        first = k
        while k + 1 < len(places) and starts[k + 1] == ends[k]:
            k += 1
        passage = data[starts[first]:ends[k]]
        words = max(len(passage.split()), sum(c >= 0xE3 for c in passage))
        if words >= least_words:
            kept.append(data[at:starts[first]])
            at, gone = ends[k], gone + words
        k += 1
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass"), gone


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Cuts passages that other documents hold too out of all documents but one.

    Texts fall into chunks of about 7 words at places that their content decides. A chunk that several documents
    hold belongs to the one with the smallest key (a hash of ``doc_id`` and text). In the others, unbroken runs
    of such chunks with ``least_words`` or more are cut. The few words at a passage's ends that share a chunk
    with its surroundings stay. With 24 words, shared passages of over 50 words are cut but for
    about 1 in 400 at 51 words; none under 24 words is.

    Returns all columns; ``text`` is the rest, ``n_chars``, if there, its length, and ``removed_words`` is
    added. Null and empty texts stay as they are; a text wholly held by others becomes empty. Rows alike in
    ``doc_id`` and text count as one document and are treated alike. A repeat within one document stays.
    """
    keyed = docs.select(document_key().alias("doc"), "text").where("text <> ''")
    chunks = keyed.mapInArrow(_chunks, "doc long, place long, digest long")
    owners = (chunks.groupBy("digest").agg(F.min("doc").alias("owner"), F.max("doc").alias("_last"))
              .where("owner <> _last").drop("_last"))
    spans = (chunks.join(owners, "digest").where("doc <> owner").groupBy("doc")
             .agg(F.collect_set("place").alias("_places")).withColumnRenamed("doc", "_doc"))

    @F.pandas_udf("text string, removed_words int")
    def without(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if p is None else cut(t, p.tolist(), least_words) for t, p in zip(text, places)]
        return pd.DataFrame(rows, columns=["text", "removed_words"])

    joined = docs.withColumn("_doc", document_key()).join(spans, "_doc", "left")
    out = joined.withColumn("_cut", without("text", "_places")).withColumns(
        {"text": F.col("_cut.text"), "removed_words": F.col("_cut.removed_words")})
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.drop("_doc", "_places", "_cut")
