"""Best-fit packing of tokenized documents into training sequences."""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import byte_blocks, running_total

MOST_WORDS = 500_000
BLOCK_BYTES = 1 << 21
# Byte-level vocabularies write bytes that don't print as the characters from U+0100 on.
BYTE_NAMES = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
IS_BLANK, IS_MARK, IS_LETTER, IS_LATIN = (np.isin(np.arange(256), list(b)) for b in (
    b"\t\n\v\f\r ",
    b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~",  # not the apostrophe, which may begin a token, nor what special tokens hold
    bytes(range(97, 123)),
    bytes({*range(128, 192)} - {0x97, 0xB7})))  # after 0xC3, a letter of Latin-1


@lru_cache(maxsize=2)
def loaded(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, kept for the words met last.

    The tokenizer lower-cases, and parts marks from letters before it looks for tokens. Doing both first leaves
    far fewer different words and the same ids.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = loaded(path)
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MOST_WORDS // 2:  # words not met again until the next time are forgotten
            self.older = dict(self)
            self.clear()
        packed = self.older.pop(word, None)
        if packed is None:
            ids = self.tokenized(word)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = packed
        return packed

    def tokenized(self, word: bytes) -> list[int]:
        if word.isalpha() and word.islower():  # ASCII
            return [t.id for t in self.tokenizer.model.tokenize(word.decode())]
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            # Only letters: the steps before the model leave them whole and rename their bytes.
            return [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(BYTE_NAMES))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text. Every different word of all the texts is looked up once."""
        # Special tokens keep their case.
        b = np.frombuffer(b" ".join([b" ", *(t if b"<|" in t else t.lower() for t in texts)]), np.uint8)
        full = ~IS_BLANK[b]
        begins = full & np.r_[False, ~full[:-1]]
        marks = np.flatnonzero(IS_MARK[b])
        last = b[marks - 1]
        begins[marks[IS_LETTER[last] | IS_LATIN[last] & (b[marks - 2] == 0xC3)]] = True
        letters, starts = b[full], np.flatnonzero(begins[full])
        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.r_[starts, len(letters)].astype(np.int32)), pa.py_buffer(letters)]).dictionary_encode()
        known = [self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)]
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        word = words.indices.to_numpy()
        upto = np.r_[0, np.cumsum(size[word])]
        place = np.repeat((np.cumsum(size) - size)[word] - upto[:-1], size[word]) + np.arange(upto[-1])
        ids = np.frombuffer(b"".join(known), "<u4")[place]
        cuts = upto[np.searchsorted(np.flatnonzero(begins), np.cumsum([2, *(len(t) + 1 for t in texts)]))]
        return [ids[a:b].tobytes() for a, b in pairwise(cuts)]


def encoded(texts: Iterable[str | None], ids: WordIds) -> Iterator[tuple[bytes, bool]]:
    """The ids of texts in blocks, each with whether its text ends there. Short texts are encoded together."""
    held, ends, size = [], [], 0
    for text in texts:
        blocks = [data for _, data in byte_blocks(text, BLOCK_BYTES)] or [b""]
        for k, data in enumerate(blocks, 1):
            held.append(data)
            ends.append(k == len(blocks))
            size += len(data)
            if size >= BLOCK_BYTES:
                yield from zip(ids.encode(held), ends)
                held, ends, size = [], [], 0
    yield from zip(ids.encode(held), ends)


def cut_tokens(texts: Iterable[str | None], ids: WordIds, capacity: int, end_id: int) -> Iterator[list[bytes]]:
    """For each text its ids and ``end_id``, in pieces of ``capacity``; only the last may be shorter."""
    held, size = [], 4 * capacity
    for data, ends in encoded(texts, ids):
        held.append(data)
        if ends:
            whole, held = b"".join([*held, end_id.to_bytes(4, "little")]), []
            yield [whole[at:at + size] for at in range(0, len(whole), size)]


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece of each document: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(tokenizer)  # for this task alone: workers live on, and later stages need their memory
        for b in batches:
            rows = []
            texts = (text.as_py() for text in b["text"])
            for doc_id, cut in zip(b["doc_id"].to_pylist(), cut_tokens(texts, ids, capacity, end_id)):
                rows += [(doc_id, k, k * capacity, len(p) // 4, zlib.crc32(p), p if with_ids else None) for k, p in enumerate(cut)]
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[:len(names)], kinds)], names)
        pa.default_memory_pool().release_unused()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which gaps the pieces of each length go to, longest first.

    Pieces of one length, and sequences with equal gaps, are interchangeable, so each round matches a whole
    length: its pieces sweep up the sorted gaps from the smallest that holds one, each gap taking as many as fit,
    and in order of their ranks; what is left opens new sequences. Then the gaps are updated. Every round ends
    within one range of sequences, so there are at most a few rows per length.

    A row ``(length, first_rank, pieces, each, first_sequence, offset)`` sends that many pieces, ``each`` to a
    sequence, to the free place at ``offset``.
    """
    gaps: list[int] = []
    free: dict[int, list[tuple[int, int]]] = {}
    moves, opened = [], 0

    def put(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in free:
                insort(gaps, gap)
            free.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(gaps, length)
            if k == len(gaps):
                n = -(-left // (capacity // length))
                put(capacity, opened, n)
                opened += n
                continue
            gap = gaps[k]
            first, n = free[gap].pop()
            if not free[gap]:
                del free[gap], gaps[k]
            each = gap // length
            full = min(n, left // each)
            for used, fill in ((full, each), (int(n > full), left - full * each)):
                fill = min(fill, each)
                if used and fill:
                    moves.append((length, rank, used * fill, fill, first, capacity - gap))
                    put(gap - fill * length, first, used)
                    first, n, rank, left = first + used, n - used, rank + used * fill, left - used * fill
            put(gap, first, n)
    return moves


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1,
         with_ids: bool = False) -> DataFrame:
    """Packs all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``tokenizer`` is a file of the ``tokenizers`` library that drops white space and case; by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``. A document is its ids and ``end_id``; one longer than
    ``capacity`` is cut, and no other. Returns per piece ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, with ``with_ids`` the ``ids`` (little-endian 32-bit), and its ``sequence_id`` and ``offset``.

    Spark counts the pieces of each length, at most ``capacity`` sums; these alone decide how many pieces go
    where. Each piece then finds its own place by its rank among those of its length. A null or empty text is
    the end id alone. Repeated rows are packed each. Other columns are ignored; an empty table packs to nothing.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pieces(docs, path, capacity, end_id, with_ids).checkpoint()
    moves = best_fit({r.length: r["count"] for r in rows.groupBy("length").count().collect()}, capacity)
    plan = docs.sparkSession.createDataFrame(moves, "_length long, _first long, _n long, _each long, _sequence long, _offset long")
    ranked = running_total(rows.withColumn("_id", F.coalesce("doc_id", F.lit(-1))), "length", ["_id", "piece", "ids_crc32"], 1, "_rank").drop("_id")
    step = F.col("_rank") - F.col("_first")
    # The plan has a few rows for each of at most ``capacity`` lengths.
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (step >= 0) & (step < F.col("_n")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(step / F.col("_each")))
            .withColumn("offset", F.col("_offset") + step % F.col("_each") * F.col("length"))
            .select(*rows.columns, "sequence_id", "offset"))
