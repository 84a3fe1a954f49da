"""Alignment of two tokenizers: where their tokens end together, and which tokens then stand for each other."""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import work_path

# What both tokenizers take for white space. In no token of either does white space follow another character, or one
# of these marks a letter of western scripts.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MARKS, LETTER = ".,;:!?", "a-zß-öø-ÿ"
UNIT = re.compile(f"[{SPACE}]*+(?:[^{SPACE}{MARKS}]++(?<=[{LETTER}])(?=[{MARKS}])|[^{SPACE}]++)|[{SPACE}]++")
CUT = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
BLOCK_CHARS = 1 << 19
LANE_UNITS = 128
MOST_UNITS = 300_000
# Byte-level vocabularies write bytes that don't print as the characters from U+0100 on.
BYTES = {256 + k: b for k, b in enumerate([*range(33), *range(127, 161), 173])}
# How such a tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Side:
    """Tokens of one tokenizer for each text unit met so far, in flat arrays."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.clear()

    def clear(self) -> None:
        self.ids, self.first, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, units: list[list[int]]) -> None:
        count = np.fromiter(map(len, units), np.int64, len(units))
        self.first = np.r_[self.first, len(self.ids) + np.cumsum(count) - count]
        self.count = np.r_[self.count, count]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(units), np.int32)]

    def spans(self, units: list[list[int]]) -> np.ndarray:
        """The bytes from the first unit's start to each unit's end."""
        upto = np.cumsum(np.fromiter(map(len, units), np.int64, len(units)))
        return np.r_[0, np.cumsum(self.sizes[np.fromiter(chain.from_iterable(units), np.int64)])][upto]

    def tokens(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of a row of units, and the number of tokens before each unit and after the last."""
        count = self.count[units]
        upto = np.r_[0, np.cumsum(count)]
        return self.ids[np.repeat(self.first[units] - upto[:-1], count) + np.arange(upto[-1])], upto


class Numbers(dict):
    """Numbers units in the order in which they are first asked for, and notes the ``new`` ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        self[unit] = n = len(self)
        self.new.append(unit)
        return n


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a SentencePiece one (B) and merges both token rows.

    Texts are encoded by units, a word with the white space before it or the marks behind it, since no token of
    either crosses there. Each different unit is encoded once per worker while they fit. A's file lists its merges
    in the order of their ids, so the ids serve as ranks for the faster ``tiktoken``.
    """

    def __init__(self, byte_level: str, sentence_piece: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_level, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["id"] for t in model["added_tokens"]}
        ranks = {bytes(BYTES.get(ord(c), ord(c) & 255) for c in name): i for name, i in model["model"]["vocab"].items() if i not in special}
        self.tokenizer = Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.processor = p = SentencePieceProcessor(model_file=sentence_piece)
        self.a = Side([piece for piece, _ in sorted(ranks.items(), key=lambda x: x[1])])
        self.b = Side([bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode()
                       for i in range(p.get_piece_size())])
        self.known = Numbers()
        self.odd = np.zeros(0, bool)

    def learn(self, units: list[str]) -> None:
        """Encodes new units. ``odd`` marks those that B's tokens don't spell; A's spell all."""
        a = list(map(self.tokenizer.encode_ordinary, units))
        b = [ids[2:] for ids in self.processor.encode(["\n" + u for u in units], num_threads=1)]  # less the blank that it adds, and the line end
        pieces, odd = self.b.pieces, np.zeros(len(units), bool)
        if b"".join(pieces[i] for ids in b for i in ids) != "".join(units).encode() or (self.b.spans(b) != self.a.spans(a)).any():
            odd = np.array([b"".join(map(pieces.__getitem__, ids)) != u.encode() for u, ids in zip(units, b)])
        self.odd = np.r_[self.odd, odd]
        self.a.add(a)
        self.b.add(b)

    def numbers(self, units: list[str]) -> np.ndarray:
        if len(self.known) > MOST_UNITS:
            self.known, self.odd = Numbers(), np.zeros(0, bool)
            self.a.clear()
            self.b.clear()
        found = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        if self.known.new:
            self.learn(self.known.new)
            self.known.new = []
        return found

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The units of some texts, where each text's end, and which texts have tokens that don't spell them."""
        rows = [UNIT.findall(t) for t in texts]
        units = self.numbers([u for row in rows for u in row])
        ends = np.cumsum([len(r) for r in rows])
        return units, ends, np.diff(np.r_[0, np.cumsum(self.odd[units])][np.r_[0, ends]]) > 0

    def merge(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Tokens and cuts of some texts that begin with white space.

        Returns the tokens of A and of B, from where to where each text's go in either, and for each cut the
        places of the two tokens that end there. Texts that their tokens don't spell have none.
        """
        units, ends, odd = self.read(texts)
        sizes = np.diff(ends, prepend=0)
        units, ends = units[~np.repeat(odd, sizes)], np.r_[0, np.cumsum(np.where(odd, 0, sizes))]
        (a, a_upto), (b, b_upto) = self.a.tokens(units), self.b.tokens(units)
        # Long texts are merged from several places at once: at a unit's start a token begins in both.
        lanes = np.union1d(np.arange(LANE_UNITS, len(units), LANE_UNITS), ends[ends > 0])
        a_cut, b_cut = lockstep(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]), a_upto[lanes], b_upto[lanes])
        return a, b, a_upto[ends], b_upto[ends], a_cut, b_cut


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of tokens that end together, in order.

    Each lane has a pointer into either row of token ends. One step compares all lanes: where both tokens end
    together there is a cut and both pointers advance, elsewhere the one whose token ends first. Lanes at their
    end leave the state. A lane stops where the next one starts.
    """
    i, j, stop = np.r_[0, a_stops][:-1], np.r_[0, b_stops][:-1], np.stack([a_stops, b_stops])
    cuts = []
    while True:
        going = (i < stop[0]) & (j < stop[1])
        if not going.all():
            i, j, stop = i[going], j[going], stop[:, going]
        if not len(i):
            break
        x, y = a_ends[i], b_ends[j]
        same = x == y
        cuts.append((i[same], j[same]))
        i, j = i + (x <= y), j + (y <= x)
    if not cuts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a_cut, b_cut = map(np.concatenate, zip(*cuts))
    return np.sort(a_cut), np.sort(b_cut)


@lru_cache(maxsize=2)
def aligner(byte_level: str, sentence_piece: str) -> Aligner:
    return Aligner(byte_level, sentence_piece)


def blocks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts with the blank that both tokenizers get in front, in groups of about half a million characters, with their numbers.

    A longer text comes in several pieces that end before white space. Null and empty texts are left out.
    """
    owners, held, size = [], [], 0
    for k, text in enumerate(texts):
        text, at = " " + text if text else "", 0
        while at < len(text):
            cut = CUT.search(text, at + BLOCK_CHARS) if len(text) - at > BLOCK_CHARS else None
            end = cut.start() if cut else len(text)
            owners.append(k)
            held.append(text[at:end])
            size, at = size + end - at, end
            if size >= BLOCK_CHARS:
                yield owners, held
                owners, held, size = [], [], 0
    if held:
        yield owners, held


def small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, so that few texts and results are held at once."""
    return (b.slice(k, rows) for b in batches for k in range(0, b.num_rows, rows))


def digits(ids: int) -> np.ndarray:
    """The decimal digits of the numbers below ``ids``, one row each, filled up with zero bytes."""
    width = len(str(ids))
    return np.frombuffer(b"".join(str(i).encode().ljust(width, b"\0") for i in range(ids)), np.uint8).reshape(ids, width)


def spelled(table: np.ndarray, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups between cuts as text, ``a1,a2|b1;a3|b2,b3;``, and for each token of A where its part of it begins."""
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_last[a_cut], b_last[b_cut] = True, True
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_place, b_place = np.arange(len(a)) + np.r_[0, b_cut + 1][a_group], np.arange(len(b)) + np.r_[a_cut + 1, len(a)][b_group]
    out = np.empty((len(a) + len(b), table.shape[1] + 1), np.uint8)
    out[a_place, :-1], out[b_place, :-1] = table[a], table[b]
    out[a_place, -1], out[b_place, -1] = np.where(a_last, ord("|"), ord(",")), np.where(b_last, ord(";"), ord(","))
    used = out != 0
    return out[used], np.r_[0, np.cumsum(used.sum(1))][np.r_[a_place, len(out)]]


def _vocabularies(byte_level: str | None, sentence_piece: str | None) -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    return byte_level or os.path.join(folder, "byte_bpe_50k.json"), sentence_piece or os.path.join(folder, "piece_bpe_32k.model")


def align(docs: DataFrame, byte_level: str | None = None, sentence_piece: str | None = None) -> DataFrame:
    """``doc_id``, the token ids ``a`` and ``b`` of each whole text, and ``a_cuts`` and ``b_cuts``, the tokens that end together.

    ``byte_level`` is a file of the ``tokenizers`` library and ``sentence_piece`` one of SentencePiece, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``. The first gets a blank
    before the text, which the second adds itself. Strings of special tokens are plain text. Null and empty texts,
    and those that either can't spell, have empty arrays. Repeated rows are aligned each.
    """
    files = _vocabularies(byte_level, sentence_piece)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(*files)
        for batch in small(batches):
            found: list[list[list]] = [[[np.zeros(0, np.int32)] for _ in range(batch.num_rows)] for _ in range(4)]
            size = np.zeros((2, batch.num_rows), np.int64)
            for owners, texts in blocks(spellable(model, batch["text"].to_pylist())):
                a, b, a_upto, b_upto, a_cut, b_cut = model.merge(texts)
                cut = np.searchsorted(a_cut, a_upto)
                for k, doc in enumerate(owners):
                    i, j, c = (slice(upto[k], upto[k + 1]) for upto in (a_upto, b_upto, cut))
                    parts = a[i], b[j], a_cut[c] - i.start + size[0, doc], b_cut[c] - j.start + size[1, doc]
                    for column, part in zip(found, parts):
                        column[doc].append(part)
                    size[:, doc] += len(a[i]), len(b[j])
            columns = [pa.array([np.concatenate(x).astype(np.int32) for x in column], pa.list_(pa.int32())) for column in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "a", "b", "a_cuts", "b_cuts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, a array<int>, b array<int>, a_cuts array<int>, b_cuts array<int>")


def spellable(model: Aligner, texts: list[str | None]) -> list[str | None]:
    """Leaves out long texts that come in several pieces and can't be spelled in one of them."""
    return [None if t and len(t) >= BLOCK_CHARS and any(model.read(piece)[-1].any() for _, piece in blocks([t])) else t for t in texts]


def matched(docs: DataFrame, byte_level: str, sentence_piece: str) -> DataFrame:
    """Per document the numbers of its tokens and links, the digest of its groups, and its ``links``.

    A link is A's id times 2**32 plus B's, as 8 bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(byte_level, sentence_piece)
        table = digits(max(len(model.a.pieces), len(model.b.pieces)))
        for batch in small(batches):
            sums, digests, links = np.zeros((batch.num_rows, 3), np.int64), {}, [b""] * batch.num_rows
            for owners, texts in blocks(spellable(model, batch["text"].to_pylist())):
                a, b, a_upto, b_upto, a_cut, b_cut = model.merge(texts)
                cut, link = np.searchsorted(a_cut, a_upto), a[a_cut].astype(np.int64) << 32 | b[b_cut]
                text, place = spelled(table, a, b, a_cut, b_cut)
                np.add.at(sums, owners, np.diff([a_upto, b_upto, cut]).T)
                for k, doc in enumerate(owners):
                    if cut[k] < cut[k + 1]:
                        if doc in digests:
                            digests[doc].update(b";")
                        digests.setdefault(doc, hashlib.sha256()).update(text[place[a_upto[k]]:place[a_upto[k + 1]] - 1].tobytes())
                        links[doc] += link[cut[k]:cut[k + 1]].tobytes()
            texts = [digests[k].hexdigest() if k in digests else "" for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, sums.T), pa.array(texts, pa.string()), pa.array(links, pa.binary())],
                                             ["doc_id", "n_a", "n_b", "n_links", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, links binary")


def link_array(column: pa.Array) -> np.ndarray:
    """The links of all rows of a batch."""
    return np.frombuffer(b"".join(x.as_py() for x in column), np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        link, n = np.unique(link_array(batch["links"]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(n)], ["link", "n"])


def report(docs: DataFrame, byte_level: str | None = None, sentence_piece: str | None = None) -> DataFrame:
    """How well the tokens of two vocabularies match in each document.

    A link joins two tokens that end together, and its count is how often all texts link the same two ids.
    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups between cuts and of links, ``n_best``
    (links with the highest count of their B token), ``count_sum`` over the links, and ``groups_sha256``, a digest
    of all groups. Texts without tokens (see :func:`align`) have zeros and an empty digest.

    Of two linked tokens the shorter is the end of the longer. So there are at most as many different links as
    both vocabularies have bytes, about half a million, and their counts fit on every machine.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "alignment", uuid.uuid4().hex)
    matched(docs, *_vocabularies(byte_level, sentence_piece)).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    counts = rows.select("links").mapInArrow(_counted, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toPandas().sort_values("link")
    link, n = counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    token = link & 0xFFFFFFFF
    highest = np.zeros(1 + int(token.max(initial=0)), np.int64)
    np.maximum.at(highest, token, n)
    shared = spark.sparkContext.broadcast((link, np.stack([n == highest[token], n], 1)))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, values = shared.value
        for batch in batches:
            upto = np.r_[0, np.cumsum(batch["n_links"].to_numpy())]
            found = np.r_[np.zeros((1, 2), np.int64), np.cumsum(values[np.searchsorted(link, link_array(batch["links"]))], 0)]
            best, total = np.diff(found[upto], axis=0).T
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_a", "n_b", "n_links", "n_links")), pa.array(best), pa.array(total), batch["groups_sha256"]],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return rows.mapInArrow(rated, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
