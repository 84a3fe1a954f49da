"""Token counts under a unigram vocabulary, without the tokens."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import word_blocks

MOST_WORDS = 1_000_000
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


class WordCounts(dict):
    """Number of pieces of each word (UTF-8) in its most probable segmentation, found once per worker while they fit."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.single = {p for p in scores if len(p) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = n = self.count(WORD_START + word.decode("utf-8", "replace"))
        return n

    def count(self, text: str) -> int:
        """Pieces on the best path through ``text``.

        The automaton yields the pieces that end at a character longest first, and only a better score replaces
        one found before, so of equal paths the one with the longer last piece wins, as in the tokenizer. A
        character that is no piece may stand alone at a penalty and counts as its UTF-8 bytes.
        """
        best, count = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        found = self.automaton.iter(text)
        hit = next(found, None)
        for end, char in enumerate(text, 1):
            while hit and hit[0] == end - 1:
                size, score = hit[1]
                if best[end - size] + score > best[end]:
                    best[end], count[end] = best[end - size] + score, count[end - size] + 1
                hit = next(found, None)
            if char not in self.single and best[end - 1] + self.unknown > best[end]:
                best[end], count[end] = best[end - 1] + self.unknown, count[end - 1] + len(char.encode("utf-8", "replace"))
        return count[-1]


def ranked_vocabulary(path: str) -> dict[str, float]:
    """The pieces of a SentencePiece file with log probabilities that fall with their rank by Zipf's law.

    For files that hold an order of pieces but no probabilities. Control, unknown and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    p = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
    total = math.log(sum(1 / k for k in range(1, len(plain) + 1)))
    return {p.id_to_piece(i): -math.log(k) - total for k, i in enumerate(plain, 1)}


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    return WordCounts(ranked_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the pieces of the most probable segmentation of each whole text.

    ``vocabulary`` is a SentencePiece file, by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    Texts are split at ASCII blanks, and each word begins with the word-start mark; pieces don't cross words.
    A null, empty or blank text has 0 tokens. Repeated rows are counted each; other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(path)
        for b in batches:
            n = [sum(sum(map(counts.__getitem__, words)) for words in word_blocks(t.as_py())) for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")
