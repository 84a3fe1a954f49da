import hashlib
import os
from collections import Counter

import pytest

from churnlens.llm import alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog.\nIt's 12 o'clock, isn't it?", "the the the", None, "", " ", "  two  blanks\t\ttabs\r\n\r\nlines ",
    "▁ marks a word start", "<|endoftext|> and <s> are plain text </s>", "漢字かな交じり文　全角 空白", "naïve café — ﬁne x", "a\x1cb \x1c c\x1f",
    "x", "the the the", "émoji 👩‍👩‍👧 done\x00", "unbroken" * 300,
]


def expected(texts):
    """Plain version: whole texts, sets of end offsets."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printable)}

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode()

    rows = []
    for text in texts:
        a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        pieces = [[bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids], [piece(i) for i in b_ids]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in pieces):
            rows.append(([], [], []))
            continue
        ends = [{sum(map(len, p[:k + 1])): k for k in range(len(p))} for p in pieces]
        rows.append((a_ids, b_ids, [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]))
    links = Counter((a[i], b[j]) for a, b, cuts in rows for i, j in cuts)
    best = Counter()
    for (_, y), n in links.items():
        best[y] = max(best[y], n)
    out = []
    for a_ids, b_ids, cuts in rows:
        groups, i, j = [], 0, 0
        for x, y in cuts:
            groups.append(",".join(map(str, a_ids[i:x + 1])) + "|" + ",".join(map(str, b_ids[j:y + 1])))
            i, j = x + 1, y + 1
        counts = [(links[a_ids[x], b_ids[y]], best[b_ids[y]]) for x, y in cuts]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((len(a_ids), len(b_ids), len(cuts), len(cuts), sum(n == most for n, most in counts), sum(n for n, _ in counts), digest))
    return rows, out


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_equals_whole_texts_read_plainly(spark, docs, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    monkeypatch.setattr(alignment, "LANE_UNITS", 2)
    rows, digests = expected(TEXTS)
    model = alignment.aligner(*alignment._vocabularies(None, None))
    for text, (a, b, cuts) in zip(TEXTS, rows):
        found = [(a_ids, b_ids, x, y) for _, part in alignment.blocks(alignment.spellable(model, [text])) for a_ids, b_ids, _, _, x, y in [model.merge(part)]]
        assert [i for f in found for i in f[0].tolist()] == a
        assert [i for f in found for i in f[1].tolist()] == b
        assert sum(len(f[2]) for f in found) == len(cuts)
    frame = docs(list(enumerate(TEXTS)))
    got = {r[0]: tuple(r[1:]) for r in alignment.report(frame).collect()}
    assert [got[k] for k in range(len(TEXTS))] == digests


def test_arrays_of_tokens_and_cuts(docs):
    rows, _ = expected(TEXTS)
    got = {r["doc_id"]: r for r in alignment.align(docs(list(enumerate(TEXTS)))).collect()}
    for k, (a, b, cuts) in enumerate(rows):
        assert (got[k]["a"], got[k]["b"], list(zip(got[k]["a_cuts"], got[k]["b_cuts"]))) == (a, b, cuts)


def test_empty_table(docs):
    assert alignment.report(docs([])).count() == 0
    assert alignment.report(docs([(1, None), (None, "a")])).count() == 2
