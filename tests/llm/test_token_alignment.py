"""Token alignment against a plain version that encodes whole texts with both tokenizers."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment

# All texts are made up for these tests; they look for places where words don't stand alone.
TEXTS = [
    "The quick brown fox doesn't jump 1234567 times.",
    "The quick brown fox doesn't jump 1234567 times.",
    "  two  spaces\n\n  and lines \t tabs  ",
    " ",
    "\n",
    "naïve café — 東京タワー 🦊🦊 Ω≈ç√",
    "text with <|endoftext|> and <s> inside <0x41>",
    "a ▁ piece mark changes the text",
    "odd \x1c separators \x1d\x1e here\x1f !\x1c!",
    "no　break spaces   and\r\nreturns",
    "x" * 3000 + " " + "long " * 3000,
    "",
    None,
]


def spans(tokens):
    end = 0
    for token in tokens:
        yield end, (end := end + len(token))


def plain(texts, left, right):
    letters, counts, found = token_alignment.byte_level_alphabet(), Counter(), []
    for text in texts:
        whole = f" {text}".encode() if text else b""
        a = left.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in left.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(right.id_to_piece, b))]
        if not whole or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        a_spans, b_spans = [*spans(a_bytes)], [*spans(b_bytes)]
        common = {e for _, e in a_spans} & {e for _, e in b_spans}
        links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e] if len(a) < 2000 else None
        groups = []
        for ids, places in ((a, a_spans), (b, b_spans)):
            groups.append([[]])
            for i, (_, end) in zip(ids, places):
                groups[-1][-1].append(str(i))
                if end in common:
                    groups[-1].append([])
        text = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in zip(*groups) if x)
        if links is None:  # long texts of single-token words
            links = [(int(x), int(y)) for g in text.split(";") for x in g.split("|")[0].split(",") for y in g.split("|")[1].split(",")]
        found.append((len(a), len(b), len(common), links, text))
        counts.update(set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for i, x in enumerate(found):
        if x is None:
            yield i, 0, 0, 0, 0, 0, 0, "", ""
        else:
            links = x[3]
            ranked = sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)
            yield i, *x[:3], len(links), *ranked, hashlib.sha256(x[4].encode()).hexdigest(), x[4]


@pytest.mark.parametrize("known", [token_alignment.KNOWN_PAIRS, 2])
def test_alignment_equals_whole_texts(spark, monkeypatch, known):
    """With few known pairs most counts come from the join."""
    monkeypatch.setattr(token_alignment, "KNOWN_PAIRS", known)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    left, right = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True
    texts = [t if t is None or not t.startswith("xxx") else "long " * 3000 for t in TEXTS]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, row int, groups string")
    got = token_alignment.align(docs.repartition(3), *files)
    assert sorted(map(tuple, got.collect())) == sorted(plain(texts, left, right))


def test_odd_rows(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.align(empty, *files).collect() == []
    docs = spark.createDataFrame([(None, "x" * 300_000), (None, "x" * 300_000)], "doc_id bigint, text string")
    first, second = token_alignment.align(docs, *files, with_groups=False).collect()
    assert first == second and first["n_a"] > 0 and first["doc_id"] is None
