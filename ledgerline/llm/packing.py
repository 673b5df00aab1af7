"""Packing tokenised documents into training sequences, in order and with little padding.

The documents of a partition form one stream of tokens. Dynamic programming
chooses where to cut it into sequences: a sequence shorter than full pays for
its padding, and a cut pays for what it severs, nothing between documents, a
little between sentences and more inside one. Sequences follow the order of the
documents, so nothing is shuffled and a long document simply spans several.

The best cut before a position is a minimum over a sliding window of earlier
cuts. It is kept as a monotone queue is, but for a whole block of positions in
one step: the minima from each position to the end of the oldest block, and
from the start of the newest block to each position.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ship_to_workers
from ..tables import read_table
from .token_alignment import byte_level_alphabet

LENGTH = 2048
END = 1
SENTENCE_CUT = 2.0
INNER_CUT = 8.0
#: Tokens that are cut into sequences at a time.
STREAM = 1 << 18
CACHED_WORDS = 1 << 20
ENCODED = 1 << 13
#: Longer words are left to the tokenizer itself.
LONG_WORD = 100
#: How the tokenizer splits words before it merges bytes.
UNIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: White space within words, on which implementations differ.
SEPARATORS = regex.compile(r"[\s\x1c-\x1f\x85\u180e\u200b]")


class WordTokens:
    """Token ids of texts as little-endian 32-bit numbers, remembering each word's ids.

    The tokenizer drops white space and never joins words across it, so a text's
    ids are its words' ids in a row. Words that its normaliser (composed
    characters, lower case) leaves as they are, or that just need lower-case
    ASCII, are encoded in bulk by a faster implementation of the same merges.
    All others go through the tokenizer itself.
    """

    def __init__(self, path: str):
        # Spark runs one task per core; threads of the tokenizer's own would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = _merges(path)
        self.known: dict[bytes, bytes] = {}
        #: Whether an id is a mark that ends sentences.
        self.ends_sentence = np.zeros(1 + max(self.tokenizer.get_vocab().values()), bool)
        for token, i in self.tokenizer.get_vocab().items():
            mark = token.removesuffix("</w>")
            self.ends_sentence[i] = bool(mark) and not mark.strip(".!?…")

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [t.encode().split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        plain, units, others = [], [], []
        for word in set().union(*split).difference(self.known):
            # Bytes count as letters only if they are ASCII ones.
            if word.isalpha() and len(word) <= LONG_WORD:
                plain.append(word)
                units.append(word.decode().lower() + " ")
                continue
            text = word.decode()
            lower = text.lower()
            if _is_normal(text, lower):
                plain.append(word)
                units.append(" ".join(UNIT.findall(lower)) + " ")
            else:
                others.append(word)
        self._encode_in_bulk(plain, units)
        for at in range(0, len(others), ENCODED):
            some = others[at : at + ENCODED]
            encodings = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(some, encodings, strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _encode_in_bulk(self, words: list[bytes], units: list[str]) -> None:
        """Remember the ids of ``words``, given as units that end with a space each; line breaks part the words."""
        line_break = self.merges.encode_single_token(b"\n")
        for at in range(0, len(words), ENCODED):
            ids = self.merges.encode_to_numpy("\n".join(units[at : at + ENCODED]) + "\n", disallowed_special=())
            ends = (4 * np.flatnonzero(ids == line_break)).tolist()
            found = ids.astype("<u4").tobytes()
            starts = [0, *(end + 4 for end in ends[:-1])]
            self.known.update((w, found[a:b]) for w, a, b in zip(words[at : at + ENCODED], starts, ends, strict=True))


def _is_normal(text: str, lower: str) -> bool:
    """Whether the tokenizer's normaliser turns a word into ``lower``, and :data:`UNIT` splits it as the tokenizer does."""
    # Lower-casing first could turn a word into one of the tokenizer's markers, such as <|endoftext|>.
    if len(text) > LONG_WORD or "<|" in text or SEPARATORS.search(text):
        return False
    return text.isascii() or (lower == text and unicodedata.is_normalized("NFC", text))


def _merges(path: str) -> tiktoken.Encoding:
    """The tokenizer's merges for units that end with a space, which stands for its mark of a word's end.

    A byte and the end mark come before all merges in the vocabulary, so the mark joins the last byte first.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = byte_level_alphabet()
    ranks = {}
    for token, i in content["model"]["vocab"].items():
        stem = token.removesuffix("</w>")
        ranks[bytes(map(letters.__getitem__, stem)) + (b" " if stem != token else b"")] = i
    return tiktoken.Encoding("merges", pat_str=r"\n|[^ \n]+ ", mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cuts(price: np.ndarray, length: int = LENGTH) -> list[int]:
    """Ends of the cheapest sequences that cover a stream, the last end being the stream's.

    ``price[i]`` is what a cut before token ``i`` costs; ``price[-1]`` belongs to
    the end. Sequences hold between a quarter of ``length`` and all of it, but
    for the last, which takes what is left and is not padded here.
    """
    n, block = len(price) - 1, length // 4
    blocks = -(-(n + 1) // block)
    # value[i]: cheapest cost up to a cut before i, plus i, so that padding becomes a difference of positions.
    value = np.full((blocks + 4) * block, np.inf)
    source = np.zeros(blocks * block, np.int64)
    value[4 * block] = 0.0
    price = np.concatenate((price, np.full(blocks * block - n - 1, np.inf)))
    index = np.arange(block)

    def first_minimum(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.minimum.accumulate(values)
        return low, np.maximum.accumulate(np.where(values <= low, index[: len(values)], 0))

    for b in range(blocks):
        at = b * block
        oldest = value[at : at + block]
        middle = value[at + block : at + 3 * block]
        newest = value[at + 3 * block : at + 4 * block]
        low, where = first_minimum(oldest[::-1])
        options = [(low[::-1], at - 4 * block + block - 1 - where[::-1])]
        m = int(middle.argmin())
        options.append((np.full(block, middle[m]), np.full(block, at - 3 * block + m)))
        low, where = first_minimum(newest)
        options.append((low, at - block + where))
        costs = np.stack([c for c, _ in options])
        best = costs.argmin(axis=0)
        position = at + index
        cost = costs[best, index] + length - position + price[at : at + block]
        target = value[at + 4 * block : at + 5 * block]
        np.minimum(target, cost + position, out=target)
        source[at : at + block] = np.stack([s for _, s in options])[best, index]
    # The last sequence is not padded: start it where the rest costs least.
    first = max(0, n - length)
    end = first + int((value[4 * block + first : 4 * block + n + 1] - np.arange(first, n + 1)).argmin()) if n > first else 0
    ends = [n] if end < n else []
    while end > 0:
        ends.append(end)
        end = int(source[end])
    return ends[::-1]


def _tail(start: int, end: int) -> list[int]:
    """Ends that cut a rest into powers of two, which need no padding."""
    ends = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        ends.append(start)
    return ends


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """The pieces of every document and where they lie in the packed sequences.

    A document is its text's token ids and an end token; a null text is just the
    end token. ``sequence_id`` is unique over all partitions, each of which packs
    its documents in their order; repeated rows are packed each. What is left at
    the end of a partition becomes sequences whose lengths are powers of two.
    ``ids`` holds the token ids of the piece, ``ids_crc32`` their checksum as
    little-endian 32-bit numbers.
    """
    ship_to_workers(docs.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _word_tokens(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, ids already placed, ids)
        size = 0

        def place(everything: bool) -> pd.DataFrame:
            nonlocal waiting, size, sequence
            stream = np.concatenate([ids for _, _, ids in waiting])
            bounds = np.concatenate(([0], np.cumsum([len(ids) for _, _, ids in waiting])))
            price = np.full(len(stream) + 1, INNER_CUT)
            price[1:][tokens.ends_sentence[stream]] = SENTENCE_CUT
            price[bounds] = 0.0
            ends = cuts(price, length)
            last = ends[-2] if len(ends) > 1 else 0
            if everything:
                ends = [*ends[:-1], *_tail(last, len(stream))]
            else:
                ends = ends[:-1]
            final = ends[-1] if ends else 0
            starts = np.array([0, *ends[:-1]], np.int64)
            edges = np.unique(np.concatenate((bounds[bounds < final], starts)))
            stops = np.append(edges[1:], final)
            doc = np.searchsorted(bounds, edges, side="right") - 1
            inside = np.searchsorted(starts, edges, side="right") - 1
            done = np.array([d for _, d, _ in waiting], np.int64)
            found = pd.DataFrame(
                {
                    "doc_id": [waiting[d][0] for d in doc],
                    "start": edges - bounds[doc] + done[doc],
                    "length": stops - edges,
                    "sequence_id": sequence + inside,
                    "offset": edges - starts[inside],
                    "doc_tokens": (done + np.diff(bounds))[doc],
                }
            )
            pieces = [stream[a:b] for a, b in zip(edges, stops, strict=True)]
            found["ids_crc32"] = [zlib.crc32(ids.tobytes()) for ids in pieces]
            if with_ids:
                found["ids"] = pieces
            sequence += len(ends)
            keep = int(np.searchsorted(bounds, final, side="right")) - 1
            cut = final - bounds[min(keep, len(waiting))]
            waiting = [(i, d + (cut if k == 0 else 0), ids[cut if k == 0 else 0 :]) for k, (i, d, ids) in enumerate(waiting[keep:])]
            size = len(stream) - final
            return found

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], tokens(batch["text"].tolist()), strict=True):
                ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(END))
                waiting.append((doc_id, 0, ids))
                size += len(ids)
                if size >= STREAM:
                    yield place(everything=False)
        if waiting:
            yield place(everything=True)

    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    columns = "doc_id string, start bigint, length bigint, sequence_id bigint, offset bigint, doc_tokens bigint, ids_crc32 bigint"
    columns += ", ids array<int>" if with_ids else ""
    return rows.mapInPandas(read, columns).withColumn("doc_id", F.col("doc_id").cast("bigint"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 2048 tokens.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    return pack(read_table(spark, folder, "documents"), default_tokenizer(), with_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
