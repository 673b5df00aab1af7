"""How the tokens of two tokenizers line up, and which pairs of them belong together across a corpus.

Both tokenizers cut the same bytes. Wherever both end a token, a group ends; inside a
group every token is linked with those of the other side whose bytes it overlaps.

Most groups are one token on each side with the same bytes. For these a fixed array
gives the partner, so documents that hold them are counted in a vector as long as the
vocabulary. Only pairs from irregular groups are counted by a shuffle.

Neither tokenizer joins a word with the space after it. So a text is cut there, each
distinct word is encoded and aligned once per task, and texts are put together from it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import ship_to_workers
from ..tables import cut_lineage, read_table, scratch_dir

#: How byte-level vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = re.compile(r"(?<=\S) (?!\Z)")
#: Python counts these as white space, the tokenizers' patterns don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
CACHED_WORDS = 1 << 18
#: Characters of text that a task aligns at a time; a longer text is aligned on its own.
TEXT = 1 << 21
#: Frequent pairs that every task knows; all others are looked up by a join.
KNOWN_PAIRS = 1 << 18
#: Pairs that a task counts before it hands them on.
WAITING = 1 << 21


def byte_level_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: A word's groups as text, its links as pairs of 32-bit ids, and how many tokens it has on the left.
Aligned = tuple[str, bytes, int]


def _numbers(size: int, *ends: str) -> np.ndarray:
    """Every id as text, once with each of the given characters after it."""
    return np.array([[f"{i}{end}" for i in range(size)] for end in ends], object)


class Aligner:
    """Aligns texts in a byte-level vocabulary (``left``) and a piece vocabulary with byte fallback (``right``)."""

    def __init__(self, left: str, right: str):
        with open(left, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_level_alphabet()
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(map(letters.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.left = tiktoken.Encoding("left", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        size = max(ranks.values()) + 1
        self.left_lengths = np.zeros(size, np.int64)
        self.left_lengths[[*ranks.values()]] = [*map(len, ranks)]
        self.left_texts = _numbers(size, ",", "|")
        self.right = SentencePieceProcessor(model_file=right)
        size = self.right.get_piece_size()
        pieces = [self.right.id_to_piece(i) for i in range(size)]
        byte = [self.right.is_byte(i) for i in range(size)]
        contents = [bytes([int(p[1:-1], 16)]) if b else p.replace("▁", " ").encode() for p, b in zip(pieces, byte, strict=True)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{right} has pieces that go on after a space, so words can't be encoded on their own")
        self.right_bytes = contents
        self.right_lengths = np.array([*map(len, contents)])
        self.right_texts = _numbers(size, ",", ";", "\n")
        by_bytes = {b: i for i, b in reversed([*enumerate(contents)]) if not self.right.is_control(i)}
        #: For each left id the right id with the same bytes, or -1.
        self.partner = np.full(max(ranks.values()) + 1, -1, np.int64)
        for token, i in ranks.items():
            self.partner[i] = by_bytes.get(token, -1)
        self.known: dict[str, Aligned | None] = {}

    def _align(self, words: list[str]) -> list[Aligned | None]:
        """Each word's groups and links, as it stands after a space; None if its tokens don't give back its bytes."""
        joined = " ".join(words)
        whole = f" {joined}".encode()
        left = np.array(self.left.encode_ordinary(f" {joined}"))
        right = np.array([*chain.from_iterable(self.right.encode(words, num_threads=1))])
        if b"".join([self.right_bytes[i] for i in right]) != whole:
            return [None] if len(words) == 1 else [self._align([w])[0] for w in words]
        # Marks on the bytes: 1 and 2 where a token ends on either side, 4 where a word ends.
        marks = np.zeros(len(whole) + 1, np.uint8)
        left_ends, right_ends = self.left_lengths[left].cumsum(), self.right_lengths[right].cumsum()
        marks[left_ends] += 1
        marks[right_ends] += 2
        marks[np.cumsum([len(w.encode()) + 1 for w in words])] += 4
        # Between two marks lies the overlap of one linked pair.
        kinds = marks[np.flatnonzero(marks)]
        on_left, on_right = kinds & 1, kinds >> 1 & 1
        links = np.stack((left[on_left.cumsum() - on_left], right[on_right.cumsum() - on_right]), axis=1).astype("<u4").tobytes()
        link_ends = (8 * (np.flatnonzero(kinds & 4) + 1)).tolist()
        # A group's left ids come before its right ids.
        left_kinds, right_kinds = marks[left_ends], marks[right_ends]
        left_closes, right_closes = left_kinds >> 1 & 1, right_kinds & 1
        left_before, right_before = (np.append(0, np.flatnonzero(x) + 1) for x in (left_closes, right_closes))
        texts = np.empty(len(left) + len(right), object)
        texts[np.arange(len(left)) + right_before[left_closes.cumsum() - left_closes]] = self.left_texts[left_closes, left]
        texts[np.arange(len(right)) + left_before[right_closes.cumsum() - right_closes + 1]] = self.right_texts[right_closes + (right_kinds >> 2), right]
        groups = "".join(texts.tolist()).split("\n")
        tokens = np.diff(np.flatnonzero(left_kinds & 4), prepend=-1).tolist()
        return [*zip(groups, [links[a:b] for a, b in zip([0, *link_ends], link_ends)], tokens)]

    def __call__(self, texts: list[str | None]) -> list[list[Aligned | None]]:
        """The aligned words of each text; no words for a null or empty text."""
        split = [[] if not t else [t] if SEPARATORS.search(t) else WORD_END.split(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = set().union(*split).difference(self.known)
        # White space at a word's end would join the space before the next word.
        alone = {w for w in new if w[-1].isspace() or "▁" in w or SEPARATORS.search(w)}
        for words in [*([w] for w in alone), [*(new - alone)]]:
            if words:
                self.known.update(zip(words, self._align(words), strict=True))
        return [[*map(self.known.__getitem__, words)] for words in split]


@lru_cache(maxsize=2)
def _aligner(left: str, right: str) -> Aligner:
    return Aligner(left, right)


def by_length(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A batch in parts of about ``TEXT`` characters."""
    part = batch["text"].str.len().fillna(0).cumsum() // TEXT
    for _, rows in batch.groupby(part, sort=False):
        yield rows


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def aligned_texts(docs: DataFrame, left: str, right: str, with_groups: bool) -> DataFrame:
    """Each document's groups and links. Links are compressed: tasks get them back thousands of documents at a time."""
    texts = ["groups_sha256", "groups"] if with_groups else ["groups_sha256"]
    columns = ["doc_id", *COUNTS, *texts, "links"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(left, right)
        for batch in (part for whole in batches for part in by_length(whole)):
            rows = []
            for doc_id, words in zip(batch["doc_id"], aligner(batch["text"].tolist()), strict=True):
                if not words or None in words:
                    rows.append((doc_id, 0, 0, 0, 0, *[""] * len(texts), zlib.compress(b"")))
                    continue
                parts, links, tokens = zip(*words)
                groups, n_a = ";".join(parts), sum(tokens)
                data, n_groups = b"".join(links), groups.count("|")
                n_links = len(data) // 8
                found = [hashlib.sha256(groups.encode()).hexdigest(), groups][: len(texts)]
                rows.append((doc_id, n_a, n_links + n_groups - n_a, n_groups, n_links, *found, zlib.compress(data, 1)))
            yield pd.DataFrame(rows, columns=columns)

    types = {"doc_id": "string", **dict.fromkeys(COUNTS, "bigint"), **dict.fromkeys(texts, "string"), "links": "binary"}
    schema = ", ".join(f"{c} {types[c]}" for c in columns)
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, schema)


def _links(data: bytes, partner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The left ids of a document's regular links, and its other links as pairs in one number."""
    a, b = np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64).reshape(-1, 2).T
    regular = partner[a] == b
    return a[regular], a[~regular] << 32 | b[~regular]


def pair_counts(aligned: DataFrame, left: str, right: str) -> DataFrame:
    """For each linked pair ``(a, b)`` the number of ``docs`` that hold it.

    ``regular`` pairs have the same bytes; ``leads`` tells that no other pair of ``a`` is in more documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partner = _aligner(left, right).partner
        docs = np.zeros(len(partner), np.int64)
        waiting, size = [], 0

        def irregular() -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            return pd.DataFrame({"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "regular": False, "docs": n})

        for batch in batches:
            for data in batch["links"]:
                same, pairs = _links(data, partner)
                docs[same] += 1  # once for each id, however often it is listed
                pairs.sort()
                waiting.append(pairs[np.diff(pairs, prepend=-1) > 0])
                size += len(waiting[-1])
                if size > WAITING:
                    yield irregular()
                    waiting, size = [], 0
        yield irregular()
        ids = np.flatnonzero(docs)
        yield pd.DataFrame({"a": ids, "b": partner[ids], "regular": True, "docs": docs[ids]})

    partial = aligned.select("links").mapInPandas(count, "a bigint, b bigint, regular boolean, docs bigint")
    counts = partial.groupBy("a", "b", "regular").agg(F.sum("docs").alias("docs"))
    return counts.withColumn("leads", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def align(docs: DataFrame, left: str, right: str, with_groups: bool = True) -> DataFrame:
    """Every document's aligned groups and how its links rank in the whole corpus.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` linked pairs
    of token occurrences. ``count_sum`` adds up the number of documents that hold each
    link's pair, and ``n_best`` counts the links for whose left id no other pair is in
    more documents. ``groups`` reads ``a1,a2|b1;a3|b2,b3``, and ``groups_sha256`` is its
    digest.

    Texts that are null, empty or changed by either tokenizer have no tokens: zeros and
    empty texts. Repeated rows count as documents of their own. Texts may be of any
    length; special tokens in them are plain text.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    folder = scratch_dir(spark, "alignment")
    aligned_texts(docs, left, right, with_groups).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    counts = cut_lineage(pair_counts(aligned, left, right))
    irregular = counts.where(~F.col("regular"))
    # No more than KNOWN_PAIRS pairs can each hold this share of the sum, whatever the corpus is like.
    share = irregular.agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0] / KNOWN_PAIRS
    frequent = irregular.where(F.col("docs") > share).select((F.shiftleft("a", 32) + F.col("b")).alias("pair"), "docs", "leads")
    known = spark.sparkContext.broadcast((counts.where("regular").toPandas(), frequent.orderBy("pair").toPandas()))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        regular, frequent = known.value
        partner = _aligner(left, right).partner
        same_docs, same_leads = np.zeros((2, len(partner)), np.int64)
        same_docs[regular["a"]], same_leads[regular["a"]] = regular["docs"], regular["leads"]
        # The last entry stands for pairs that are not found.
        pairs = np.append(frequent["pair"].to_numpy(np.int64), np.iinfo(np.int64).max)
        docs, leads = (np.append(frequent[c].to_numpy(np.int64), 0) for c in ("docs", "leads"))
        for batch in batches:
            best, total, rare = [], [], []
            for data in batch["links"]:
                same, others = _links(data, partner)
                at = np.searchsorted(pairs, others)
                found = pairs[at] == others
                rare.append(others[~found])
                at = at[found]
                best.append(same_leads[same].sum() + leads[at].sum())
                total.append(same_docs[same].sum() + docs[at].sum())
            yield batch.drop(columns="links").assign(n_best=best, count_sum=total, rare=rare)

    kept = aligned.drop("links")
    schema = f"{', '.join(f'{c} {t}' for c, t in kept.dtypes)}, n_best bigint, count_sum bigint, rare array<bigint>"
    scored = cut_lineage(aligned.mapInPandas(score, schema))
    # Each of these pairs is in few documents, so none of them is a hot key.
    rare = scored.select("row", F.explode("rare").alias("pair"))
    rare = rare.select("row", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"))
    rare = rare.join(irregular.where(F.col("docs") <= share), ["a", "b"]).groupBy("row")
    rare = rare.agg(F.count_if("leads").alias("more_best"), F.sum("docs").alias("more_docs")).withColumnRenamed("row", "of")
    sums = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_docs"))]
    texts = [c for c in kept.columns if c.startswith("groups")]
    return scored.join(rare, F.col("row") == F.col("of"), "left").select(F.col("doc_id").cast("bigint"), *COUNTS, *sums, *texts)


def vocabulary_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how common its token pairs are.

    The tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
    """
    left, right = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align(read_table(spark, folder, "documents"), left, right, with_groups=False)
