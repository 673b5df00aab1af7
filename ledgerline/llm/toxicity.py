"""Toxicity scores from the most similar labelled documents.

Labelled documents become TF-IDF vectors over the terms that tell toxic texts
apart; a document is compared with them by cosine, and its nearest ones vote
with their similarity as weight. The vote is the score, and the neighbours are
its evidence.

The search is exact. Examples are stored term by term in blocks, each with the
largest weight that a term reaches in it. These maxima bound the similarity of
a whole block, so blocks are read from the most promising on until none left
can hold a nearer neighbour.

Terms are words and their first five letters, in lower case. At most
``EXAMPLES`` labelled documents are used, picked by hash; document frequencies
are counted over all documents. One document in five is held out of learning.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_workers
from ..tables import cut_lineage, read_table

EXAMPLES = 20_000
TERMS = 500
NEIGHBOURS = 15
BLOCK = 64
STEM = 5
WORD = re.compile(r"[^\W_]+")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning, by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def term_counts(text: str | None, known: dict[str, int] | None = None) -> Counter:
    """How often each term occurs in a text; only the ``known`` terms, if given."""
    words = WORD.findall((text or "").lower())
    stems = [w[:STEM] + "-" for w in words if len(w) > STEM]
    if known is None:
        return Counter(words + stems)
    return Counter([w for w in words if w in known] + [w for w in stems if w in known])


class Neighbours:
    """Labelled examples as a block-max index; ``known`` maps a term to its row, ``rarity`` holds the rows' IDF."""

    def __init__(self, known: dict[str, int], rarity: np.ndarray, examples: list[tuple[int, int, dict[str, int]]]):
        self.known, self.rarity = known, rarity
        plain = [label for _, label, counts in examples if not counts]
        self.prior = (sum(plain) + 0.1) / (len(plain) + 1)
        telling = [e for e in examples if e[2]]
        self.ids = [doc_id for doc_id, _, _ in telling]
        self.labels = np.array([label for _, label, _ in telling], float)
        blocks = max(1, math.ceil(len(telling) / BLOCK))
        self.weights = np.zeros((max(1, len(known)), blocks * BLOCK), np.float32)
        for i, (_, _, counts) in enumerate(telling):
            rows, weights = self.vector(counts)
            self.weights[rows, i] = weights
        self.largest = self.weights.reshape(len(self.weights), blocks, BLOCK).max(axis=2)
        self.seen: dict[tuple, tuple[float, list[int]]] = {}

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.array([self.known[t] for t in counts])
        weights = (1 + np.log(np.array(list(counts.values()), float))) * self.rarity[rows]
        return rows, weights / np.linalg.norm(weights)

    def nearest(self, rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples, the nearest first; ties by position."""
        bounds = weights @ self.largest[rows]
        found, cosines = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(found) == NEIGHBOURS and bounds[block] < cosines[-1] - 1e-6):
                break
            at = block * BLOCK
            found = np.concatenate((found, np.arange(at, at + BLOCK)))
            cosines = np.concatenate((cosines, weights @ self.weights[rows, at : at + BLOCK]))
            best = np.lexsort((found, -cosines.round(6)))[:NEIGHBOURS]
            found, cosines = found[best], cosines[best]
        return found[cosines > 0], cosines[cosines > 0]

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Probability that a text is toxic, and the ids of the examples that say so.

        A text without telling terms gets the share of toxic ones among such examples.
        """
        counts = term_counts(text, self.known)
        if not counts:
            return self.prior, []
        key = tuple(sorted(counts.items()))
        if key not in self.seen:
            if len(self.seen) > 100_000:
                self.seen = {}
            found, cosines = self.nearest(*self.vector(dict(key)))
            vote = (cosines @ self.labels[found] + self.prior) / (cosines.sum() + 1)
            self.seen[key] = float(vote), [self.ids[i] for i in found]
        return self.seen[key]


def _telling_terms(examples: DataFrame) -> list[str]:
    """Terms that toxic examples hold far more often than others, the clearest first."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = Counter((t, y) for text, y in zip(batch["text"], batch["toxic"], strict=True) for t in term_counts(text))
            yield pd.DataFrame([(t, y, n) for (t, y), n in rows.items()], columns=["term", "toxic", "n"])

    found = examples.select("text", "toxic").mapInPandas(read, "term string, toxic int, n bigint")
    totals = {r.toxic: r.n for r in examples.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        return []
    toxic = F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0))
    share = totals[1] / (totals[0] + totals[1])
    found = found.groupBy("term").agg(toxic.alias("toxic"), F.sum("n").alias("n"))
    # Standard deviations above what the share of toxic examples would give.
    found = found.withColumn("z", (F.col("toxic") - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share)))
    kept = found.where((F.col("z") > 4) & (F.col("toxic") >= 3) & (F.col("toxic") > 3 * share * F.col("n")))
    return [r.term for r in kept.orderBy(F.desc("z"), "term").limit(TERMS).collect()]


def learn(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """Index the labelled documents that are not held out. Rows without an id or a label are left out."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(EXAMPLES)
    examples = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id", "toxic"]))
    known = {t: i for i, t in enumerate(_telling_terms(examples))}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, texts = Counter(), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                held.update(set(term_counts(text, known)))
        yield pd.DataFrame([("", texts), *held.items()], columns=["term", "n"])

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["counts"] = [dict(term_counts(t, known)) for t in batch.pop("text")]
            yield batch

    counts = docs.select("text").mapInPandas(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    held = {r.term: r.n for r in counts.collect()}
    rarity = np.array([math.log(1 + held.get("", 0) / max(1, held.get(t, 0))) for t in known])
    vectors = examples.select("doc_id", "toxic", "text").mapInPandas(keep, "doc_id bigint, toxic int, counts map<string,bigint>")
    rows = sorted((r.doc_id, r.toxic, dict(r.counts)) for r in vectors.collect())
    return Neighbours(known, rarity, rows)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, nearest)`` for every document.

    Null and empty texts score like texts without telling terms; repeated rows
    score the same. Without toxic examples every score is low. ``nearest`` lists
    the labelled documents behind a score.
    """
    ship_to_workers(docs.sparkSession)
    index = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [index.value.score(t) for t in batch.pop("text")]
            batch["score"], batch["nearest"] = [s for s, _ in found], [n for _, n in found]
            yield batch

    rows = docs.select(F.col("doc_id").cast("string"), held_out(F.col("doc_id")).alias("held_out"), "text")
    scored = rows.mapInPandas(read, "doc_id string, held_out boolean, score double, nearest array<bigint>")
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(F.col("doc_id").cast("bigint").alias("doc_id"), "held_out", "score", predicted.alias("predicted"), "nearest")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, judged by its text alone."""
    return score(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
