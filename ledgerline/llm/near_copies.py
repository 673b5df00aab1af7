"""Near-copies by SimHash: fingerprints of word shingles, linked where at most two bits differ.

Links between fingerprints are found by equality alone. A 64-bit fingerprint is
cut into two segments, so that one of them differs in at most one bit for every
pair within two bits. Each segment is indexed once per bit with that bit
blanked: a pair within reach shares one of these 64 signatures.

A signature held by exactly two fingerprints names one candidate pair, which
is verified. Where more meet, pairs would grow with the square of the group.
Those fingerprints are indexed by all values within one bit of them instead:
any two that share such a value differ in at most two bits, so each links to
the smallest of its value and no pair is formed. Both ways are exact.

Equal texts are reduced to their fingerprint first, and groups of linked
fingerprints are found by repeatedly linking every neighbour to the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_workers
from ..tables import cut_lineage, read_table
from .texts import text_key

SHINGLE = 3
SEED = 42
BITS = 64
SEGMENT = 32


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text: bit i is set if over half of its shingles' hashes have it set.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. A text of fewer words than a shingle is one shingle; one without words
    has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - n + 1]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[n - 1 :].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` of every document, the fingerprint as a signed 64-bit number."""
    ship_to_workers(docs.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["fingerprint"] = [simhash(t, shingle) for t in batch.pop("text")]
            yield batch

    rows = docs.select(F.col("doc_id").cast("string"), text_key(F.col("text")).alias("text_key"), "text")
    found = rows.mapInPandas(read, "doc_id string, text_key bigint, fingerprint bigint")
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def _bit(i: int) -> int:
    """Bit ``i`` as a signed 64-bit number."""
    return 1 << i if i < BITS - 1 else -(1 << i)


def _blanked(fp: Column) -> Column:
    """The signatures of both segments, each with one of its bits blanked."""
    masks = []
    for i in range(BITS):
        segment = range(i - i % SEGMENT, i - i % SEGMENT + SEGMENT)
        masks.append(sum(_bit(b) for b in segment if b != i))
    return F.array(*(F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))


def _within_one_bit(fp: Column) -> Column:
    return F.array(fp, *(fp.bitwiseXOR(F.lit(_bit(i))) for i in range(BITS)))


def links(values: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a > b``: enough pairs of the distinct ``fingerprint`` values within two bits to connect all such pairs."""
    signed = values.select("fingerprint", F.explode(_blanked(F.col("fingerprint"))).alias("signature"))
    met = signed.groupBy("signature").agg(
        F.count(F.lit(1)).alias("n"), F.max("fingerprint").alias("a"), F.min("fingerprint").alias("b")
    )
    met = cut_lineage(met.where("n > 1"))
    pairs = met.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("a", "b").distinct()
    crowded = signed.join(met.where("n > 2").select("signature"), "signature", "left_semi").select("fingerprint").distinct()
    near = cut_lineage(crowded).select(F.col("fingerprint").alias("a"), F.explode(_within_one_bit(F.col("fingerprint"))).alias("value"))
    smallest = near.groupBy("value").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("value", "b")
    stars = near.join(smallest, "value").where("a > b").select("a", "b").distinct()
    return pairs.unionByName(stars)


def connected(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an edge ``(a, b)``: the smallest node it is connected to, roots left out.

    Each round links the larger neighbours of every node, then all its smaller
    ones, to the smallest it knows; paths shrink by half or more until only
    stars are left.
    """
    edges, before = cut_lineage(edges.select("a", "b").where("a > b").distinct()), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def group(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, text_key, fingerprint, root, component_id)`` for every document.

    ``root`` is the smallest fingerprint of the group and is never null.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document
    itself included; it is null only where no document of the group has an id.
    Null and empty texts share the fingerprint 0 and are linked like any other.
    """
    found = cut_lineage(fingerprints(docs, shingle))
    values = cut_lineage(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected(links(values))
    rooted = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(ids, "root").select("fingerprint", "root", "component_id")
    return found.join(members, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each group of near-copies, the one with the smallest id, if any has one."""
    groups = group(docs, shingle)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("kept")
    kept = groups.groupBy("root").agg(first).select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), text_key(F.col("text")).alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-copies that it belongs to."""
    found = group(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
