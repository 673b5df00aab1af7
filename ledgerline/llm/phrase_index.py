"""Finding benchmark passages in training documents with a positional inverted index.

A test item is cut into windows of consecutive words. The index holds postings
``(term, document, position)`` of the training words that can settle a window:
its rarest word in the corpus. Each posting is intersected with the rest of the
window at offset-adjusted positions, so an exact phrase needs one lookup.
Passages with reordered or inserted words are not found.

The windows are the fixed side of the search and the documents the large one.
Windows are broadcast in blocks of a fixed number of rows, so any number of
items works: more blocks mean more passes, never a larger broadcast. Postings
are made and intersected in the same pass over the documents, and only matches
are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import cut_lineage, read_table
from .texts import ascii_lower, null_safe, text_key

WINDOW = 10
BLOCK_ROWS = 200_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """Lower-case words of digits, letters and all characters beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct window of the items: its words and the ids of the items that hold it.

    An item shorter than a window is one window; an item without words has none.
    """
    df = items.select("item_id", terms(F.col("text")).alias("w")).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - window + 1, F.lit(1))
    cut = df.select("item_id", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("w", i, window))).alias("phrase"))
    return cut.groupBy("phrase").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))


def with_rarest_term(windows: DataFrame, docs: DataFrame, blocks: int) -> DataFrame:
    """Add the word of each window that the documents hold least often, and its offset.

    Windows with a word that no document holds cannot match and are left out.
    """
    placed = windows.select("*", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = placed.select("term").distinct()
    # Without "outer" Spark would filter on the array's size first, which takes every text apart twice.
    tokens = docs.select(F.explode_outer(terms(F.col("text"))).alias("term"))
    counts = None
    for block in range(blocks):
        part = vocabulary.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block)
        found = tokens.join(F.broadcast(part), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        counts = found if counts is None else counts.unionByName(found)
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("rarest")
    return (
        placed.join(counts, "term", "left")
        .groupBy("phrase", "items")
        .agg(rarest)
        .where(F.col("rarest.n") > 0)
        .select("phrase", "items", "rarest.offset", "rarest.term")
    )


def matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(doc_id, text_key, start, length, items)``: each place where a document holds a window word by word."""
    windows = cut_lineage(item_windows(items, window))
    blocks = max(1, math.ceil(windows.count() * window / block_rows))
    windows = cut_lineage(with_rarest_term(windows, docs, blocks))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), terms(F.col("text")).alias("words"))
    postings = texts.select("*", F.posexplode_outer("words").alias("position", "term"))
    start = F.col("position") - F.col("offset")
    length = F.size("phrase")
    inside = (start >= 0) & (start + length <= F.size("words"))
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block).withColumnRenamed("term", "rarest")
        same = F.when(inside, F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("phrase"))
        hits = postings.join(F.broadcast(part), (F.col("term") == F.col("rarest")) & same).select(
            "doc_id", "text_key", start.alias("start"), length.alias("length"), "items"
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: how many of its words lie inside windows of the test items, and of which items.

    Null and empty texts have no words and are clean; items without an id count
    as hits but are not listed; repeated documents get the same figures each.
    Without items or documents every figure is zero or the result is empty.
    """
    covered = F.array_distinct(
        F.flatten(F.transform(F.collect_set(F.struct("start", "length")), lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))
    )
    hits = (
        matches(docs, items, window)
        .groupBy("doc_id", "text_key")
        .agg(F.size(covered).alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    n_words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), ""))
    sizes = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), n_words.cast("bigint").alias("n_words"))
    found = F.coalesce(hits["items"], F.array().cast("array<string>"))
    n_hit = F.coalesce(hits["n_hit"], F.lit(0)).cast("bigint")
    return sizes.join(hits, null_safe(sizes, hits, "doc_id", "text_key"), "left").select(
        sizes["doc_id"],
        sizes["text_key"],
        "n_words",
        n_hit.alias("n_hit"),
        F.size(found).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", found), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten-word passages of the benchmark."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")
