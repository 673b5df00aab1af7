"""Quality rules on documents: text statistics and lines that many documents of a host repeat.

Site furniture such as notices, licences and link lists recurs line by line in
documents that otherwise differ. Every line is normalised and hashed; per host
the lines are counted by the number of distinct documents that hold them, and
lines above a limit count as removed. A document that keeps too little after
that is depleted and rejected.

Copies of one document must not make its own lines look like furniture, so
equal texts of a host are reduced to one before its lines are counted.

Everything runs on DataFrame functions. Texts are read in place; only line
hashes and counts are shuffled, and they are combined before the shuffle, so a
host or a line with a large share of all rows stays spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .texts import null_safe, text_key, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: its key and what its text looks like by itself.

    ``word_chars`` counts the characters of words, ``n_symbols`` those that
    prose rarely needs, ``n_dup_lines`` the non-blank lines equal to an earlier
    one, and ``n_repeat_words`` the words inside five-word windows that occur at
    least twice. ``base_failed`` marks texts under ten words and texts with over
    a fifth of their words in such windows. A null text has no words.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = df.withColumn("words", words(F.col("text")))
    df = df.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.char_length("text").cast("bigint").alias("n_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
        _lines(F.col("text")).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    n_windows = F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0))
    shifted = F.arrays_zip(*(F.slice("hashes", k, n_windows) for k in range(1, WINDOW + 1)))
    df = df.withColumn("windows", F.transform(shifted, lambda five: F.xxhash64(five)))
    df = df.select(
        "doc_id", "text_key", "n_chars", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"),
    )
    return df.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )


def _lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows (given as hashes in text order) that occur at least twice.

    Only texts with a repeat sort their windows: equal neighbours in that order
    are the repeats, and each start adds the words up to the next start.
    """
    n = F.size(windows)
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(
        F.slice(ordered, 1, n - 1),
        F.slice(ordered, 2, n - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(pairs)))
    gaps = F.zip_with(starts, F.slice(starts, 2, n), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)
    return F.when(F.size(F.array_distinct(windows)) < n, covered).otherwise(F.lit(0).cast("bigint"))


def frequent_lines(docs: DataFrame, host: str, min_documents: int) -> DataFrame:
    """``(host, line)`` hashes of lines held by over ``min_documents`` distinct documents, however large their host is."""
    texts = _line_hashes(docs, host).distinct()
    # Without "outer" Spark would filter on the array's size first, which computes all hashes twice.
    return (
        texts.select("host", F.explode_outer("hashes").alias("line"))
        .where("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > min_documents)
        .select("host", "line")
    )


def _line_hashes(docs: DataFrame, host: str) -> DataFrame:
    """Per document its host, the key of its text and the distinct hashes of its normalised lines."""
    return docs.select(
        text_key(F.col("text")).alias("text_key"),
        F.col(host).alias("host"),
        F.array_distinct(F.transform(_lines(F.coalesce("text", F.lit(""))), _line_hash)).alias("hashes"),
    )


def _line_hash(line: Column) -> Column:
    """Lines that differ only in case, spacing or numbers share a hash."""
    return F.xxhash64(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", " "))


def judge(
    docs: DataFrame,
    host: str = "source",
    min_documents: int = 10,
    min_left: float = 0.2,
) -> DataFrame:
    """One row per document with its text statistics and the verdict ``kept``.

    A document is kept unless its own text fails (``base_failed``) or less than
    ``min_left`` of its characters are left without the frequent lines of its
    host; ``removed_chars`` says how many those lines hold. A null host is a
    host of its own. Repeated rows get the same verdict each; an empty table
    gives an empty result. ``text_key`` with ``doc_id`` identifies the text.
    """
    frequent = frequent_lines(docs, host, min_documents)
    lines = docs.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        F.col(host).alias("host"),
        F.posexplode_outer(_lines(F.coalesce("text", F.lit("")))).alias("position", "text"),
    ).where("text IS NOT NULL").select("doc_id", "text_key", "host", "position", _line_hash(F.col("text")).alias("line"), F.char_length("text").alias("chars"))
    removed = (
        lines.join(frequent, null_safe(lines, frequent, "host") & (lines["line"] == frequent["line"]), "left_semi")
        .dropDuplicates(["doc_id", "text_key", "position"])
        .groupBy("doc_id", "text_key")
        .agg(F.sum("chars").alias("removed_chars"))
    )
    stats = text_statistics(docs)
    gone = F.coalesce(removed["removed_chars"], F.lit(0))
    return stats.join(removed, null_safe(stats, removed, "doc_id", "text_key"), "left").select(
        *(stats[c] for c in stats.columns),
        (~stats["base_failed"] & (stats["n_chars"] - gone >= min_left * stats["n_chars"])).alias("kept"),
        gone.alias("removed_chars"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return judge(read_table(spark, folder, "documents")).drop("text_key", "n_chars")
