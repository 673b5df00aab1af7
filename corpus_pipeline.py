"""Preparing a document corpus for training, stage by stage.

Quality rules reject poor documents, one document of each group of near-copies
stays, documents that repeat benchmark passages go, personal data is replaced
by its kind, and what is left is packed into training sequences.

Each stage takes all documents that the stage before kept. Its result is
written as Parquet and read back, so a lost executor or a restart repeats one
stage at most, and no plan spans more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import line_rules, near_copies, packing, personal_data, phrase_index
from ledgerline.llm.texts import without
from ledgerline.tables import read_table, scratch_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return without(docs, line_rules.judge(docs).where("NOT kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_copies.one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = phrase_index.contamination(docs, read_table(spark, folder, "benchmark"))
    return without(docs, found.where("contaminated"))


def privacy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their personal data replaced by its kind in brackets."""
    return personal_data.redact(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("privacy", privacy),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of a folder and return the packed sequences."""
    docs, results = read_table(spark, folder, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
