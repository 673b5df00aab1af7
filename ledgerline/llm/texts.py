"""Native text and row helpers that several corpus operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def text_key(text: Column) -> Column:
    """A 64-bit hash of a text; null and empty texts share one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def null_safe(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Join condition: the named columns are equal, nulls included."""
    return reduce(Column.__and__, (left[n].eqNullSafe(right[n]) for n in names))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names by ``doc_id`` and ``text_key``; its columns stay as they are."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), text_key(F.col("text")).alias("text_key"))
    return rows.join(rejected, null_safe(rows, rejected, "doc_id", "text_key"), "left_anti").select("row.*")
