"""Packing documents into a fixed number of shards of nearly equal size.

Documents with the same text form a group that stays in one shard. Groups are
packed by best-fit decreasing: from the largest down, each enters the shard
whose remaining room fits it most tightly.

The packing itself works on a histogram, not on groups. Group sizes are
rounded down to 12 significant bits, so there are a few tens of thousands of
size classes at any scale, and all groups of a class are dealt out in runs:
"the next 5,120 groups of this class go to shard 7". Groups then find their run
by their rank in the class. A group above a shard's room is the only one that
is split, by document id, and at most as many groups as shards are that large.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import cut_lineage, read_table

SHARDS = 24
ROW_OVERHEAD = 8
SIZE_BITS = 12
TEXT = ["text_hash", "text_crc32", "size"]


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group`` by ``order``, without bringing a group into one task.

    Rows are sorted over all partitions; only the number of rows of each group
    in each partition is joined back.
    """
    keys = [group, *order]
    part, row = F.spark_partition_id(), F.monotonically_increasing_id()
    df = cut_lineage(df.repartitionByRange(*keys).sortWithinPartitions(*keys).select("*", part.alias("_part"), row.alias("_row")))
    runs = df.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_part", "_first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    numbered = df.join(runs, [group, "_part"])
    return numbered.withColumn(name, F.col("_before") + F.col("_row") - F.col("_first")).drop("_part", "_row", "_first", "_before")


def size_class(size: Column) -> Column:
    """A size rounded down to ``SIZE_BITS`` significant bits."""
    shift = F.greatest(F.floor(F.log2(size)).cast("int") + 1 - SIZE_BITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, shift), shift)


def best_fit(classes: list[tuple[int, int, float]], shards: int, room: float) -> list[tuple[int, int, int, int]]:
    """Deal out ``(class, count, mean size)`` as runs ``(class, first rank, end rank, shard)``.

    Shards stand in order of their remaining room; a binary search finds the
    tightest that fits. What fits nowhere goes to the emptiest shard.
    """
    free = [(room, s) for s in range(shards)]
    runs = []
    for size_class_, count, size in sorted(classes, reverse=True):
        rank = 0
        while rank < count:
            at = bisect_left(free, (size, -1))
            left, shard = free.pop(min(at, shards - 1))
            n = min(count - rank, max(1, math.floor(left / size)))
            insort(free, (left - n * size, shard))
            runs.append((size_class_, rank, rank + n, shard))
            rank += n
    return runs


def assign(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document; sizes are text bytes plus a fixed overhead.

    Null and empty texts have no bytes and the checksum 0 but are texts of their
    own in no other way: they form one group. Slots count from 0 in each shard
    by ``doc_id``; repeated rows take a slot each. An empty table gives an empty
    result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    room = math.ceil((rows.agg(F.sum("size")).first()[0] or 0) / shards)
    sizes = rows.groupBy(*TEXT).agg((F.count(F.lit(1)) * F.col("size")).alias("bytes"))
    # Fewer groups than shards can be larger than a shard's room.
    large = sizes.where(F.col("bytes") > room).select(*TEXT, F.ceil(2 * F.col("bytes") / F.lit(max(room, 1))).alias("pieces"))
    piece = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1)))
    rows = rows.join(F.broadcast(large), TEXT, "left").withColumn("piece", piece).drop("pieces")
    groups = rows.groupBy(*TEXT, "piece").agg((F.count(F.lit(1)) * F.col("size")).alias("bytes"))
    groups = cut_lineage(groups.withColumn("class", size_class(F.col("bytes"))))
    classes = groups.groupBy("class").agg(F.count(F.lit(1)), F.avg("bytes")).collect()
    runs = rows.sparkSession.createDataFrame(
        best_fit([tuple(c) for c in classes], shards, room), "class bigint, first bigint, end bigint, shard int"
    )
    ranked = number_within(groups, "class", [*TEXT, "piece"], "rank")
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    # One run per class and shard at most, and classes are few at any scale.
    placed = ranked.join(F.broadcast(runs), "class").where(inside).select(*TEXT, "piece", "shard")
    placed = rows.join(placed, [*TEXT, "piece"]).select("doc_id", "size", "text_crc32", "shard")
    return number_within(placed, "shard", ["doc_id", "text_crc32"], "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    return assign(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
