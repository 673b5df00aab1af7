"""A Merkle manifest of a dataset: one digest that every row can be checked against.

Each row is a leaf. The leaves of a source form a tree in which every node is the
digest of up to 16 nodes below it, and the tops of these trees form one more tree
over all sources, whose top is the root.

Only every third level is stored. A proof needs the levels between too: they are
made again from the stored nodes of their subtree (at most 4096), the siblings on
each row's way up are emitted, and the levels are discarded. So the manifest takes
about one stored node for 4096 rows, and no task ever holds more than one subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_to_workers
from ..tables import cut_lineage, read_table
from .texts import ascii_lower

FAN = 16
#: Levels from one stored level to the next.
STEP = 3
SUBTREE = FAN**STEP


def leaf(*values: Column) -> Column:
    """Digest of a row's values: each as its byte count, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels of one subtree from its stored nodes up to the next stored level.

    ``whole`` says that the subtree is all its tree has there: it then ends at its
    first single node.
    """
    found = [nodes]
    while len(found) <= STEP and not (whole and len(found[-1]) == 1):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[i : i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return found


def way_up(found: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """The siblings left and right of each node on the way from a subtree's stored node ``at`` to its top."""
    left, right = [], []
    for nodes in found[:-1]:
        first = at - at % FAN
        left.append("".join(nodes[first:at]))
        right.append("".join(nodes[at + 1 : first + FAN]))
        at //= FAN
    return left, right


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their ``tree``, in the given order.

    Rows are divided by ranges of tree and order, so a large tree spans many tasks;
    each range numbers its own rows and starts where the ranges before it end.
    """
    ranges = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    ranges = cut_lineage(ranges)
    sizes = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    placed = ranges.withColumn("own", own).join(starts, ["tree", "range"])
    return cut_lineage(placed.withColumn("place", F.col("start") + F.col("own")).drop("range", "own", "start"))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each subtree of the placed nodes: its number in its tree, and each other column as an array in order."""
    number = F.floor(F.col("place") / SUBTREE).alias("subtree")
    columns = [c for c in nodes.columns if c not in ("tree", "place")]
    rows = F.sort_array(F.collect_list(F.struct("place", *columns))).alias("rows")
    return nodes.groupBy("tree", number).agg(rows).select("tree", "subtree", *[F.col(f"rows.{c}").alias(c) for c in columns])


def _whole(subtree: int, nodes: list[str]) -> bool:
    return subtree == 0 and len(nodes) < SUBTREE


def stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """The placed leaves and the stored levels ``(tree, place, node)`` above them; in the last, each tree has one node."""

    def tops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            top = [levels(list(n), _whole(s, n))[-1][0] for s, n in zip(batch["subtree"], batch["node"], strict=True)]
            yield pd.DataFrame({"tree": batch["tree"], "place": batch["subtree"], "node": top})

    found = [nodes]
    while len(found) == 1 or found[-1].where("place > 0").take(1):
        below = _subtrees(found[-1].select("tree", "place", "node"))
        found.append(cut_lineage(below.mapInPandas(tops, "tree string, place bigint, node string")))
    return found


def _down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings on the way up from each of the placed nodes, given those of the nodes one stored level above.

    Other columns of ``nodes`` stay, and other columns of ``above`` go to all nodes below it.
    """
    subtrees = _subtrees(nodes)
    own = subtrees.columns[2:]
    upper = above.drop("node").withColumnRenamed("place", "subtree")
    given = [c for c in upper.columns if c not in ("tree", "subtree", "left", "right")]

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.to_dict("records"):
                found = levels(list(x["node"]), _whole(x["subtree"], x["node"]))
                ways = [way_up(found, at) for at in range(len(x["node"]))]
                first = x["subtree"] * SUBTREE
                siblings = {
                    "left": [[*left, *x["left"]] for left, _ in ways],
                    "right": [[*right, *x["right"]] for _, right in ways],
                }
                place = range(first, first + len(ways))
                yield pd.DataFrame({"tree": x["tree"], "place": place, **{c: x[c] for c in [*own, *given]}, **siblings})

    texts = ", ".join(f"{c} string" for c in [*own, *given])
    schema = f"tree string, place bigint, {texts}, left array<string>, right array<string>"
    return subtrees.join(upper, ["tree", "subtree"]).mapInPandas(extend, schema)


def proofs(leaves: DataFrame) -> DataFrame:
    """The way from every leaf to the root: ``left`` and ``right`` hold the siblings of each level.

    ``leaves`` has ``source``, ``doc_id``, the digest ``leaf`` and ``found``, a digest
    to be checked, which just goes along; other columns are left out. The result has
    ``doc_id``, ``leaf``, ``found``, ``left``, ``right``, ``subroot`` and ``root``.

    Leaves of a source stand in the order of ``doc_id`` (null first), then of their
    digests; repeated rows are leaves of their own. A null source is a source too,
    the first one. An empty table gives an empty result. Texts may be of any length:
    only their digests leave the task that reads them.
    """
    ship_to_workers(leaves.sparkSession)
    # A mark before each name keeps a null source apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
    placed = _placed(leaves.select(tree, "doc_id", F.col("leaf").alias("node"), "found"), "doc_id", "node")
    # Ids go along as text: pandas would turn numbers beside nulls into floats.
    by_source = stored_levels(placed.withColumn("doc_id", F.col("doc_id").cast("string")))
    over_all = stored_levels(_placed(by_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), "source"))
    none = F.array().cast("array<string>")
    ways = over_all[-1].select("tree", "place", none.alias("left"), none.alias("right"), F.col("node").alias("root"))
    for nodes in over_all[-2::-1]:
        ways = cut_lineage(_down(nodes, ways))
    ways = ways.select(F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("place"), "left", "right", F.col("node").alias("subroot"), "root")
    for nodes in by_source[-2::-1]:
        ways = _down(nodes, ways)
    return ways.select(F.col("doc_id").cast("bigint"), F.col("node").alias("leaf"), "found", "left", "right", "subroot", "root")


def folded(start: Column) -> Column:
    """The root that a leaf gives when it is folded with the siblings in ``left`` and ``right``."""
    steps = F.arrays_zip("left", "right")
    return F.aggregate(steps, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, its proof, and whether the document as found now still leads to the root.

    In a fifth of the documents, chosen by their ids, the text as found now has
    lost its capital letters, so the result shows which changes the manifest detects.
    """
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = F.when(changed, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("source", "doc_id", leaf(*others, F.col("text")).alias("leaf"), leaf(*others, found).alias("found"))
    siblings = F.array_join(F.transform(F.arrays_zip("left", "right"), lambda s: F.concat(s["left"], s["right"])), "")
    result = proofs(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("found")).alias("folded_root")
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
