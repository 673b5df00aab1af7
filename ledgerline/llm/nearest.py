"""Approximate nearest neighbours by cosine, with an adaptive scan of the dimensions.

Vectors are scaled to length one, turned by a random rotation and divided into lists
around centres. A list is stored in blocks of rows, and a block column by column:
every column block holds a few dimensions of all its rows.

A query visits its nearest lists. It scans the first column block of all rows, then
tests a hypothesis for each row: after a random rotation a part of the dimensions
estimates the whole distance, so a row whose partial distance is clearly too large is
abandoned. What is left is scored exactly, in double precision on the original vectors.

How many lists a query has to visit depends on the data: few if vectors form groups,
about half of them if they point evenly in all directions. It is measured on a sample,
as the number that holds nearly all true neighbours there.

Equal vectors are searched once: only the smallest ids among copies can be results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_to_workers
from ..tables import cut_lineage, read_table

#: Distinct vectors for each list, on average, until there are as many lists as their centres may take in memory.
LIST_ROWS = 1024
MAX_LISTS = 1 << 14
#: Centres are fitted on about this many vectors for each list.
SAMPLE = 128
MAX_SAMPLE = 1 << 19
#: Rows of the sample that every query is compared with, to learn how near a neighbour must be.
LANDMARKS = 1 << 13
#: Share of the sample's true neighbours that must lie in the lists visited.
FOUND = 0.97
BLOCK_ROWS = 2048
QUERIES = 512
#: Column blocks end at these shares of the dimensions.
COLUMNS = (0.25, 0.5, 1.0)
#: How sure the test must be before a row is abandoned; larger is surer.
CERTAINTY = 1.5
#: With more of its pairs left than this share, a block is multiplied whole.
DENSE = 0.1


class Index(NamedTuple):
    """``blocks`` of rows by list and part, and what a task needs to place queries."""

    blocks: DataFrame
    centres: np.ndarray
    rotation: np.ndarray
    landmarks: pd.DataFrame
    probes: int
    depth: int
    doubles: bool


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: it has a direction, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaling by the largest component first keeps squares of very large or small numbers finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))).astype(np.float32)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``lists`` groups of directions, by k-means from evenly spaced starts."""
    centres = sample[np.linspace(0, len(sample) - 1, lists).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        order = nearest.argsort(kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], starts)
        centres[used] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def probes_needed(sample: np.ndarray, centres: np.ndarray, depth: int) -> int:
    """How many lists hold the share ``FOUND`` of the true neighbours of rows within the sample."""
    asked = np.unique(np.linspace(0, len(sample) - 1, 500).astype(int))
    near = sample[asked] @ sample.T
    near[np.arange(len(asked)), asked] = -np.inf
    neighbours = (-near).argpartition(min(depth, len(sample)) - 1, axis=1)[:, :depth]
    lists = (sample[neighbours.ravel()] @ centres.T).argmax(axis=1).reshape(neighbours.shape)
    order = sample[asked] @ centres.T
    ranks = (order[:, None, :] > np.take_along_axis(order, lists, axis=1)[:, :, None]).sum(axis=2)
    return int(np.quantile(ranks, FOUND, method="higher")) + 1


def build(vectors: DataFrame, depth: int) -> Index | None:
    """An index over every usable vector of ``(vec_id, embedding)`` for up to ``depth`` neighbours; None if there is none.

    All vectors need the same number of dimensions. Only the centres and the number of
    lists to visit are fitted on a sample, of about ``SAMPLE`` vectors for each list and
    at most about ``MAX_SAMPLE``.
    """
    spark = vectors.sparkSession
    ship_to_workers(spark)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    # The query itself may be among the smallest ids of its copies, so one more is kept.
    rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = rows.withColumn("rank", rank).where(F.col("rank") <= depth + 1)
    distinct = cut_lineage(distinct.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    n = distinct.count()
    if not n:
        return None
    lists = min(MAX_LISTS, -(-n // LIST_ROWS))
    share = min(SAMPLE * lists, MAX_SAMPLE) / n
    sampled = distinct.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) <= share * (1 << 30)).toPandas()
    sampled = sampled if len(sampled) else distinct.limit(1).toPandas()
    sample = _directions(np.stack(sampled["embedding"]))
    centres = fit_centres(sample, min(lists, len(sample)))
    dimensions = centres.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0].astype(np.float32)
    shared = spark.sparkContext.broadcast((centres, rotation))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, rotation = shared.value
        for batch in batches:
            vectors = np.stack(batch["embedding"])
            turned = _directions(vectors)
            nearest = (turned @ centres.T).argmax(axis=1)
            yield pd.DataFrame(
                {
                    "list": nearest,
                    "ids": batch["ids"],
                    "vector": [v.tobytes() for v in vectors],
                    "turned": [v.tobytes() for v in turned @ rotation],
                }
            )

    placed = cut_lineage(distinct.mapInPandas(place, "list int, ids array<bigint>, vector binary, turned binary"))
    parts = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vector"), F.col("parts")).cast("int").alias("part")
    rows = placed.join(F.broadcast(parts), "list").groupBy("list", "parts", part)
    rows = rows.agg(F.collect_list(F.struct("ids", "vector", "turned")).alias("rows"))

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = []
            for turned in batch.pop("turned"):
                matrix = np.frombuffer(b"".join(turned), np.float32).reshape(len(turned), -1)
                columns.append([matrix[:, a:b].tobytes() for a, b in column_blocks(matrix.shape[1])])
            yield batch.assign(vectors=[b"".join(v) for v in batch.pop("vector")], columns=columns)

    blocks = rows.select("list", "parts", "part", *[F.col(f"rows.{c}").alias(c) for c in ("ids", "vector", "turned")])
    schema = "list int, parts int, part int, ids array<array<bigint>>, vectors binary, columns array<binary>"
    stored = cut_lineage(blocks.mapInPandas(store, schema))
    return Index(stored, centres, rotation, sampled[:LANDMARKS], probes_needed(sample, centres, depth), depth, dict(vectors.dtypes)["embedding"] == "array<double>")


def column_blocks(dimensions: int) -> list[tuple[int, int]]:
    ends = sorted({max(1, round(share * dimensions)) for share in COLUMNS})
    return [*zip([0, *ends], ends)]


def scan(queries: np.ndarray, columns: list[np.ndarray], limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and row, as positions, whose squared distance is within the query's limit.

    ``queries`` and the rows in ``columns`` are rotated directions.
    """
    dimensions = queries.shape[1]
    partial = np.zeros((len(queries), len(columns[0])), np.float32)
    alive = np.ones(partial.shape, bool)
    for (start, end), column in zip(column_blocks(dimensions), columns, strict=True):
        mine = queries[:, start:end]
        if alive.mean() > DENSE:
            partial += (mine**2).sum(axis=1)[:, None] + (column**2).sum(axis=1) - 2 * (mine @ column.T)
        else:
            query, row = np.nonzero(alive)
            partial[query, row] += ((mine[query] - column[row]) ** 2).sum(axis=1)
        scale = 1.0 if end == dimensions else end / dimensions * (1 + CERTAINTY / np.sqrt(end)) ** 2
        alive &= partial <= (limits * scale + 1e-5)[:, None]
    return np.nonzero(alive)


def search(index: Index, queries: DataFrame) -> DataFrame:
    """The ``index.depth`` nearest rows found for each query ``(vec_id, embedding)``, nearest first.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine.
    Ties go to the smaller id. A row with the query's own id is never its neighbour, and
    repeated rows count once. Queries that can't be compared have no neighbours.
    """
    depth, probes = index.depth, index.probes
    shared = queries.sparkSession.sparkContext.broadcast((index.centres, index.rotation, index.landmarks))
    dtype = np.float64 if dict(queries.dtypes)["embedding"] == "array<double>" else np.float32
    stored = np.float64 if index.doubles else np.float32

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, rotation, landmarks = shared.value
        originals, ids = np.stack(landmarks["embedding"]), landmarks["ids"]
        places = _directions(originals)
        for batch in batches:
            vectors = np.stack(batch["embedding"])
            turned = _directions(vectors)
            lists = (-(turned @ centres.T)).argsort(axis=1, kind="stable")[:, :probes]
            # One landmark may be the query itself; rows beyond the next ``depth`` can't be neighbours.
            far = 2 - 2 * (turned @ places.T)
            near = far.argsort(axis=1, kind="stable")[:, : depth + 1]
            limits = np.take_along_axis(far, near, axis=1)[:, -1] if near.shape[1] > depth else np.full(len(far), np.inf)
            scores = cosine(vectors.repeat(near.shape[1], axis=0), originals[near.ravel()])
            copies = ids.str.len().to_numpy()[near]
            seen = {
                "near_ids": [np.concatenate([ids[i] for i in n]) for n in near],
                "near_scores": [s.repeat(c) for s, c in zip(scores.reshape(near.shape), copies)],
            }
            texts = {"vector": [v.tobytes() for v in vectors], "turned": [v.tobytes() for v in turned @ rotation]}
            yield pd.DataFrame({"query_id": batch["vec_id"], "lists": [*lists], "within": limits, **texts, **seen})

    rows = queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding").distinct()
    schema = "query_id bigint, lists array<int>, within float, vector binary, turned binary, near_ids array<bigint>, near_scores array<double>"
    placed = rows.mapInPandas(probe, schema)
    placed = cut_lineage(placed)
    visits = placed.select("query_id", F.explode("lists").alias("list"), "within", "vector", "turned")
    # Queries of a busy list are divided into groups, each of which visits every block of the list.
    groups = visits.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("groups"))
    group = F.pmod(F.xxhash64("query_id"), F.col("groups")).cast("int").alias("group")
    asked = visits.join(F.broadcast(groups), "list").groupBy("list", group)
    columns = ["query_id", "within", "vector", "turned"]
    asked = asked.agg(F.collect_list(F.struct(*columns)).alias("asked")).select("list", "group", *[F.col(f"asked.{c}").alias(c) for c in columns])
    blocks = index.blocks.join(F.broadcast(groups), "list").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples(index=False):
                mine = np.frombuffer(b"".join(x.vector), dtype).reshape(len(x.vector), -1)
                turned = np.frombuffer(b"".join(x.turned), np.float32).reshape(mine.shape)
                theirs = np.frombuffer(x.vectors, stored).reshape(len(x.ids), -1)
                query, row = scan(turned, [np.frombuffer(c, np.float32).reshape(len(x.ids), -1) for c in x.columns], x.within)
                copies = np.array([len(i) for i in x.ids])
                score = cosine(mine[query], theirs[row]).repeat(copies[row])
                found = pd.DataFrame({"query_id": x.query_id[query].repeat(copies[row]), "score": score})
                found["vec_id"] = np.concatenate([x.ids[r] for r in row]) if len(row) else np.zeros(0, np.int64)
                found = found[found["query_id"] != found["vec_id"]].sort_values(["score", "vec_id"], ascending=[False, True])
                yield found.groupby("query_id").head(depth)

    found = asked.join(blocks, ["list", "group"]).mapInPandas(visit, "query_id bigint, score double, vec_id bigint")
    # The landmarks are rows too, so a query has neighbours even where the test abandons all others.
    seen = placed.select("query_id", F.explode(F.arrays_zip("near_ids", "near_scores")).alias("x")).where("x.near_ids != query_id")
    found = found.unionByName(seen.select("query_id", F.col("x.near_scores").alias("score"), F.col("x.near_ids").alias("vec_id")))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= depth).select("query_id", "rank", "vec_id", "score")


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    index = build(vectors, depth=5)
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return search(index, vectors.where("vec_id % 50 = 0"))
