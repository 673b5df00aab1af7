"""Nearest neighbours against brute force: exact scores and order, and how many true neighbours are found."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import nearest

SCHEMA = "vec_id bigint, embedding array<double>, ids int, list int"


def brute(rows, asked, depth=5):
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids, vectors = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    for i in sorted({i for i in ids if i in asked}):
        own = vectors[ids == i][0]
        scores = nearest.cosine(np.tile(own, (len(ids), 1)), vectors)
        near = sorted({(-s, j) for s, j in zip(scores, ids) if j != i})[:depth]
        yield from ((i, rank, j, -s) for rank, (s, j) in enumerate(near, 1))


def search(spark, rows, divisor=1, schema=SCHEMA):
    vectors = spark.createDataFrame([(i, v, 1, 1) for i, v in rows], schema).repartition(3)
    index = nearest.build(vectors, depth=5)
    return sorted(map(tuple, nearest.search(index, vectors.where(F.col("vec_id") % divisor == 0)).collect())), index


def test_small_table_is_exact_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(40)]
    same = rng.normal(size=8).tolist()
    rows += [(i, same) for i in range(100, 130)] + [(7, rows[7][1])]
    rows += [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [float("inf")] + [1.0] * 7), (204, [None] + [1.0] * 7), (None, same)]
    rows += [(205, [x * 1e200 for x in same[::-1]])]
    got, _ = search(spark, [r for r in rows if r[0] != 205])
    want = [*brute([r for r in rows if r[0] != 205], {*range(300)})]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=0, atol=1e-15)


@pytest.mark.parametrize("n", [1, 2, 4])
def test_fewer_candidates_than_neighbours(spark, n):
    rows = [(i, [1.0, float(i)]) for i in range(n)]
    got, _ = search(spark, rows)
    assert len(got) == n * (n - 1)


def test_no_usable_vector(spark):
    assert nearest.build(spark.createDataFrame([(1, [0.0], 1, 1)], SCHEMA), depth=5) is None
    assert nearest.build(spark.createDataFrame([], SCHEMA), depth=5) is None


@pytest.mark.parametrize("groups", [1, 40])
def test_recall_over_many_lists(spark, monkeypatch, groups):
    """True neighbours are found both when vectors form groups and when they point evenly in all directions."""
    monkeypatch.setattr(nearest, "LIST_ROWS", 100)
    rng = np.random.default_rng(2)
    middle = rng.normal(size=(groups, 32)) * (3 if groups > 1 else 0)
    rows = [(i, (middle[i % groups] + rng.normal(size=32)).tolist()) for i in range(4000)]
    got, index = search(spark, rows, 40, SCHEMA.replace("double", "float"))
    want = {w[:1] + w[2:3] for w in brute(rows, {*range(0, 4000, 40)})}
    assert len(got) == len(want) == 500
    assert len(want & {g[:1] + g[2:3] for g in got}) >= 0.9 * len(want)
    assert index.blocks.select(F.sum(F.size("ids"))).first()[0] == 4000
    assert groups == 1 or index.probes < 20
