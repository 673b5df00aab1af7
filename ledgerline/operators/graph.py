"""Parent-pointer graphs (each node has at most one parent) by pointer doubling.

Referral links form such a graph: a member points to its inviter. Chains
can be long and a few links form cycles, so nothing here walks a chain step
by step or lists every (descendant, ancestor) pair. Each round doubles the
distance a pointer covers, so ``log2(depth) + 1`` rounds of joins and
partially combined aggregations settle a graph of any size:

* :func:`chase` finds every node's root and depth, and marks nodes whose chain
  runs into a cycle.
* :func:`cycles` lists the nodes on cycles with the cycle's smallest id,
  length and each node's position along it.
* :func:`subtree_totals` counts, sums and measures the depth of every node's
  descendants, as a forest whose roots are real roots and cycle nodes.

Each round's state is written to a table in the shared checkpoint directory, so
neither the plan, the recovery lineage nor what Spark infers about the columns
grows with the number of rounds.

Edges are a DataFrame ``(node, parent)`` with one row per node that has a
row in the source table; ``parent`` may be NULL or name a node without a row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import store


def chase(edges: DataFrame) -> DataFrame:
    """``(node, root, depth, anchor)`` for every node with a row.

    ``root`` is the first id up the chain whose parent is NULL or that has no
    row, and ``depth`` the number of links to it (0 for a node without a
    parent). For nodes whose chain runs into a cycle both are NULL and
    ``anchor`` is a node on that cycle; otherwise ``anchor`` is NULL.
    """
    s = edges.select(
        "node",
        F.coalesce(F.col("parent"), F.col("node")).alias("a"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("d"),
        F.col("parent").isNull().alias("done"),
    )
    s = store(s, "chains")
    pending = s.where(~F.col("done")).count()
    while pending:
        s = store(_jump(s), "chains")
        left = s.where(~F.col("done")).count()
        if left == pending:
            break
        pending = left
    if pending:
        # The rest run into cycles. Keep doubling among them until every pointer
        # has passed the (at most ``pending`` long) tail and sits on the cycle.
        cyc = s.where(~F.col("done"))
        for _ in range(math.ceil(math.log2(pending + 1)) + 1):
            cyc = store(_jump(cyc), "chains")
        s = s.where(F.col("done")).unionByName(cyc)
    return s.select(
        "node",
        F.when(F.col("done"), F.col("a")).alias("root"),
        F.when(F.col("done"), F.col("d")).cast("int").alias("depth"),
        F.when(~F.col("done"), F.col("a")).alias("anchor"),
    )


def _jump(s: DataFrame) -> DataFrame:
    """One doubling round: pending nodes jump to their pointer's pointer."""
    y = s.select(F.col("node").alias("y"), F.col("a").alias("ya"), F.col("d").alias("yd"), F.col("done").alias("ydone"))
    todo = s.where(~F.col("done")).join(y, F.col("a") == F.col("y"), "left")
    missing = F.col("y").isNull()
    step = todo.select(
        "node",
        F.when(missing, F.col("a")).otherwise(F.col("ya")).alias("a"),
        F.when(missing, F.col("d")).otherwise(F.col("d") + F.col("yd")).alias("d"),
        F.when(missing, F.lit(True)).otherwise(F.col("ydone")).alias("done"),
    )
    return s.where(F.col("done")).unionByName(step)


def cycles(edges: DataFrame, chased: DataFrame) -> DataFrame:
    """``(node, cycle_id, cycle_length, pos)`` for every node on a cycle.

    The anchors of cycle-bound nodes are exactly the cycle nodes. The
    smallest id of each cycle spreads along it by doubling; ``pos`` is the
    number of steps from the cycle's smallest node to the node.
    """
    on = chased.where(F.col("anchor").isNotNull()).select(F.col("anchor").alias("node")).distinct()
    on = store(on.join(edges, "node").select("node", "parent"), "loops")
    n = on.count()
    if n == 0:
        return on.select("node", F.lit(None).cast("bigint").alias("cycle_id"), F.lit(None).cast("int").alias("cycle_length"), F.lit(None).cast("int").alias("pos"))
    rounds = math.ceil(math.log2(n + 1)) + 1
    st = on.select("node", F.col("parent").alias("p"), F.least("node", "parent").alias("m"))
    for _ in range(rounds):
        y = st.select(F.col("node").alias("y"), F.col("p").alias("yp"), F.col("m").alias("ym"))
        st = store(st.join(y, F.col("p") == F.col("y")).select("node", F.col("yp").alias("p"), F.least("m", "ym").alias("m")), "loops")
    labelled = st.select("node", F.col("m").alias("cycle_id"))
    length = labelled.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    # Steps from each node forward to its cycle's smallest node: cut the cycle there and chase.
    cut = on.join(labelled, "node").select(
        "node", F.when(F.col("node") == F.col("cycle_id"), F.lit(None)).otherwise(F.col("parent")).alias("parent")
    )
    to_min = chase(cut).select("node", F.col("depth").alias("steps"))
    return (
        labelled.join(length, "cycle_id")
        .join(to_min, "node")
        .select(
            "node",
            "cycle_id",
            "cycle_length",
            ((F.col("cycle_length") - F.col("steps")) % F.col("cycle_length")).cast("int").alias("pos"),
        )
    )


def subtree_totals(forest: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node: descendants ``count``, ``total`` of their values and ``height`` (deepest descendant).

    ``forest`` is ``(node, parent)`` with NULL parents at roots; ``nodes`` is
    ``(node, value)`` for every node, roots and childless ones included.
    After round k each node knows its descendants up to 2^k links away; the
    descendants 2^k+1 to 2^(k+1) away are those up to 2^k below the nodes
    exactly 2^k below it, which is what the pointer ``j`` (2^k links up) joins.
    """
    links = forest.where(F.col("parent").isNotNull()).select("node", F.col("parent").alias("j"))
    links = store(links.join(nodes.select("node", "value"), "node"), "subtrees")
    first = links.groupBy(F.col("j").alias("node")).agg(
        F.count(F.lit(1)).alias("c0"), F.sum("value").alias("v0")
    )
    state = nodes.select("node").join(first, "node", "left").select(
        "node",
        F.coalesce(F.col("c0"), F.lit(0)).cast("bigint").alias("cnt"),
        F.coalesce(F.col("v0"), F.lit(0)).cast("decimal(38,2)").alias("total"),
        F.when(F.col("c0").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("height"),
    )
    state = store(state, "subtrees")
    jumps = links.select("node", "j")
    span = 1
    while jumps.take(1):
        below = jumps.join(state, "node").groupBy("j").agg(
            F.sum("cnt").alias("dc"),
            F.sum("total").alias("dt"),
            F.max(F.when(F.col("height") > 0, F.col("height") + span)).alias("dh"),
        )
        state = store(
            state.join(below, state.node == below.j, "left").select(
                "node",
                (F.col("cnt") + F.coalesce(F.col("dc"), F.lit(0))).alias("cnt"),
                (F.col("total") + F.coalesce(F.col("dt"), F.lit(0))).cast("decimal(38,2)").alias("total"),
                F.greatest(F.col("height"), F.coalesce(F.col("dh"), F.lit(0))).alias("height"),
            ),
            "subtrees",
        )
        up = jumps.select(F.col("node").alias("u"), F.col("j").alias("uj"))
        jumps = store(jumps.join(up, F.col("j") == F.col("u")).select("node", F.col("uj").alias("j")), "subtrees")
        span *= 2
    return state
