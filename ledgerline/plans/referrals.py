"""The referral graph: downlines, chain depth, loops and connected groups.

Every ``user_agents`` row with an inviter is a link from the member to its
inviter; inviter ids need not have rows anywhere. The graph is walked with
the pointer-doubling operators of :mod:`ledgerline.operators.graph`, so a
long chain costs a logarithmic number of rounds and a hub that invited a
large share of members is reduced by partial aggregation, not by listing
its downline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import chase, cycles, subtree_totals
from ..tables import store


def referral_edges(user_agents: DataFrame) -> DataFrame:
    """``(node, parent)``: every member with a user_agents row and its inviter (NULL at the top)."""
    return user_agents.select(F.col("user_id").alias("node"), F.col("inviter_user_id").alias("parent"))


def _all_nodes(edges: DataFrame) -> DataFrame:
    """Members with a row plus inviter ids without one."""
    inviters = edges.where(F.col("parent").isNotNull()).select(F.col("parent").alias("node"))
    return edges.select("node").union(inviters).distinct()


def referral_depth(user_agents: DataFrame) -> DataFrame:
    """Links from each member to the top of its chain, and that top; NULL when the chain loops."""
    ch = chase(referral_edges(user_agents))
    return ch.select(F.col("node").alias("user_id"), "depth", F.col("root").alias("root_id"))


def referral_cycles(user_agents: DataFrame) -> DataFrame:
    """Members on a referral loop, with the loop's smallest id and length."""
    edges = referral_edges(user_agents)
    cyc = cycles(edges, chase(edges))
    return cyc.select(F.col("node").alias("user_id"), "cycle_id", "cycle_length")


def referral_clusters(user_agents: DataFrame) -> DataFrame:
    """Connected groups of the undirected referral graph: smallest node id and size per node.

    In a graph where every node has at most one parent, each connected group
    has exactly one top (a root, or a loop), so the group is found by
    chasing each node to its top and aggregating per top; no iterative label
    propagation is needed.
    """
    edges = store(referral_edges(user_agents), "referrals")
    ch = chase(edges)
    cyc = cycles(edges, ch).select(F.col("node").alias("anchor"), "cycle_id")
    keyed = ch.join(cyc, "anchor", "left").select("node", F.coalesce(F.col("root"), F.col("cycle_id")).alias("top"))
    tops = _all_nodes(edges).join(keyed, "node", "left").select("node", F.coalesce(F.col("top"), F.col("node")).alias("top"))
    groups = tops.groupBy("top").agg(F.min("node").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return tops.join(groups, "top").select(F.col("node").alias("node_id"), "cluster_id", "cluster_size")


def downlines(user_agents: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Per id with any invitee: ``direct``, ``downline`` (all levels), ``depth`` and ``downline_total``.

    ``values`` is ``(node, value)`` summed over each downline (missing = 0).
    Outside loops the downline is the subtree below the id. For an id on a
    loop it is its whole connected group but itself, and its depth is the
    longest shortest-chain into it: a tail hanging at loop node c, plus the
    steps from c forward along the loop.
    """
    edges = store(referral_edges(user_agents), "referrals")
    ch = chase(edges)
    cyc = store(cycles(edges, ch), "referrals")
    on_loop = cyc.select("node", F.lit(True).alias("_loop"))
    forest = edges.join(on_loop, "node", "left").select(
        "node", F.when(F.col("_loop"), F.lit(None)).otherwise(F.col("parent")).alias("parent")
    )
    nodes = _all_nodes(edges)
    if values is None:
        nodes = nodes.withColumn("value", F.lit(0).cast("decimal(18,2)"))
    else:
        nodes = nodes.join(values, "node", "left").select("node", F.coalesce(F.col("value"), F.lit(0)).alias("value"))
    nodes = store(nodes, "referrals")
    tot = subtree_totals(forest, nodes)

    loop = cyc.join(tot, "node").join(nodes, "node")
    comp = loop.groupBy("cycle_id").agg(
        F.sum(F.col("cnt") + 1).alias("comp_size"), F.sum(F.col("total") + F.col("value")).alias("comp_total")
    )
    w = Window.partitionBy("cycle_id").orderBy("pos")
    slack = F.col("height") - F.col("pos")
    before = F.max(slack).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.max(slack).over(w.rowsBetween(1, Window.unboundedFollowing))
    loop_depth = F.col("pos") + F.greatest(before, F.coalesce(after + F.col("cycle_length"), before))
    loop_rows = loop.join(comp, "cycle_id").select(
        "node",
        (F.col("comp_size") - 1).alias("l_downline"),
        (F.col("comp_total") - F.col("value")).alias("l_total"),
        loop_depth.alias("l_depth"),
    )
    direct = (
        edges.where(F.col("parent").isNotNull() & (F.col("parent") != F.col("node")))
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count(F.lit(1)).alias("direct"))
    )
    out = tot.join(loop_rows, "node", "left").join(direct, "node", "left")
    return out.select(
        F.col("node").alias("user_id"),
        F.coalesce(F.col("direct"), F.lit(0)).cast("bigint").alias("direct"),
        F.coalesce(F.col("l_downline"), F.col("cnt")).cast("bigint").alias("downline"),
        F.coalesce(F.col("l_depth"), F.col("height")).cast("int").alias("depth"),
        F.coalesce(F.col("l_total"), F.col("total")).cast("decimal(28,2)").alias("downline_total"),
    )


def referral_downline_size(user_agents: DataFrame) -> DataFrame:
    """Every inviter with a non-empty downline: direct invitees, whole downline size and depth."""
    d = downlines(user_agents)
    return d.where(F.col("downline") > 0).select("user_id", "direct", "downline", "depth")


def agent_downline_deposits(users: DataFrame, user_agents: DataFrame, fin: DataFrame) -> DataFrame:
    """Approved agents with the size and lifetime deposits of their whole downline."""
    values = fin.select(F.col("user_id").alias("node"), F.coalesce(F.col("total_deposits"), F.lit(0)).alias("value"))
    d = downlines(user_agents, values)
    agents = user_agents.where(F.col("agent_status") == 3).select("user_id").join(users.select("user_id"), "user_id", "left_semi")
    return agents.join(d, "user_id", "left").select(
        F.col("user_id").alias("agent_id"),
        F.coalesce(F.col("downline"), F.lit(0)).cast("bigint").alias("downline"),
        F.coalesce(F.col("downline_total"), F.lit(0)).cast("decimal(28,2)").alias("downline_deposits"),
    )
