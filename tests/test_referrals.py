"""Referral graph queries against a brute-force walk, on a made-up graph with loops and tails."""

from __future__ import annotations

import time
from collections import defaultdict

import pytest

from ledgerline.plans import referrals

# member -> inviter. A two-loop 1<->2 with tails, a three-loop 10->11->12->10 with a long tail,
# a self-loop 20, a long chain under 30, an inviter without a row (99), and a hub 40.
PARENT = {
    1: 2, 2: 1, 3: 1, 4: 3, 5: 2,
    10: 11, 11: 12, 12: 10, 13: 10, 14: 13, 15: 14, 16: 15, 17: 11,
    20: 20, 21: 20,
    30: None, 31: 30, 32: 31, 33: 32, 34: 33, 35: 34, 36: 35, 37: 36, 38: 37, 39: 38,
    50: 99, 51: 50,
    40: None, **{100 + i: 40 for i in range(25)},
}
DEPOSITS = {k: (k % 7) * 10 for k in PARENT}


def agents(spark):
    rows = [(k, 3 if k in (1, 10, 30, 40, 50, 20) else 0, v) for k, v in PARENT.items()]
    return spark.createDataFrame(rows, "user_id long, agent_status short, inviter_user_id long")


def walk(v):
    seen = [v]
    while True:
        cur = seen[-1]
        p = PARENT.get(cur)
        if cur not in PARENT or p is None:
            return cur, len(seen) - 1, None
        if p in seen:
            return None, None, seen[seen.index(p):]
        seen.append(p)


def downline(u):
    children = defaultdict(list)
    for v, p in PARENT.items():
        if p is not None:
            children[p].append(v)
    dist, frontier, k = {}, [u], 0
    while frontier:
        k += 1
        nxt = []
        for x in frontier:
            for c in children.get(x, []):
                if c != u and c not in dist:
                    dist[c] = k
                    nxt.append(c)
        frontier = nxt
    return dist


@pytest.fixture(scope="module")
def results(spark):
    a = agents(spark)
    users = spark.createDataFrame([(k,) for k in PARENT], "user_id long")
    fin = spark.createDataFrame([(k, float(v)) for k, v in DEPOSITS.items() if k != 3], "user_id long, total_deposits double")
    fin = fin.selectExpr("user_id", "cast(total_deposits as decimal(18,2)) as total_deposits")
    return {
        "depth": referrals.referral_depth(a).collect(),
        "cycles": referrals.referral_cycles(a).collect(),
        "downline": referrals.referral_downline_size(a).collect(),
        "clusters": referrals.referral_clusters(a).collect(),
        "agents": referrals.agent_downline_deposits(users, a, fin).collect(),
    }


def test_depth_and_roots(results):
    got = {r["user_id"]: (r["depth"], r["root_id"]) for r in results["depth"]}
    want = {v: ((walk(v)[1], walk(v)[0]) if walk(v)[0] is not None else (None, None)) for v in PARENT}
    assert got == want


def test_cycles(results):
    got = {r["user_id"]: (r["cycle_id"], r["cycle_length"]) for r in results["cycles"]}
    want = {}
    for v in PARENT:
        c = walk(v)[2]
        if c is not None and v in c:
            want[v] = (min(c), len(c))
    assert got == want == {1: (1, 2), 2: (1, 2), 10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 1)}


def test_downline_size_and_depth(results):
    got = {r["user_id"]: (r["direct"], r["downline"], r["depth"]) for r in results["downline"]}
    want = {}
    for u in set(PARENT) | {p for p in PARENT.values() if p is not None}:
        d = downline(u)
        if d:
            direct = sum(1 for v, p in PARENT.items() if p == u and v != u)
            want[u] = (direct, len(d), max(d.values()))
    assert got == want


def test_clusters(results):
    nodes = set(PARENT) | {p for p in PARENT.values() if p is not None}
    adj = defaultdict(set)
    for v, p in PARENT.items():
        if p is not None:
            adj[v].add(p)
            adj[p].add(v)
    want = {}
    for n in nodes:
        if n in want:
            continue
        comp, stack = {n}, [n]
        while stack:
            for y in adj[stack.pop()]:
                if y not in comp:
                    comp.add(y)
                    stack.append(y)
        for m in comp:
            want[m] = (min(comp), len(comp))
    got = {r["node_id"]: (r["cluster_id"], r["cluster_size"]) for r in results["clusters"]}
    assert got == want


def test_agent_downline_deposits(results):
    got = {r["agent_id"]: (r["downline"], float(r["downline_deposits"])) for r in results["agents"]}
    for a in (1, 10, 30, 40, 50, 20):
        d = downline(a)
        assert got[a] == (len(d), float(sum(DEPOSITS[v] for v in d if v != 3))), a


# A made-up loop 0 -> 1 -> ... -> 0, and a chain of members that hangs at 0.
LOOP, MEMBERS = 10, 150


def long_loop(spark):
    inviter = f"CASE WHEN id < {LOOP} THEN (id + 1) % {LOOP} WHEN id = {LOOP} THEN 0 ELSE id - 1 END"
    return spark.range(MEMBERS).selectExpr("id AS user_id", "cast(3 AS short) AS agent_status", f"{inviter} AS inviter_user_id")


def below(u):
    """Size of the downline and its depth."""
    if u < LOOP:
        return MEMBERS - 1, MEMBERS - LOOP + u
    return MEMBERS - 1 - u, MEMBERS - 1 - u


def test_downlines_of_long_chains_into_loops_are_planned_quickly(spark):
    started = time.monotonic()
    got = {r["user_id"]: (r["downline"], r["depth"]) for r in referrals.referral_downline_size(long_loop(spark)).collect()}
    assert got == {u: below(u) for u in range(MEMBERS - 1)}
    assert time.monotonic() - started < 100
