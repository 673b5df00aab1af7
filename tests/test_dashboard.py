"""Dashboard and report edge cases on small made-up tables."""

from __future__ import annotations

from decimal import Decimal

from ledgerline.plans import dashboard, reports
from ledgerline.schemas import SCHEMAS


def users(spark, rows):
    """rows: (user_id, city, user_status, reg_channel)."""
    full = [(u, None, None, None, None, None, c, None, s, 0, None, None, None, ch, None, None, None, None, None) for u, c, s, ch in rows]
    return spark.createDataFrame(full, SCHEMAS["users"])


def fin(spark, rows):
    """rows: (user_id, balance, total_deposits)."""
    return spark.createDataFrame(
        [(u, None if b is None else Decimal(b), None, None if d is None else Decimal(d), None, None, None, None) for u, b, d in rows],
        SCHEMAS["user_financials"],
    )


def test_summary_of_empty_tables_is_zeros(spark):
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("users", "deposits", "withdrawals", "wallet_details")}
    row = dashboard.summary(empty["users"], empty["deposits"], empty["withdrawals"], empty["wallet_details"]).collect()
    assert len(row) == 1 and all(v == 0 for v in row[0])


def test_null_and_stored_unknown_are_two_groups(spark):
    u = users(spark, [(1, None, 0, None), (2, None, 2, None), (3, "Unknown", 1, "x")])
    got = sorted(tuple(r) for r in dashboard.top_cities(u).collect())
    assert got == [("Unknown", 1), ("Unknown", 2)]
    s = dashboard.summary(u, *[spark.createDataFrame([], SCHEMAS[n]) for n in ("deposits", "withdrawals", "wallet_details")]).first()
    assert (s["total_users"], s["active_users"], s["banned_users"]) == (3, 1, 1)


def test_agent_funnel_and_levels(spark):
    a = spark.createDataFrame([(1, None, 10), (2, 3, 2), (3, 6, None), (4, 7, 2)], "user_id long, agent_status short, member_level short")
    assert [tuple(r) for r in dashboard.agent_funnel(a).collect()] == [("Approved", 1), ("Unknown", 1), ("Unknown", 1)]
    assert [r["level"] for r in dashboard.member_levels(a).collect()] == ["Level 2", "Level 10", "Level Unknown"]


def test_balance_buckets_order(spark):
    f = fin(spark, [(1, "-5", "0"), (2, "0", "0"), (3, "99.99", "0"), (4, "100", "0"), (5, "5000", "0"), (6, None, "0")])
    assert [tuple(r) for r in dashboard.balance_distribution(f).collect()] == [("1-100", 2), ("0", 1), ("100-500", 1), ("5000+", 2)]


def test_channel_averages_skip_missing_financials(spark):
    u = users(spark, [(1, None, 0, "c"), (2, None, 0, "c"), (3, None, 0, "c")])
    f = fin(spark, [(1, "4", "10"), (2, None, "0")])
    row = reports.channel_performance(u, f).first()
    assert (row["user_count"], row["total_deposits"], row["avg_deposit"], row["deposited_users"]) == (3, Decimal("10.00"), Decimal("5.00"), 1)
    assert row["avg_balance"] == Decimal("4.00")


def test_high_balance_ranks_null_first(spark):
    u = users(spark, [(1, None, 0, None), (2, None, 0, None), (3, None, 0, None)])
    f = fin(spark, [(1, "5", "0"), (2, None, "0"), (3, "9", "0")])
    assert [r["user_id"] for r in reports.high_balance_users(u, f, limit=2).collect()] == [2, 3]


def test_agent_performance_counts_invitees_without_financials(spark):
    u = users(spark, [(1, "c", 0, None), (2, None, 0, None), (3, None, 0, None)])
    a = spark.createDataFrame([(1, 3, None, 1), (2, 0, 1, 0), (3, 0, 1, 0)], "user_id long, agent_status short, inviter_user_id long, agent_level short")
    f = fin(spark, [(2, "1", "10")])
    row = reports.agent_performance(u, a, f).first()
    assert (row["agent_id"], row["referrals"], row["referred_deposits"]) == (1, 2, Decimal("10.00"))
