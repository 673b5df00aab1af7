"""Reports: rankings, channel and city comparisons and sign-up cohorts.

Rankings are top-k queries (``orderBy(...).limit(k)``), which Spark runs as
one ``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so no full sort or single-task collect happens.
Every ranking ends on ``user_id`` (or the raw group key) so ties are stable.
Averages are sums over counts rounded half away from zero, never an average
of rounded values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import day_start, money_avg

MAX_LIMIT = 100
WHO = ["user_id", "username", "phone", "city"]


def _check_limit(limit: int) -> int:
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")
    return limit


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def top_depositors(users: DataFrame, fin: DataFrame, limit: int = 20) -> DataFrame:
    """Members with the largest lifetime deposits (> 0), largest first."""
    _check_limit(limit)
    return (
        users.select(*WHO)
        .join(fin.where(F.col("total_deposits") > 0).select("user_id", "total_deposits", "recharge_count", "balance"), "user_id")
        .orderBy(F.col("total_deposits").desc(), F.col("user_id"))
        .limit(limit)
    )


def top_withdrawals(users: DataFrame, fin: DataFrame, limit: int = 20) -> DataFrame:
    """Members with the largest lifetime withdrawals (> 0), largest first."""
    _check_limit(limit)
    return (
        users.select(*WHO)
        .join(
            fin.where(F.col("total_withdrawals") > 0).select("user_id", "total_withdrawals", "total_deposits", "balance"),
            "user_id",
        )
        .orderBy(F.col("total_withdrawals").desc(), F.col("user_id"))
        .limit(limit)
    )


def inactive_users(
    users: DataFrame, devices: DataFrame, fin: DataFrame, as_of: dt.datetime, days: int = 7, limit: int = 100
) -> DataFrame:
    """Active-status members last seen strictly before ``as_of - days``, oldest first.

    Members never seen (NULL last-active time, or no device row) and members
    without a financial row are excluded.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    return (
        users.where(F.col("user_status") == 0)
        .select(*WHO)
        .join(devices.where(F.col("last_active_time") < cutoff).select("user_id", "last_active_time"), "user_id")
        .join(fin.select("user_id", "balance", "total_deposits"), "user_id")
        .orderBy(F.col("last_active_time").asc(), F.col("user_id"))
        .limit(limit)
    )


def agent_performance(users: DataFrame, agents: DataFrame, fin: DataFrame, limit: int = 50) -> DataFrame:
    """Approved agents ranked by direct invitees, with those invitees' lifetime deposits.

    Invitees are aggregated per inviter before the join, so an inviter with a
    huge following is reduced to one row by partial aggregation instead of
    skewing a join.
    """
    invitees = (
        agents.where(F.col("inviter_user_id").isNotNull())
        .select("user_id", "inviter_user_id")
        .join(fin.select("user_id", "total_deposits"), "user_id", "left")
        .groupBy("inviter_user_id")
        .agg(F.count(F.lit(1)).alias("referrals"), F.sum("total_deposits").alias("referred_deposits"))
    )
    approved = agents.where(F.col("agent_status") == 3).select(F.col("user_id").alias("agent_id"), "agent_level")
    approved = approved.join(
        users.select(F.col("user_id").alias("agent_id"), "username", "city"), "agent_id"
    )
    return (
        approved.join(invitees, approved.agent_id == invitees.inviter_user_id, "left")
        .select(
            "agent_id",
            "username",
            "city",
            "agent_level",
            F.coalesce(F.col("referrals"), F.lit(0)).cast("bigint").alias("referrals"),
            F.coalesce(F.col("referred_deposits"), F.lit(0)).cast("decimal(28,2)").alias("referred_deposits"),
        )
        .orderBy(F.col("referrals").desc(), F.col("agent_id"))
        .limit(limit)
    )


def _group_money(users: DataFrame, fin: DataFrame, key: str) -> DataFrame:
    return (
        users.select("user_id", key)
        .join(fin.select("user_id", "total_deposits", "total_withdrawals", "balance"), "user_id", "left")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            _sum0("total_deposits").alias("total_deposits"),
            _sum0("total_withdrawals").alias("total_withdrawals"),
            money_avg(F.sum("total_deposits"), F.count("total_deposits")).alias("avg_deposit"),
            money_avg(F.sum("balance"), F.count("balance")).alias("avg_balance"),
            F.count_if(F.col("total_deposits") > 0).alias("deposited_users"),
        )
    )


def channel_performance(users: DataFrame, fin: DataFrame) -> DataFrame:
    """Acquisition channels by members, deposits and balances, largest total deposits first."""
    g = _group_money(users, fin, "reg_channel")
    return g.orderBy(F.col("total_deposits").desc(), F.col("reg_channel").asc_nulls_last()).select(
        F.coalesce(F.col("reg_channel"), F.lit("Unknown")).alias("channel"),
        "user_count",
        "total_deposits",
        "avg_deposit",
        "avg_balance",
        "deposited_users",
    )


def city_financials(users: DataFrame, fin: DataFrame, limit: int = 20) -> DataFrame:
    """The cities with the largest member deposits, with withdrawals and average balance."""
    g = _group_money(users, fin, "city")
    return (
        g.orderBy(F.col("total_deposits").desc(), F.col("city").asc_nulls_last())
        .limit(limit)
        .select(
            F.coalesce(F.col("city"), F.lit("Unknown")).alias("city"),
            "user_count",
            "total_deposits",
            "total_withdrawals",
            "avg_balance",
        )
    )


def zero_deposit_users(users: DataFrame, fin: DataFrame, devices: DataFrame, limit: int = 100) -> DataFrame:
    """The newest real members with a financial row but zero lifetime deposits (NULL sign-up first).

    Devices only add a column, so they are joined to the rows that made the list.
    """
    newest = F.col("create_time").desc_nulls_first(), F.col("user_id")
    return (
        users.where(F.col("is_test") == 0)
        .select(*WHO, "reg_channel", "create_time")
        .join(fin.where(F.col("total_deposits") == 0).select("user_id"), "user_id")
        .orderBy(*newest)
        .limit(limit)
        .join(devices.select("user_id", "last_active_time"), "user_id", "left")
        .orderBy(*newest)
    )


def high_balance_users(users: DataFrame, fin: DataFrame, limit: int = 20) -> DataFrame:
    """Members with the highest balance; NULL balances rank first."""
    _check_limit(limit)
    return (
        users.select(*WHO)
        .join(fin.select("user_id", "balance", "total_deposits", "total_withdrawals", "frozen_amount"), "user_id")
        .orderBy(F.col("balance").desc_nulls_first(), F.col("user_id"))
        .limit(limit)
    )


def new_users_summary(users: DataFrame, fin: DataFrame, days: int = 30) -> DataFrame:
    """Sign-up cohorts of the latest ``days`` sign-up days with their lifetime deposits."""
    return (
        users.where(F.col("create_time").isNotNull())
        .select("user_id", day_start(F.col("create_time")).alias("date"))
        .join(fin.select("user_id", "total_deposits"), "user_id", "left")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("new_users"),
            F.count_if(F.col("total_deposits") > 0).alias("deposited"),
            _sum0("total_deposits").alias("total_deposits"),
        )
        .orderBy(F.col("date").desc())
        .limit(days)
    )


def followup_due(
    users: DataFrame, followup: DataFrame, fin: DataFrame, devices: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Members whose next CRM follow-up is at or before ``as_of``, with balance and last activity."""
    due = followup.where(F.col("next_flow_up_time") <= F.lit(as_of).cast("timestamp_ntz"))
    return (
        due.join(users.select("user_id", "username", "phone"), "user_id")
        .join(fin.select("user_id", "balance"), "user_id", "left")
        .join(devices.select("user_id", "last_active_time"), "user_id", "left")
        .select("user_id", "username", "phone", "flow_up_time", "next_flow_up_time", "balance", "last_active_time")
    )


def city_top_depositors(users: DataFrame, fin: DataFrame, per_city: int = 3) -> DataFrame:
    """The largest depositors of every city (NULL city is its own group).

    ``row_number() <= k`` lets Spark insert a partial window group limit
    before the shuffle, so each task forwards at most k rows per city and a
    city holding most members does not land whole on one task.
    """
    w = Window.partitionBy("city").orderBy(F.col("total_deposits").desc(), F.col("user_id"))
    return (
        users.select("user_id", "city")
        .join(fin.where(F.col("total_deposits").isNotNull()).select("user_id", "total_deposits"), "user_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= per_city)
        .select("city", "rank", "user_id", "total_deposits")
    )
