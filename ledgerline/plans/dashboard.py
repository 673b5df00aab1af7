"""Dashboard figures over the member tables.

Category splits group on the raw value first and label afterwards, so a
NULL (shown as ``Unknown``) and a stored ``Unknown`` stay two rows. Every
sort spells out its NULL order and ends on the raw key, so limits are
stable. Test and banned members are not excluded anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import day_start


def _zero_total():
    return F.lit(0).cast("decimal(28,2)")


def summary(users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, wallet: DataFrame) -> DataFrame:
    """One row of member counts and ledger totals.

    The four tables are narrowed to the columns each figure needs, stacked
    with a source tag and aggregated once, so each table is scanned once and
    no join is needed.
    """
    src = F.col("src")
    u = users.select(F.lit("u").alias("src"), "user_status", "is_test", F.lit(None).cast("decimal(18,2)").alias("amount"))
    d = deposits.select(F.lit("d").alias("src"), F.lit(None).cast("smallint"), F.lit(None).cast("smallint"), "amount")
    w = withdrawals.select(F.lit("w").alias("src"), F.lit(None).cast("smallint"), F.lit(None).cast("smallint"), "amount")
    b = wallet.select(F.lit("b").alias("src"), F.lit(None).cast("smallint"), F.lit(None).cast("smallint"), F.col("balance"))
    rows = u.union(d).union(w).union(b)

    def total(tag: str) -> Column:
        return F.coalesce(F.sum(F.when(src == tag, F.col("amount"))), _zero_total()).cast("decimal(28,2)")

    return rows.agg(
        F.count_if(src == "u").alias("total_users"),
        F.count_if((src == "u") & (F.col("user_status") == 0)).alias("active_users"),
        F.count_if((src == "u") & (F.col("user_status") == 1)).alias("banned_users"),
        F.count_if((src == "u") & (F.col("is_test") == 1)).alias("test_users"),
        total("d").alias("total_deposits"),
        total("w").alias("total_withdrawals"),
        total("b").alias("total_balance"),
        F.count_if(src == "d").alias("total_recharges"),
    ).select(
        "*",
        F.lit(0).alias("approved_agents"),
        F.lit(0).alias("total_frozen"),
        F.lit(0).alias("avg_deposit"),
    )


def registrations_over_time(users: DataFrame) -> DataFrame:
    """Sign-ups per calendar day (zoneless midnight), ascending; days without sign-ups are absent."""
    return (
        users.where(F.col("create_time").isNotNull())
        .groupBy(day_start(F.col("create_time")).alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("date")
    )


def category_counts(df: DataFrame, column: str, label: str, limit: int | None = None) -> DataFrame:
    """Rows per raw value of ``column``, labelled ``Unknown`` for NULL after grouping.

    Largest count first, ties to the smaller raw value with NULL last. With
    ``limit`` only that many groups are kept (a top-k, not a full sort).
    """
    g = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    g = g.orderBy(F.col("count").desc(), F.col(column).asc_nulls_last())
    if limit is not None:
        g = g.limit(limit)
    return g.select(F.coalesce(F.col(column), F.lit("Unknown")).alias(label), "count")


def top_cities(users: DataFrame, limit: int = 15) -> DataFrame:
    """The cities with the most members; NULL city is shown as ``Unknown``."""
    return category_counts(users, "city", "city", limit)


def platform_split(users: DataFrame) -> DataFrame:
    """Members per raw registration platform (``reg_source``)."""
    return category_counts(users, "reg_source", "platform")


def channel_split(users: DataFrame) -> DataFrame:
    """Members per raw acquisition channel (``reg_channel``)."""
    return category_counts(users, "reg_channel", "channel")


def im_status(user_im: DataFrame) -> DataFrame:
    """Members per raw chat presence status."""
    return category_counts(user_im, "im_user_status", "status")


AGENT_STATUS_LABELS = {0: "Not Applied", 1: "Pending", 2: "Rejected", 3: "Approved"}


def agent_funnel(user_agents: DataFrame) -> DataFrame:
    """Rows per agent status code in code order; unknown codes are each their own ``Unknown`` row."""
    code = F.col("agent_status")
    label = None
    for k, v in AGENT_STATUS_LABELS.items():
        label = F.when(code == k, F.lit(v)) if label is None else label.when(code == k, F.lit(v))
    return (
        user_agents.where(code.isNotNull())
        .groupBy("agent_status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("agent_status")
        .select(label.otherwise(F.lit("Unknown")).alias("status"), "count")
    )


def bucket_counts(df: DataFrame, column: str, bounds: list[tuple]) -> DataFrame:
    """Rows per value range; the first matching range wins and NULL falls in the last one.

    ``bounds`` lists ``(op, limit, label)`` with op ``eq`` or ``lt``, then a
    final ``(None, None, label)``. Ranges are ordered by the smallest value
    they hold, NULL last; empty ranges are absent.
    """
    v = F.col(column)
    expr = None
    for op, limit, lab in bounds[:-1]:
        cond = (v == limit) if op == "eq" else (v < limit)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    expr = expr.otherwise(F.lit(bounds[-1][2]))
    return (
        df.groupBy(expr.alias("range"))
        .agg(F.count(F.lit(1)).alias("count"), F.min(v).alias("_lo"))
        .orderBy(F.col("_lo").asc_nulls_last(), F.col("range"))
        .select("range", "count")
    )


# Balance ranges: exactly 0, then upper bounds; the last range takes the rest and NULL.
BALANCE_RANGES = [
    ("eq", 0, "0"),
    ("lt", 100, "1-100"),
    ("lt", 500, "100-500"),
    ("lt", 1000, "500-1000"),
    ("lt", 5000, "1000-5000"),
    (None, None, "5000+"),
]
# Lifetime deposit ranges, same rule.
DEPOSIT_RANGES = [
    ("eq", 0, "No Deposit"),
    ("lt", 500, "1-500"),
    ("lt", 1000, "500-1000"),
    ("lt", 5000, "1000-5000"),
    ("lt", 10000, "5000-10000"),
    (None, None, "10000+"),
]


def balance_distribution(user_financials: DataFrame) -> DataFrame:
    """Members per balance range; negative balances land in ``1-100``, NULL in ``5000+``."""
    return bucket_counts(user_financials, "balance", BALANCE_RANGES)


def deposit_distribution(user_financials: DataFrame) -> DataFrame:
    """Members per lifetime deposit range; NULL lands in ``10000+``."""
    return bucket_counts(user_financials, "total_deposits", DEPOSIT_RANGES)


def member_levels(user_agents: DataFrame) -> DataFrame:
    """Rows per member level, labelled ``Level n`` or ``Level Unknown``, numeric order, NULL last."""
    lvl = F.col("member_level")
    return (
        user_agents.groupBy("member_level")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(lvl.asc_nulls_last())
        .select(F.concat(F.lit("Level "), F.coalesce(lvl.cast("string"), F.lit("Unknown"))).alias("level"), "count")
    )


def daily_active_users(user_devices: DataFrame, days: int = 30) -> DataFrame:
    """Members by the day they were last seen, for the latest ``days`` days with data, newest first."""
    return (
        user_devices.where(F.col("last_active_time").isNotNull())
        .groupBy(day_start(F.col("last_active_time")).alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("date").desc())
        .limit(days)
    )


def share_of_total(users: DataFrame, user_im: DataFrame) -> DataFrame:
    """Whole-number percentage of members per category of the platform, channel and chat splits.

    Each split is a small grouped result; its total comes from a window over
    that split only, and the percentage is computed in exact decimals and
    rounded half away from zero.
    """
    from pyspark.sql import Window

    parts = [
        platform_split(users).select(F.lit("platform").alias("split"), F.col("platform").alias("label"), "count"),
        channel_split(users).select(F.lit("channel").alias("split"), F.col("channel").alias("label"), "count"),
        im_status(user_im).select(F.lit("im_status").alias("split"), F.col("status").alias("label"), "count"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    total = F.sum("count").over(Window.partitionBy("split"))
    pct = F.round(F.col("count").cast("decimal(38,0)") * 100 / total.cast("decimal(38,0)"), 0)
    return rows.select("split", "label", "count", pct.cast("int").alias("percent"))
