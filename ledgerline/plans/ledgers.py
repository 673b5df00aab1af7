"""Ledger analytics: reconciliation, daily totals, cohorts and data-quality checks.

Per-user figures aggregate before any join, so a payer that holds a large
share of the ledger is reduced by map-side partial aggregation instead of
skewing a join. Where two ledgers feed one result they are stacked with a
tag and aggregated once rather than joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import channel_key


def _zero_total():
    return F.lit(0).cast("decimal(28,2)")


def _sum0(c):
    return F.coalesce(F.sum(c), _zero_total()).cast("decimal(28,2)")


def reconcile_deposit_totals(fin: DataFrame, deposits: DataFrame) -> DataFrame:
    """Members whose lifetime deposit figure differs from the sum of their deposit rows."""
    ledger = deposits.groupBy("user_id").agg(F.sum("amount").alias("ledger_total"), F.count(F.lit(1)).alias("ledger_rows"))
    j = fin.select("user_id", "total_deposits").join(ledger, "user_id", "full")
    out = j.select(
        "user_id",
        F.coalesce(F.col("total_deposits"), F.lit(0).cast("decimal(18,2)")).alias("financial_total"),
        F.coalesce(F.col("ledger_total"), _zero_total()).cast("decimal(28,2)").alias("ledger_total"),
        F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("bigint").alias("ledger_rows"),
    )
    out = out.withColumn("difference", (F.col("financial_total") - F.col("ledger_total")).cast("decimal(28,2)"))
    return out.where(F.col("difference") != 0)


def reconcile_wallet_balance(fin: DataFrame, wallet: DataFrame) -> DataFrame:
    """Members whose stored balance differs from the wallet feed's balance, or lacks one side."""
    j = fin.select("user_id", F.col("balance").alias("financial_balance")).join(
        wallet.select("user_id", F.col("balance").alias("wallet_balance")), "user_id", "full"
    )
    out = j.select(
        "user_id",
        "financial_balance",
        "wallet_balance",
        (F.col("financial_balance") - F.col("wallet_balance")).cast("decimal(18,2)").alias("difference"),
    )
    return out.where(
        F.col("financial_balance").isNull() | F.col("wallet_balance").isNull() | (F.col("financial_balance") != F.col("wallet_balance"))
    )


def _both_ledgers(deposits: DataFrame, withdrawals: DataFrame, *cols: str) -> DataFrame:
    d = deposits.select(F.lit("deposits").alias("ledger"), *cols)
    w = withdrawals.select(F.lit("withdrawals").alias("ledger"), *cols)
    return d.unionByName(w)


def daily_ledger_totals(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per day, ledger and raw status: rows, amount and distinct users."""
    rows = _both_ledgers(deposits, withdrawals, "user_id", "amount", "status", "create_time")
    return rows.groupBy(F.to_date("create_time").alias("day"), "ledger", "status").agg(
        F.count(F.lit(1)).alias("row_count"),
        _sum0("amount").alias("amount"),
        F.countDistinct("user_id").alias("users"),
    )


def deposit_channel_daily(deposits: DataFrame) -> DataFrame:
    """Per day and normalised channel: deposit rows, amount and distinct payers."""
    return deposits.groupBy(F.to_date("create_time").alias("day"), channel_key(F.col("channel")).alias("channel_key")).agg(
        F.count(F.lit(1)).alias("deposits"),
        _sum0("amount").alias("amount"),
        F.countDistinct("user_id").alias("payers"),
    )


def first_deposit_conversion(users: DataFrame, deposits: DataFrame, window_days: int = 7) -> DataFrame:
    """Per sign-up month: sign-ups, members who deposited within ``window_days`` of signing up, and the rate.

    Deposits are first reduced to one row per member and day (first and last
    time of that day), so a member with a huge number of deposits brings at
    most one row per day to the join. The check stays exact: a day strictly
    inside the window counts if it has any deposit, the sign-up day if its
    last deposit is at or after sign-up, and the closing day if its first
    deposit is before the window ends.
    """
    signup = users.where(F.col("create_time").isNotNull()).select("user_id", F.col("create_time").alias("signed_up"))
    per_day = deposits.groupBy("user_id", F.to_date("create_time").alias("d")).agg(
        F.min("create_time").alias("first_at"), F.max("create_time").alias("last_at")
    )
    end = F.col("signed_up") + F.make_dt_interval(F.lit(window_days))
    start_day, end_day = F.to_date("signed_up"), F.to_date(end)
    hit = (
        ((F.col("d") > start_day) & (F.col("d") < end_day))
        | ((F.col("d") == start_day) & (F.col("last_at") >= F.col("signed_up")) & (F.col("first_at") < end))
        | ((F.col("d") == end_day) & (F.col("first_at") < end) & (F.col("last_at") >= F.col("signed_up")))
    )
    converted = (
        per_day.join(signup, "user_id")
        .where((F.col("d") >= start_day) & (F.col("d") <= end_day) & hit)
        .select("user_id")
        .distinct()
        .withColumn("converted", F.lit(True))
    )
    return (
        signup.join(converted, "user_id", "left")
        .groupBy(F.trunc(F.to_date("signed_up"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("signups"), F.count_if(F.col("converted")).alias("converted"))
        .withColumn("rate", F.col("converted") / F.col("signups"))
    )


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def cohort_monthly_deposits(users: DataFrame, deposits: DataFrame) -> DataFrame:
    """Deposit activity of each sign-up month cohort per month offset (negative before sign-up).

    Deposits are summed per member and month before the join, so each member
    brings one row per active month and the distinct payer count is a plain
    row count.
    """
    cohort = users.where(F.col("create_time").isNotNull()).select("user_id", F.col("create_time").alias("signed_up"))
    per_month = deposits.groupBy("user_id", F.trunc(F.to_date("create_time"), "month").alias("paid_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    return (
        per_month.join(cohort, "user_id")
        .groupBy(
            F.trunc(F.to_date("signed_up"), "month").alias("cohort_month"),
            (_month_index(F.col("paid_month")) - _month_index(F.col("signed_up"))).cast("int").alias("month_offset"),
        )
        .agg(
            F.count(F.lit(1)).alias("payers"),
            F.sum("n").cast("bigint").alias("deposits"),
            F.sum("amt").cast("decimal(28,2)").alias("amount"),
        )
    )


def rolling_7day_deposits(deposits: DataFrame, days: int = 7) -> DataFrame:
    """Daily deposit totals on a gap-free calendar with a trailing ``days``-day sum.

    The calendar spans the ledger's first to last day, one row per day, so it
    grows with the date range and not with the data; the rolling sum is a
    window over that calendar.
    """
    daily = deposits.groupBy(F.to_date("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("daily_rows"), _sum0("amount").alias("daily_amount")
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    filled = calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce(F.col("daily_rows"), F.lit(0)).cast("bigint").alias("daily_rows"),
        F.coalesce(F.col("daily_amount"), _zero_total()).alias("daily_amount"),
    )
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.withColumn("rolling_7d", F.sum("daily_amount").over(w).cast("decimal(28,2)"))


def withdrawal_turnaround(withdrawals: DataFrame, completed_status: str = "2") -> DataFrame:
    """Seconds from request to completion of completed withdrawals, per raw payout channel."""
    secs = F.timestamp_diff("SECOND", F.col("create_time"), F.col("update_time"))
    return (
        withdrawals.where((F.col("status") == completed_status) & F.col("update_time").isNotNull())
        .select("channel", secs.alias("secs"))
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("completed"),
            F.avg("secs").cast("double").alias("avg_seconds"),
            F.max("secs").cast("bigint").alias("max_seconds"),
        )
    )


def user_ledger_summary(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Per member: deposit and withdrawal counts and totals, net, first and last deposit time."""
    rows = _both_ledgers(deposits, withdrawals, "user_id", "amount", "create_time")
    is_d = F.col("ledger") == "deposits"
    is_w = F.col("ledger") == "withdrawals"
    out = rows.groupBy("user_id").agg(
        F.count_if(is_d).alias("deposit_count"),
        _sum0(F.when(is_d, F.col("amount"))).alias("deposit_total"),
        F.count_if(is_w).alias("withdrawal_count"),
        _sum0(F.when(is_w, F.col("amount"))).alias("withdrawal_total"),
        F.min(F.when(is_d, F.col("create_time"))).alias("first_deposit_at"),
        F.max(F.when(is_d, F.col("create_time"))).alias("last_deposit_at"),
    )
    return out.select(
        "user_id",
        "deposit_count",
        "deposit_total",
        "withdrawal_count",
        "withdrawal_total",
        (F.col("deposit_total") - F.col("withdrawal_total")).cast("decimal(28,2)").alias("net"),
        "first_deposit_at",
        "last_deposit_at",
    )


def orphan_ledger_users(users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, wallet: DataFrame) -> DataFrame:
    """Ledger and wallet user ids that are not members, with their row counts per table."""
    parts = [
        t.groupBy("user_id").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source_table"), "user_id", "row_count")
        for name, t in (("deposits", deposits), ("withdrawals", withdrawals), ("wallet_details", wallet))
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.join(users.select("user_id"), "user_id", "left_anti").select("source_table", "user_id", "row_count")


def dangling_inviters(users: DataFrame, agents: DataFrame) -> DataFrame:
    """Inviter ids that name no member, with how many members name them."""
    counts = (
        agents.where(F.col("inviter_user_id").isNotNull())
        .groupBy("inviter_user_id")
        .agg(F.count(F.lit(1)).alias("invitees"))
    )
    return counts.join(users.select(F.col("user_id").alias("inviter_user_id")), "inviter_user_id", "left_anti")


def approx_distinct_payers_daily(deposits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct depositors per day (HyperLogLog++, relative standard deviation ``rsd``)."""
    return deposits.groupBy(F.to_date("create_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("payers_estimate")
    )


def approx_deposit_quantiles(deposits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 deposit amount per normalised channel.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its
    rank error is at most ``n / accuracy``, well inside 1% of the group.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        deposits.groupBy(channel_key(F.col("channel")).alias("channel_key"))
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
        .select(
            "channel_key",
            "row_count",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def channel_status_mix(deposits: DataFrame) -> DataFrame:
    """Per normalised payment channel and raw status: deposits, amount and share of the channel's deposits.

    Shows which channels leave payments pending or failed. The per-channel
    totals come from a window over the small grouped result, not over the
    ledger.
    """
    per = deposits.groupBy(channel_key(F.col("channel")).alias("channel_key"), "status").agg(
        F.count(F.lit(1)).alias("deposits"), _sum0("amount").alias("amount")
    )
    total = F.sum("deposits").over(Window.partitionBy("channel_key"))
    share = F.round(F.col("deposits").cast("decimal(38,6)") / total.cast("decimal(38,6)"), 4).cast("decimal(5,4)")
    return per.select("channel_key", "status", "deposits", "amount", share.alias("share"))


def withdrawal_funding(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Which deposits paid for each completed withdrawal, oldest first, and what no deposit covers.

    Think of a member's deposits as laid end to end. Withdrawals use them up from the
    start; what one of them can't cover is never taken from later deposits. So each
    withdrawal covers a stretch that begins where the one before it ended, and the stretch
    ends at ``withdrawn + min(0, lowest (deposited - withdrawn) so far)``. The ends of
    deposits and withdrawals cut the line into pieces, each of which belongs to one deposit
    and one withdrawal; no pairs are tried.
    """
    taken = withdrawals.where((F.col("status") == "2") & (F.col("amount") > 0)).select("user_id", "create_time", "amount", F.lit(1).alias("out"))
    given = deposits.where(F.col("amount") > 0).select("user_id", "create_time", "amount", F.lit(0).alias("out"))
    amount = F.col("amount").cast("decimal(28,2)")
    # A deposit comes before a withdrawal of the same time.
    so_far = Window.partitionBy("user_id").orderBy("create_time", "out").rowsBetween(Window.unboundedPreceding, 0)
    rows = given.unionByName(taken).withColumns(
        {"given": F.sum(F.when(F.col("out") == 0, amount).otherwise(0)).over(so_far), "taken": F.sum(amount * F.col("out")).over(so_far)}
    )
    short = F.least(F.lit(0), F.min(F.when(F.col("out") == 1, F.col("given") - F.col("taken"))).over(so_far))
    rows = rows.withColumn("end", F.when(F.col("out") == 0, F.col("given")).otherwise(F.col("taken") + F.coalesce(short, F.lit(0))))
    line = Window.partitionBy("user_id").orderBy("end", "create_time", "out")
    ahead = line.rowsBetween(0, Window.unboundedFollowing)
    at = lambda out: F.first(F.when(F.col("out") == out, F.col("create_time")), ignorenulls=True).over(ahead)
    pieces = rows.select(
        "user_id", at(1).alias("withdrawn_at"), at(0).alias("deposited_at"), (F.col("end") - F.coalesce(F.lag("end").over(line), F.lit(0))).alias("amount")
    )
    pieces = pieces.where("amount > 0 AND withdrawn_at IS NOT NULL")
    by_withdrawal = Window.partitionBy("user_id").orderBy("create_time")
    covered = F.col("end") - F.coalesce(F.lag("end").over(by_withdrawal), F.lit(0))
    rest = rows.where("out = 1").select("user_id", F.col("create_time").alias("withdrawn_at"), F.lit(None).cast("timestamp_ntz").alias("deposited_at"), (F.col("amount") - covered).alias("amount"))
    return pieces.unionByName(rest.where("amount > 0")).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
