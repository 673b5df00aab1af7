"""Member search, paging, lookup and the wide member row.

Search filters are ANDed; a text filter that is ``None`` or empty is off,
while 0 is a real value for a numeric one. Only the satellite tables a
filter or the output needs are joined, and a filter on a satellite column
turns its left join into an inner join (Catalyst does this on its own).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import strip_space
from ..operators.components import connected_groups, lookup
from ..schemas import SATELLITES, table_columns
from ..tables import cut_lineage

LIST_COLUMNS = [
    "user_id", "username", "phone", "email", "city", "gender", "user_status", "is_test", "reg_channel",
    "reg_source", "create_time", "balance", "total_deposits", "total_withdrawals", "frozen_amount",
    "recharge_count", "agent_status", "agent_level", "member_level", "last_active_time",
]
_FIN_COLS = ["balance", "total_deposits", "total_withdrawals", "frozen_amount", "recharge_count"]
_AGENT_COLS = ["agent_status", "agent_level", "member_level"]


@dataclass(frozen=True)
class MemberFilter:
    """The member list's optional filters; ``None`` (or ``""`` for text) switches one off."""

    search: str | None = None
    city: str | None = None
    status: int | None = None
    agent_status: int | None = None
    reg_channel: str | None = None
    reg_source: str | None = None
    min_deposit: Decimal | float | None = None
    max_deposit: Decimal | float | None = None


def like_pattern(search: str) -> str:
    """``%search%`` for ILIKE: ``%`` and ``_`` stay wildcards; a backslash that escapes nothing is dropped."""
    pairs = re.sub(r"(?s)\\(.?)", lambda pair: pair[0] if pair[1] in tuple("%_\\") else pair[1], search)
    return f"%{pairs}%"


def _on(v) -> bool:
    return v is not None and v != ""


def _predicates(f: MemberFilter) -> tuple[list[Column], set[str]]:
    preds, needs = [], set()
    if _on(f.search):
        pat = like_pattern(f.search)
        preds.append(F.coalesce(F.col("username").ilike(pat), F.lit(False)) | F.coalesce(F.col("phone").ilike(pat), F.lit(False)))
    if _on(f.city):
        preds.append(F.col("city") == f.city)
    if f.status is not None:
        preds.append(F.col("user_status") == f.status)
    if _on(f.reg_channel):
        preds.append(F.col("reg_channel") == f.reg_channel)
    if _on(f.reg_source):
        preds.append(F.col("reg_source") == f.reg_source)
    if f.agent_status is not None:
        preds.append(F.col("agent_status") == f.agent_status)
        needs.add("agents")
    if f.min_deposit is not None:
        preds.append(F.col("total_deposits") >= F.lit(Decimal(str(f.min_deposit))))
        needs.add("fin")
    if f.max_deposit is not None:
        preds.append(F.col("total_deposits") <= F.lit(Decimal(str(f.max_deposit))))
        needs.add("fin")
    return preds, needs


def _joined(users, fin, agents, devices, needs: set[str], full: bool) -> DataFrame:
    df = users
    if full or "fin" in needs:
        df = df.join(fin.select("user_id", *_FIN_COLS), "user_id", "left")
    if full or "agents" in needs:
        df = df.join(agents.select("user_id", *_AGENT_COLS), "user_id", "left")
    if full:
        df = df.join(devices.select("user_id", "last_active_time"), "user_id", "left")
    return df


def search_users(users, fin, agents, devices, f: MemberFilter) -> DataFrame:
    """Members matching every active filter, with the list columns."""
    preds, needs = _predicates(f)
    df = _joined(users, fin, agents, devices, needs, full=True)
    if preds:
        df = df.where(reduce(lambda a, b: a & b, preds))
    return df.select(*LIST_COLUMNS)


def count_users(users, fin, agents, devices, f: MemberFilter) -> DataFrame:
    """The number of matching members, joining only the satellites a filter uses."""
    preds, needs = _predicates(f)
    df = _joined(users, fin, agents, devices, needs, full=False)
    if preds:
        df = df.where(reduce(lambda a, b: a & b, preds))
    return df.agg(F.count(F.lit(1)).alias("total"))


def page_users(users, fin, agents, devices, f: MemberFilter, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of matches, newest sign-ups first (NULL first), then ``user_id``.

    Runs as a top-k with offset: each task keeps only ``page * page_size``
    rows, so the cost grows with the page number, not with the table. The page
    is picked with the satellites that a filter uses; the list's other columns
    are then joined to its few rows.
    """
    if page < 1 or not 1 <= page_size <= 200:
        raise ValueError("page must be >= 1 and page_size between 1 and 200")
    offset = (page - 1) * page_size
    newest = F.col("create_time").desc_nulls_first(), F.col("user_id")
    preds, needs = _predicates(f)
    matching = _joined(users, fin, agents, devices, needs, full=False)
    if preds:
        matching = matching.where(reduce(lambda a, b: a & b, preds))
    rows = matching.select(*users.columns).orderBy(*newest).offset(offset).limit(page_size)
    pos = F.row_number().over(Window.orderBy(*newest)) + offset
    rows = rows.select(pos.cast("bigint").alias("position"), "*")
    return _joined(rows, fin, agents, devices, set(), full=True).select("position", *LIST_COLUMNS)


def member_wide(users, fin, agents, devices, im, followup) -> DataFrame:
    """One row per member with all 50 columns of the six tables; missing satellite values are NULL."""
    df = users
    for sat in (fin, agents, devices, im, followup):
        df = df.join(sat, "user_id", "left")
    cols = table_columns("users")
    for name in SATELLITES:
        cols += [c for c in table_columns(name) if c != "user_id"]
    return df.select(*cols)


PROFILE_EXCLUDED = ("agent_user_id", "direct_parent")


def user_profile(users, fin, agents, devices, im, followup, ids: DataFrame) -> DataFrame:
    """Full profiles (48 columns) of the given ``user_id``s that exist; unknown ids give no row."""
    wanted = ids.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    found = users.join(wanted, "user_id", "left_semi")
    wide = member_wide(found, fin, agents, devices, im, followup)
    return wide.drop(*PROFILE_EXCLUDED)


def user_referrals(users, fin, agents) -> DataFrame:
    """Direct invitees of every inviter (one hop), with deposits and balance where known."""
    return (
        agents.where(F.col("inviter_user_id").isNotNull())
        .select("user_id", "inviter_user_id")
        .join(users.select("user_id", "username", "phone", "city", "create_time"), "user_id")
        .join(fin.select("user_id", "total_deposits", "balance"), "user_id", "left")
        .select("inviter_user_id", "user_id", "username", "phone", "city", "create_time", "total_deposits", "balance")
    )


def label_users(users, fin, devices) -> DataFrame:
    """The member list as displayed: status label, money with 0 for missing, last active as a date."""
    zero = F.lit(0).cast("decimal(18,2)")
    return (
        users.select("user_id", "username", "user_status")
        .join(fin.select("user_id", "balance", "total_deposits"), "user_id", "left")
        .join(devices.select("user_id", "last_active_time"), "user_id", "left")
        .select(
            "user_id",
            "username",
            F.when(F.col("user_status") == 0, F.lit("Active")).otherwise(F.lit("Banned")).alias("status_label"),
            F.coalesce(F.col("balance"), zero).alias("balance"),
            F.coalesce(F.col("total_deposits"), zero).alias("total_deposits"),
            F.to_date(F.col("last_active_time")).alias("last_active_date"),
        )
    )


def stub_users(users, fin, agents, devices, im, followup) -> DataFrame:
    """Members with no row in any satellite: accounts known only from payment feeds.

    The satellites' ids are stacked into one column and anti-joined once.
    """
    ids = reduce(lambda a, b: a.union(b), [s.select("user_id") for s in (fin, agents, devices, im, followup)])
    return users.join(ids, "user_id", "left_anti").select("user_id", "username", "phone", "create_time", "update_time")


def _digits(phone: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(phone, r"\.0$", ""), r"[^0-9]", "")


def phone_key(phone: Column) -> Column:
    """The last 10 digits of a phone (after dropping a trailing ``.0``); NULL when fewer than 10."""
    digits = _digits(phone)
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def _shared(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    return (
        df.select(key.alias(key_name), "user_id")
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.count(F.lit(1)).alias("user_count"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("user_count") >= 2)
    )


def device_key(device_id: Column) -> Column:
    """A device id without surrounding white space and in lower case; NULL when nothing is left."""
    key = F.lower(strip_space(device_id))
    return F.when(key != "", key)


#: International numbers have at most 15 digits; longer ones are typing errors and link nobody.
PHONE_DIGITS = 15


def linked_accounts(users: DataFrame, user_devices: DataFrame) -> DataFrame:
    """Accounts joined by any chain of shared phones and devices, with the size of their group and how many are banned.

    Every account is linked with the smallest account of each phone and device that it
    shares, so a phone of many accounts costs one link for each of them.
    """
    number = F.when(F.length(_digits(F.col("phone"))) <= PHONE_DIGITS, phone_key(F.col("phone")))
    phones = users.select("user_id", F.concat(F.lit("phone "), number).alias("key"))
    devices = user_devices.select("user_id", F.concat(F.lit("device "), device_key(F.col("device_id"))).alias("key"))
    keys = cut_lineage(phones.unionByName(devices).where(F.col("key").isNotNull()))
    shared = keys.groupBy("key").agg(F.min("user_id").alias("smallest"), F.max("user_id").alias("largest"))
    shared = shared.where("smallest < largest").select("key", "smallest")
    groups = connected_groups(lookup(keys, shared, "key").select(F.col("user_id").alias("a"), F.col("smallest").alias("b")))
    banned = users.where("user_status = 1").select(F.col("user_id").alias("node"), F.lit(1).alias("is_banned"))
    sizes = groups.join(banned, "node", "left").groupBy("group_id")
    sizes = sizes.agg(F.count(F.lit(1)).alias("accounts"), F.count("is_banned").alias("banned"))
    return lookup(groups, sizes, "group_id").select(F.col("node").alias("user_id"), "group_id", "accounts", "banned")


def duplicate_phone_accounts(users: DataFrame) -> DataFrame:
    """Phone numbers held by two or more accounts, with the account ids (ascending)."""
    return _shared(users, phone_key(F.col("phone")), "phone_key")


def shared_device_accounts(user_devices: DataFrame) -> DataFrame:
    """Device ids used by two or more accounts (trimmed, case-insensitive), with the account ids."""
    return _shared(user_devices, device_key(F.col("device_id")), "device_key")
