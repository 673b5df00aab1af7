"""Decoding raw feed records into typed ledger, wallet and identity rows.

Each landed record is parsed once into a variant. Fields are resolved under
their drifting keys (see :mod:`ledgerline.functions.records`), cleaned with
native expressions and checked. A record its feed's table cannot take is not
dropped silently: it is returned by :func:`feed_rejects` with the reason.

Every decoded row carries ``_ord``, its arrival order
``(run_seq, feed rank, file, row_no)``, which the merges fold on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import canonical_time_text, finish_text, opaque, strip_space, time_from_canonical
from ..functions.records import (
    KeyResolver,
    money_or_zero,
    value_decimal,
    value_text,
    value_time_text,
)
from ..schemas import FEED_ALIASES, FEEDS, ID_KEYS, LEDGER_WIDTH, USER_ALIASES

LEDGER_COLUMNS = ["user_id", "username", "phone", "amount", "status", "channel", "create_time", "update_time"]
WALLET_COLUMNS = ["user_id", "username", "phone", "balance", "total_deposits", "total_withdrawals", "update_time"]


def feed_rank(feed: Column) -> Column:
    """Position of a feed in a sync run: deposits, withdrawals, then wallet."""
    out = None
    for i, name in enumerate(FEEDS):
        out = F.when(feed == name, F.lit(i)) if out is None else out.when(feed == name, F.lit(i))
    return out.otherwise(F.lit(len(FEEDS)))


def arrival_order(df: DataFrame) -> Column:
    return F.struct(
        F.col("run_seq").alias("run_seq"),
        feed_rank(F.col("feed")).alias("feed_rank"),
        F.col("file").alias("file"),
        F.col("row_no").alias("row_no"),
    )


def _by_feed(per_feed: dict[str, Column]) -> Column:
    """One expression that picks the feed's own variant of a field."""
    out = None
    for feed, expr in per_feed.items():
        out = F.when(F.col("feed") == feed, expr) if out is None else out.when(F.col("feed") == feed, expr)
    return out


_LEDGERS = ("deposits", "withdrawals")
# field -> (kind, width, feeds that have it)
_FEED_FIELDS = {
    "username": ("text", LEDGER_WIDTH["username"], FEEDS),
    "phone": ("text", LEDGER_WIDTH["phone"], FEEDS),
    "amount": ("money", None, _LEDGERS),
    "status": ("text", LEDGER_WIDTH["status"], _LEDGERS),
    "channel": ("text", LEDGER_WIDTH["channel"], _LEDGERS),
    "create_time": ("time", None, _LEDGERS),
    "update_time": ("time", None, FEEDS),
    "balance": ("money", None, ("wallet",)),
}
_USER_FIELDS = {
    "phone": ("text", 20),
    "username": ("text", 100),
    "update_time": ("time", None),
}
# Prefix of the identity fields beside the ledger fields of the same name.
_MEMBER = "member_"


def _typed(df: DataFrame, picks: dict[str, tuple]) -> DataFrame:
    """Turn picked ``(_pk_<field>, _pt_<field>)`` type/text columns into typed, cleaned ``<field>`` columns.

    Each step is its own projection, so the stripped text and the
    canonical time text are computed once and not re-evaluated inside the
    branches that use them.
    """
    stage = []
    for field, (kind, _w) in picks.items():
        k, t = F.col("_pk_" + field), F.col("_pt_" + field)
        if kind == "text":
            stage.append(strip_space(value_text(k, t)).alias("_x_" + field))
        elif kind == "money":
            stage.append(value_decimal(k, t).alias("_x_" + field))
        else:
            stage.append(canonical_time_text(value_time_text(k, t), keep_fraction=False).alias("_x_" + field))
    df = df.select("*", value_decimal(F.col("_pk_id"), F.col("_pt_id")).alias("_idd"), *stage)
    final = [F.col("_idd").try_cast("bigint").alias("user_id")]
    for field, (kind, width) in picks.items():
        x = F.col("_x_" + field)
        if kind == "text":
            final.append(finish_text(x, width).alias(field))
        elif kind == "money":
            final.append(money_or_zero(x).alias(field))
        else:
            final.append(time_from_canonical(x).alias(field))
    return df.select("*", *final)


def _cleanup(df: DataFrame, resolver: KeyResolver) -> DataFrame:
    tmp = [c for c in df.columns if c.startswith(("_pk_", "_pt_", "_x_")) or c in ("_v", "_idd")]
    return resolver.drop_keys(df).drop(*tmp)


def decode_records(feed_records: DataFrame, members: bool = False) -> DataFrame:
    """Every record of every feed, typed in one pass, with ``reject_reason`` NULL when usable.

    Ledger rows get ``amount`` and ``create_time``, wallet rows ``balance`` and
    the zero totals; each field is read under its own feed's keys. With
    ``members`` the same pass also reads what :func:`identities_from` returns.
    """
    df = feed_records.select(
        "*",
        F.try_parse_json(F.col("record")).alias("_v"),
        F.lower(F.col("file")).endswith(".xlsx").alias("_xlsx"),
    )
    r = KeyResolver("_v", "_xlsx")
    all_keys = list(ID_KEYS)
    for f in FEEDS:
        for keys in FEED_ALIASES[f].values():
            all_keys += keys
    user_fields = _USER_FIELDS if members else {}
    for f in user_fields:
        all_keys += USER_ALIASES[f]
    df = r.add_keys(df, all_keys)
    picks = [r.pick(ID_KEYS, "kind").alias("_pk_id"), r.pick(ID_KEYS, "txt").alias("_pt_id")]
    for field, (_kind, _w, feeds) in _FEED_FIELDS.items():
        for part, prefix in (("kind", "_pk_"), ("txt", "_pt_")):
            picks.append(_by_feed({f: r.pick(FEED_ALIASES[f][field], part) for f in feeds}).alias(prefix + field))
    for f in user_fields:
        picks += [r.pick(USER_ALIASES[f], part).alias(f"{prefix}{_MEMBER}{f}") for part, prefix in (("kind", "_pk_"), ("txt", "_pt_"))]
    df = df.select("*", *picks)
    df = _typed(df, {f: (k, w) for f, (k, w, _) in _FEED_FIELDS.items()} | {_MEMBER + f: x for f, x in user_fields.items()})
    zero = F.lit(0).cast("decimal(18,2)")
    is_wallet = F.col("feed") == "wallet"
    reason = (
        F.when(~F.col("feed").isin(FEEDS), F.lit("unknown_feed"))
        .when(F.col("_pk_id").isNull(), F.lit("missing_id"))
        .when(F.col("user_id").isNull(), F.lit("bad_id"))
        .when(F.col("feed").isin(list(_LEDGERS)) & F.col("create_time").isNull(), F.lit("missing_create_time"))
    )
    df = df.select(
        "*",
        F.when(is_wallet, zero).alias("total_deposits"),
        F.when(is_wallet, zero).alias("total_withdrawals"),
        opaque(reason).alias("reject_reason"),
        arrival_order(df).alias("_ord"),
    )
    return _cleanup(df, r)


def decode_ledger(feed_records: DataFrame, feed: str) -> DataFrame:
    """All records of one ledger feed, typed, with ``reject_reason``."""
    if feed not in _LEDGERS:
        raise ValueError(f"not a ledger feed: {feed}")
    return decode_records(feed_records.where(F.col("feed") == feed))


def decode_wallet(feed_records: DataFrame) -> DataFrame:
    """All wallet records, typed, with ``reject_reason``."""
    return decode_records(feed_records.where(F.col("feed") == "wallet"))


def decode_identities(feed_records: DataFrame) -> DataFrame:
    """User identity fields of every record, in any feed, with ``reject_reason``."""
    df = feed_records.select(
        "*",
        F.try_parse_json(F.col("record")).alias("_v"),
        F.lower(F.col("file")).endswith(".xlsx").alias("_xlsx"),
    )
    r = KeyResolver("_v", "_xlsx")
    df = r.add_keys(df, list(ID_KEYS) + [k for keys in USER_ALIASES.values() for k in keys])
    picks = [r.pick(ID_KEYS, "kind").alias("_pk_id"), r.pick(ID_KEYS, "txt").alias("_pt_id")]
    for f in _USER_FIELDS:
        picks += [r.pick(USER_ALIASES[f], "kind").alias("_pk_" + f), r.pick(USER_ALIASES[f], "txt").alias("_pt_" + f)]
    df = _typed(df.select("*", *picks), _USER_FIELDS)
    reason = F.when(F.col("_pk_id").isNull(), F.lit("missing_id")).when(F.col("user_id").isNull(), F.lit("bad_id"))
    df = df.select("*", opaque(reason).alias("reject_reason"), arrival_order(df).alias("_ord"))
    return _cleanup(df, r)


def identities_from(decoded: DataFrame) -> DataFrame:
    """The usable rows of :func:`decode_identities`, from records decoded with ``members``."""
    fields = (F.col(_MEMBER + f).alias(f) for f in _USER_FIELDS)
    usable = decoded.where(F.col("user_id").isNotNull())
    return usable.select("user_id", *fields, "_ord", F.lit(None).cast("string").alias("reject_reason"))


def normalize_deposits(feed_records: DataFrame) -> DataFrame:
    """Typed deposit rows, one per usable deposit record; repeats stay."""
    d = decode_ledger(feed_records, "deposits").where(F.col("reject_reason").isNull())
    return d.select("file", "row_no", *LEDGER_COLUMNS)


def normalize_withdrawals(feed_records: DataFrame) -> DataFrame:
    """Typed withdrawal rows, one per usable withdrawal record; repeats stay."""
    d = decode_ledger(feed_records, "withdrawals").where(F.col("reject_reason").isNull())
    return d.select("file", "row_no", *LEDGER_COLUMNS)


def normalize_wallet(feed_records: DataFrame) -> DataFrame:
    """Typed wallet balance rows, one per wallet record with a usable id."""
    d = decode_wallet(feed_records).where(F.col("reject_reason").isNull())
    return d.select("file", "row_no", *WALLET_COLUMNS)


def extract_feed_users(feed_records: DataFrame) -> DataFrame:
    """Identity rows from every record with a usable id, even ones its ledger rejects."""
    d = decode_identities(feed_records).where(F.col("reject_reason").isNull())
    return d.select("file", "row_no", "feed", "user_id", "phone", "username", "update_time")


def feed_rejects(feed_records: DataFrame) -> DataFrame:
    """Records their feed's table cannot take, with the first reason that applies."""
    d = decode_records(feed_records.where(F.col("feed").isin(FEEDS)))
    return d.where(F.col("reject_reason").isNotNull()).select(
        "file", "row_no", "feed", F.col("reject_reason").alias("reason"), "record"
    )
