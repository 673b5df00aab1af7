"""End-to-end jobs that read one database folder and write the tables they change to another.

A run never overwrites what it reads: readers switch from one state to the next once
the new tables are complete, and go on reading unchanged tables where they are. Decoded
feed records and parsed change requests feed several tables, so they are materialised
once in the shared checkpoint directory instead of being recomputed per table. They are
stored by column, so each table reads only what it needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FEEDS, MEMBER_TABLES
from ..sources import export, table_io
from ..tables import Tables, cut_lineage, store
from . import changes, landings, members, sheets, sync
from .feeds import decode_identities, decode_records, identities_from

#: Tables that a sync can write, with the feeds that each one needs.
SYNC_TABLES = {
    "users": FEEDS,
    "deposits": ("deposits",),
    "withdrawals": ("withdrawals",),
    "wallet_details": ("wallet",),
    "sync_runs": FEEDS,
    "feed_rejects": FEEDS,
}


def _sync(t: Tables, feed_records: DataFrame, out_root: str, tables: Iterable[str], exports: DataFrame | None = None) -> dict[str, str]:
    ledgers = set(tables) - {"users"}
    needed = [f for f in FEEDS if any(f in SYNC_TABLES[name] for name in ledgers)]
    members = "users" in tables
    if ledgers:
        # Members are also known from records of feeds that have no table.
        records = feed_records if members else feed_records.where(F.col("feed").isin(needed))
        every = store(decode_records(records, members), "decoded")
        decoded = every.where(F.col("feed").isin(needed))
    new = {
        "users": lambda: sync.upsert_users_table(t.users, identities_from(every) if ledgers else decode_identities(feed_records)),
        "deposits": lambda: sync.upsert_ledger(t.deposits, decoded.where(F.col("feed") == "deposits")),
        "withdrawals": lambda: sync.upsert_ledger(t.withdrawals, decoded.where(F.col("feed") == "withdrawals")),
        "wallet_details": lambda: sync.upsert_wallet_table(t.wallet_details, decoded.where(F.col("feed") == "wallet")),
        "sync_runs": lambda: sync.sync_audit_from(decoded, exports),
        "feed_rejects": lambda: decoded.where(F.col("reject_reason").isNotNull()).select(
            "file", "row_no", "feed", F.col("reject_reason").alias("reason"), "record"
        ),
    }
    return table_io.write_tables({name: new[name]() for name in SYNC_TABLES if name in tables}, out_root)


def run_sync(spark: SparkSession, root: str, out_root: str, tables: Iterable[str] = tuple(SYNC_TABLES)) -> dict[str, str]:
    """Merge every landed feed record; write ``tables``: users, the ledgers, ``sync_runs`` and ``feed_rejects``."""
    t = Tables(spark, root)
    return _sync(t, t.feed_records, out_root, tables)


def run_landed_sync(spark: SparkSession, root: str, landing: str, exports: DataFrame, out_root: str) -> dict[str, str]:
    """Decode the export payloads in ``landing`` and merge them; a feed that fails in a run is left out of it.

    ``exports`` lists the payloads, see :func:`ledgerline.plans.landings.read_landings`.
    Writes the same tables as :func:`run_sync`; ``sync_runs`` says which feeds failed and
    why, and flags runs in which all did.
    """
    records, outcomes = landings.read_landings(spark, landing, exports)
    return _sync(Tables(spark, root), records, out_root, SYNC_TABLES, outcomes)


def run_import(spark: SparkSession, root: str, out_root: str, start: int = 0, end: int | None = None) -> dict[str, str]:
    """Import the scanned member sheet rows into the six member tables (insert only)."""
    t = Tables(spark, root)
    stored = {n: t[n] for n in MEMBER_TABLES}
    rows = cut_lineage(sheets.member_rows_for_import(t.member_rows, start, end))
    new = sheets.import_rows(rows, stored)
    new["member_sheet_rejects"] = sheets.member_sheet_rejects(sheets.slice_rows(t.member_rows, start, end))
    return table_io.write_tables(new, out_root)


def run_overwrite_sync(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Merge the payment feeds so that the last record to arrive overwrites every column; users stay as they are."""
    t = Tables(spark, root)
    decoded = store(decode_records(t.feed_records), "decoded")
    feed = lambda name: decoded.where(F.col("feed") == name)
    new = {
        "deposits": sync.upsert_ledger(t.deposits, feed("deposits"), sync.OVERWRITE_LEDGER_POLICY),
        "withdrawals": sync.upsert_ledger(t.withdrawals, feed("withdrawals"), sync.OVERWRITE_LEDGER_POLICY),
        "wallet_details": sync.upsert_wallet_table(t.wallet_details, feed("wallet"), sync.OVERWRITE_WALLET_POLICY),
    }
    return table_io.write_tables(new, out_root)


def run_member_changes(
    spark: SparkSession, root: str, out_root: str, export_dest: str | None = None, ops: tuple = ("create", "update", "delete")
) -> dict[str, str]:
    """Apply the change requests of the given kinds, write the six tables, the accepted creates and the
    rejects, and refresh the export once."""
    t = Tables(spark, root)
    stored = {n: t[n] for n in MEMBER_TABLES}
    new, decided = changes.apply_changes(t.member_changes, stored, ops)
    new = dict(new)
    new["created_members"] = changes.accepted_creates(decided)
    new["member_change_rejects"] = decided.where(F.col("reason").isNotNull()).select("change_id", "op", "user_id", "reason")
    written = table_io.write_tables(new, out_root)
    if export_dest:
        out = Tables(spark, out_root)
        wide = members.member_wide(*(out[n] for n in MEMBER_TABLES))
        export.export_members(wide, export_dest)
    return written
