"""Comparing result rows from Spark and DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.quantize(Decimal("0.01")) if v == v.to_integral_value() or v.as_tuple().exponent >= -2 else v, "f")
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return format(Decimal(v).quantize(Decimal("0.01")), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(sql: str, root: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


TABLES = [
    "users", "user_financials", "user_agents", "user_devices", "user_im", "user_followup", "deposits",
    "withdrawals", "wallet_details", "feed_records", "member_rows", "member_changes",
]


def diff(a: Counter, b: Counter, n: int = 3):
    return list((a - b).items())[:n], list((b - a).items())[:n]
