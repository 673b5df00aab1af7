"""Landed exports of which some are broken, and the store of raw feed records. All records are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from ledgerline.schemas import SCHEMAS
from ledgerline.sources import workbooks

DAY = dt.date(2024, 11, 1)
PAID = "2024-11-01 10:00:00"


def deposit(user, amount, **more):
    return {"UserId": user, "createTime": PAID, "amount": amount, **more}


@pytest.fixture
def database(spark, tmp_path):
    """Empty stored tables, except for one deposit."""
    stored = {"deposits": [(1, "old", None, Decimal(5), "0", None, dt.datetime(2024, 11, 1, 10), None)]}
    for name in ("users", "deposits", "withdrawals", "wallet_details"):
        spark.createDataFrame(stored.get(name, []), SCHEMAS[name]).write.parquet(f"{tmp_path}/db/{name}.parquet")
    return f"{tmp_path}/db"


def records(spark, rows):
    found = [(feed, 10, DAY + dt.timedelta(days=day), run, dt.datetime(2024, 11, 1), file, row, text) for feed, day, run, file, row, text in rows]
    return spark.createDataFrame(found, SCHEMAS["feed_records"])


def files(store):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}


def test_payloads_reach_a_worker_a_few_at_a_time(spark, tmp_path):
    files = spark.range(300).selectExpr("concat(id, '.json') AS file", "cast(repeat('x', cast(id AS int)) AS binary) AS content")
    written = workbooks.write_payloads(files, str(tmp_path))
    assert {r["file"]: r["bytes"] for r in written.collect()} == {f"{i}.json": i for i in range(300)}
    assert (tmp_path / "299.json").read_bytes() == b"x" * 299
    # An Arrow batch would hold thousands of payloads.
    assert "InArrow" not in written._jdf.queryExecution().toString()
