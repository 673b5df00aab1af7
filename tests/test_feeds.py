"""Decoding raw feed records and merging them, on small made-up exports."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from ledgerline.plans import feeds
from ledgerline.schemas import SCHEMAS, WITHDRAWAL_STATUS_LEGEND

DAY = dt.date(2024, 11, 1)
LANDED = dt.datetime(2024, 11, 1, 1, 0, 0)


def records(spark, rows):
    """rows: (feed, run_seq, file, row_no, record dict or raw text) -> a feed_records DataFrame."""
    data = [
        (feed, 10, DAY, run, LANDED + dt.timedelta(minutes=run), file, row_no, rec if isinstance(rec, str) else json.dumps(rec))
        for feed, run, file, row_no, rec in rows
    ]
    return spark.createDataFrame(data, SCHEMAS["feed_records"])


def by_row(df):
    return {(r["file"], r["row_no"]): r for r in df.collect()}


def test_first_truthy_alias_and_workbook_blank(spark):
    fr = records(
        spark,
        [
            ("deposits", 1, "a.json", 1, {"UserId": 5, "createTime": "2024-10-01 10:00:00", "RechargeAmount": 0, "amount": 7}),
            ("deposits", 1, "b.xlsx", 1, {"user_id": 5, "create_time": "2024-10-01 11:00:00", "RechargeAmount": None, "amount": 7}),
            ("deposits", 1, "a.json", 2, {"UserId": "6", "createTime": "2024-10-01 10:00:00", "status": "0", "channelName": " X "}),
            ("deposits", 1, "a.json", 3, {"UserId": 7, "createTime": "2024-10-01 10:00:00", "status": 0, "state": "late"}),
        ],
    )
    got = by_row(feeds.normalize_deposits(fr))
    assert got[("a.json", 1)]["amount"] == Decimal("7.00")
    assert got[("b.xlsx", 1)]["amount"] == Decimal("0.00")
    assert got[("a.json", 2)]["status"] == "0" and got[("a.json", 2)]["channel"] == "X"
    assert got[("a.json", 3)]["status"] == "late"


def test_withdrawal_status_legend(spark):
    fr = records(
        spark,
        [
            ("withdrawals", 1, "w.json", 1, {"UserId": 1, "createTime": "2024-10-01 10:00:00", WITHDRAWAL_STATUS_LEGEND: 0}),
            ("withdrawals", 1, "w.json", 2, {"UserId": 1, "createTime": "2024-10-01 10:00:01", WITHDRAWAL_STATUS_LEGEND: "0"}),
            ("withdrawals", 1, "w.json", 3, {"UserId": 1, "createTime": "2024-10-01 10:00:02", WITHDRAWAL_STATUS_LEGEND: 3, "status": "9"}),
        ],
    )
    got = by_row(feeds.normalize_withdrawals(fr))
    assert got[("w.json", 1)]["status"] is None
    assert got[("w.json", 2)]["status"] == "0"
    assert got[("w.json", 3)]["status"] == "3"


def test_ids_numbers_and_reject_reasons(spark):
    fr = records(
        spark,
        [
            ("deposits", 1, "r.json", 1, {"UserId": "123.0", "createTime": "2024-10-01 10:00:00", "userPhone": 7906850730.0}),
            ("deposits", 1, "r.json", 2, {"UserId": "abc", "createTime": "2024-10-01 10:00:00"}),
            ("deposits", 1, "r.json", 3, {"UserId": None, "createTime": "2024-10-01 10:00:00"}),
            ("deposits", 1, "r.json", 4, {"UserId": 0, "createTime": "2024-10-01 10:00:00"}),
            ("deposits", 1, "r.json", 5, {"UserId": 9, "createTime": "junk"}),
            ("deposits", 1, "r.json", 6, "not json"),
            ("wallet", 1, "w.json", 1, {"UserId": 9, "changeAfter": "1,234.50", "Game Name": "  g  "}),
        ],
    )
    dep = by_row(feeds.normalize_deposits(fr))
    assert dep[("r.json", 1)]["user_id"] == 123 and dep[("r.json", 1)]["phone"] == "7906850730"
    rej = {(r["file"], r["row_no"]): r["reason"] for r in feeds.feed_rejects(fr).collect()}
    assert rej == {
        ("r.json", 2): "bad_id",
        ("r.json", 3): "missing_id",
        ("r.json", 4): "missing_id",
        ("r.json", 5): "missing_create_time",
        ("r.json", 6): "missing_id",
    }
    wal = by_row(feeds.normalize_wallet(fr))
    assert wal[("w.json", 1)]["balance"] == Decimal("0.00") and wal[("w.json", 1)]["username"] == "g"


LEDGER_COLS = ["user_id", "username", "phone", "amount", "status", "channel", "create_time", "update_time"]


def model_merge(stored, rows, overwrite=False):
    """Row-at-a-time reference: apply rows in arrival order onto the stored ledger."""
    state = {(r[0], r[6]): list(r) for r in stored}
    for r in sorted(rows, key=lambda r: r[-1]):
        key = (r[0], r[6])
        if key not in state:
            state[key] = list(r[:8])
        elif overwrite:
            state[key] = list(r[:8])
        else:
            state[key][3], state[key][4], state[key][7] = r[3], r[4], r[7]
    return sorted((tuple(v) for v in state.values()), key=repr)


def random_rows(rng, n, start):
    t0 = dt.datetime(2024, 10, 1)
    out = []
    for i in range(n):
        out.append(
            (
                rng.choice([1, 2, 3]),
                rng.choice(["a", "b", None]),
                rng.choice(["p", None]),
                rng.choice([Decimal("1.00"), Decimal("2.50"), None]),
                rng.choice(["0", "1", None]),
                rng.choice(["x", "y", None]),
                t0 + dt.timedelta(seconds=rng.choice([0, 1])),
                rng.choice([t0, None]),
                start + i,
            )
        )
    return out


def test_one_pass_finds_the_members_of_every_record(spark):
    """All records are made up."""
    records = [
        ("deposits", '{"UserId":1,"nickName":" ann ","mobile":"5550001","createTime":"2024-01-02 03:04:05"}'),
        ("withdrawals", '{"userId":"2","bankName":"bob","phone":7.0,"updateTime":"2024-01-02"}'),
        ("wallet", '{"user_id":3,"Game Name":"cy","username":"cyd","changeAfter":5}'),
        ("other", '{"user_id":4,"username":"dee","update_time":"01/02/2024"}'),
        ("wallet", '{"username":"nobody"}'),
    ]
    rows = spark.createDataFrame([(*r, f"f{i}.json", i, i) for i, r in enumerate(records)], "feed string, record string, file string, row_no long, run_seq long")
    columns = ["user_id", "phone", "username", "update_time", "_ord"]
    want = feeds.decode_identities(rows).where("reject_reason IS NULL").select(columns).collect()
    got = feeds.identities_from(feeds.decode_records(rows, members=True)).select(columns).collect()
    assert len(got) == 4 and sorted(got) == sorted(want)
