"""Ledger analytics on made-up members and deposits at the edges of their windows."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans import ledgers

T0 = dt.datetime(2024, 3, 10, 15, 30, 0)


def test_first_deposit_window_edges(spark):
    users = spark.createDataFrame(
        [(1, T0), (2, T0), (3, T0), (4, T0), (5, None)], "user_id long, create_time timestamp_ntz"
    )
    week = dt.timedelta(days=7)
    deposits = spark.createDataFrame(
        [
            (1, T0, 1.0),                                       # at sign-up: converts
            (2, T0 + week - dt.timedelta(microseconds=1), 1.0),  # last instant inside: converts
            (3, T0 + week, 1.0),                                # exactly seven days later: too late
            (4, T0 - dt.timedelta(seconds=1), 1.0),             # before sign-up: does not count
            (4, T0 + week + dt.timedelta(hours=1), 1.0),
            (5, T0, 1.0),                                       # no sign-up time: not in any cohort
        ]
        + [(1, T0 + dt.timedelta(minutes=i), 1.0) for i in range(50)],
        "user_id long, create_time timestamp_ntz, amount double",
    ).selectExpr("user_id", "create_time", "cast(amount as decimal(18,2)) as amount")
    rows = ledgers.first_deposit_conversion(users, deposits).collect()
    assert [(r["month"], r["signups"], r["converted"]) for r in rows] == [(dt.date(2024, 3, 1), 4, 2)]
    cohorts = {(r["month_offset"]): (r["payers"], r["deposits"]) for r in ledgers.cohort_monthly_deposits(users, deposits).collect()}
    assert cohorts == {0: (4, 55)}
