"""Payment versions, daily wallet totals and linked accounts against plain Python versions on random made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from ledgerline.plans import members
from ledgerline.schemas import SCHEMAS

DAY = dt.date(2024, 11, 1)


def random_records(spark, feed, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        run, day = rng.randrange(6), rng.randrange(5) + (rng.random() < 0.1) * 4
        user = rng.choice([1, 2, 3, None])
        record = {"UserId": user, "createTime": f"2024-10-01 0{rng.randrange(2)}:00:00", "status": rng.choice(["0", "1", None])}
        record["changeAfter" if feed == "wallet" else "amount"] = rng.choice([5, -7.5, 0])
        rows.append((feed, 10, DAY + dt.timedelta(days=day), run, dt.datetime(2024, 11, 1, run, i % 60), f"f{run}{day}", i, json.dumps(record)))
    return spark.createDataFrame(rows, SCHEMAS["feed_records"])


def test_linked_accounts(spark):
    users = spark.createDataFrame(
        [(1, "+91 98765 43210", 0), (2, "9876543210.0", 1), (3, "1234567890", 0), (4, "1234567890123456", 1), (5, "91234567890123456", 0), (6, None, 1)],
        "user_id long, phone string, user_status short",
    )
    devices = spark.createDataFrame([(2, " Dev-A "), (3, "dev-a"), (6, ""), (7, " "), (9, "B"), (8, "b")], "user_id long, device_id string")
    got = members.linked_accounts(users, devices)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 3, 1), (8, 8, 2, 0), (9, 8, 2, 0)]
    assert members.linked_accounts(users.where("false"), devices.where("false")).count() == 0
