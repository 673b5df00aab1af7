"""Member lists, rankings, schema checks and withdrawal funding on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline.plans import checks, dashboard, ledgers, members, reports
from ledgerline.schemas import MEMBER_TABLES, SCHEMAS

JUNE = dt.datetime(2024, 6, 1)


def table(spark, name, *rows):
    """Rows given as dicts; columns that a dict doesn't name are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


@pytest.fixture(scope="module")
def db(spark):
    money = lambda i, **more: {k: None if v is None else Decimal(v) for k, v in more.items()} | {"user_id": i}
    user = lambda i, name, created, **more: {"user_id": i, "username": name, "create_time": created, "user_status": 0, "is_test": 0} | more
    return {
        "users": table(
            spark, "users", user(1, "Rita", JUNE), user(2, "max%", None, city="Pune"), user(3, "maria", JUNE + dt.timedelta(1)),
            user(4, "RICO", JUNE, user_status=1), user(5, "tester", JUNE, is_test=1), user(6, "late", JUNE),
        ),
        "user_financials": table(
            spark, "user_financials", money(1, total_deposits=50, total_withdrawals=5, balance=1), money(2, total_deposits=0, total_withdrawals=9),
            money(3, total_deposits=50, total_withdrawals=None), money(4, total_deposits=70, total_withdrawals=9), money(5, total_deposits=0), money(6, total_deposits=0),
        ),
        "user_agents": table(spark, "user_agents", {"user_id": 1, "agent_status": 3}),
        "user_devices": table(
            spark, "user_devices", {"user_id": 1, "last_active_time": JUNE}, {"user_id": 2, "last_active_time": JUNE - dt.timedelta(1)},
            {"user_id": 3, "last_active_time": JUNE + dt.timedelta(7)}, {"user_id": 4, "last_active_time": JUNE}, {"user_id": 6},
        ),
    }


def ids(frame):
    return [r["user_id"] for r in frame.collect()]


def test_search_and_pages(db):
    four = [db[n] for n in ("users", "user_financials", "user_agents", "user_devices")]
    search = lambda **f: sorted(ids(members.search_users(*four, members.MemberFilter(**f))))
    assert search() == [1, 2, 3, 4, 5, 6]
    assert search(search="ri") == [1, 3, 4] and search(search="m_x") == [2]  # _ and % are wild
    assert search(search="ri", status=0, min_deposit=50) == [1, 3]
    assert search(city="Pune") == [2] and search(city="pune") == [] and search(agent_status=3) == [1]
    page = lambda n: [(r["position"], r["user_id"]) for r in members.page_users(*four, members.MemberFilter(status=0), page=n, page_size=2).collect()]
    # Members without a sign-up time come first, equal times by id.
    assert [sorted(page(n)) for n in (1, 2, 3, 4)] == [[(1, 2), (2, 3)], [(3, 1), (4, 5)], [(5, 6)], []]
    with pytest.raises(ValueError):
        page(0)


def test_rankings(db):
    users, fin, devices = db["users"], db["user_financials"], db["user_devices"]
    assert ids(reports.top_depositors(users, fin)) == [4, 1, 3] and ids(reports.top_depositors(users, fin, 2)) == [4, 1]
    assert ids(reports.top_withdrawals(users, fin)) == [2, 4, 1]
    assert ids(reports.inactive_users(users, devices, fin, JUNE + dt.timedelta(7))) == [2]
    assert ids(reports.inactive_users(users, devices, fin, JUNE + dt.timedelta(8))) == [2, 1]
    assert ids(reports.zero_deposit_users(users, fin, devices)) == [2, 6]


def test_deposit_buckets(spark):
    amounts = [0, "-1", "99.99", 100, 500, 999, 1000, 5000, 10000, None]
    fin = table(spark, "user_financials", *({"user_id": i, "total_deposits": None if a is None else Decimal(a)} for i, a in enumerate(amounts)))
    got = {r["range"]: r["count"] for r in dashboard.deposit_distribution(fin).collect()}
    assert sum(got.values()) == len(amounts) and got["No Deposit"] == 1 and got["500-1000"] == 2 and got["1000-5000"] == 1 and got["10000+"] == 2


def test_schema_violations(spark):
    tables = {n: table(spark, n) for n in MEMBER_TABLES}
    tables["users"] = table(
        spark, "users", {"user_id": 1, "phone": "1" * 20 + "  ", "city": "🦊" * 101}, {"user_id": 2, "phone": " " + "1" * 20, "username": "\t" * 101 + " "}
    )
    tables["user_im"] = table(spark, "user_im", {"user_id": 1, "im_user_status": "x" * 10}, {"user_id": 9, "im_user_status": "x" * 11})
    assert sorted(map(tuple, checks.schema_violations(tables).collect()), key=repr) == [
        ("user_im", 9, "im_user_status", "too_long", 11),
        ("user_im", 9, "user_id", "no_member", None),
        ("users", 1, "city", "too_long", 101),
        ("users", 2, "phone", "too_long", 21),
        ("users", 2, "username", "too_long", 101),
    ]


def test_withdrawal_funding_equals_step_by_step(spark):
    rng = random.Random(5)
    time = lambda i: JUNE + dt.timedelta(minutes=i)
    row = lambda u, i, a, s: {"user_id": u, "create_time": time(i), "amount": None if a is None else Decimal(a), "status": s}
    given = [row(u, i, rng.choice([None, 0, -3, 5, 10, "7.25"]), "0") for u in range(8) for i in rng.sample(range(20), 8)]
    taken = [row(u, i, rng.choice([None, 0, 4, 12, 30]), rng.choice("1222")) for u in range(8) for i in rng.sample(range(20), 7)]
    want, left = [], defaultdict(list)
    events = [(r["create_time"], 0, r) for r in given] + [(r["create_time"], 1, r) for r in taken if r["status"] == "2"]
    for at, out, r in sorted(events, key=lambda e: e[:2]):
        amount, queue = r["amount"] or 0, left[r["user_id"]]
        if amount > 0 and not out:
            queue.append([at, amount])
        while amount > 0 and out:
            used = min(amount, queue[0][1]) if queue else amount
            want.append((r["user_id"], at, queue[0][0] if queue else None, used))
            amount -= used
            if queue:
                queue[0][1] -= used
                if not queue[0][1]:
                    queue.pop(0)
    got = ledgers.withdrawal_funding(table(spark, "deposits", *given), table(spark, "withdrawals", *taken))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((u, w, d, Decimal(a).quantize(Decimal("0.01"))) for u, w, d, a in want), key=repr)
