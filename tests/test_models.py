"""Churn, forecast and risk scores: held-out checks on the stored test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import models
from ledgerline.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return Tables(spark, sf_small)


def test_churn_scores_rank_held_out_outcomes(tables):
    scored = models.churn_propensity(tables.users, tables.deposits, tables.withdrawals)
    rows = scored.select("churn_probability", "churned").collect()
    assert rows and all(0.0 <= r[0] <= 1.0 for r in rows)
    pos = [r[0] for r in rows if r[1] == 1]
    neg = [r[0] for r in rows if r[1] == 0]
    assert pos and neg
    # Area under the ROC curve on the held-out window, by pairwise comparison.
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.6


def test_forecast_covers_horizon_and_beats_zero(tables):
    fc = models.deposit_forecast(tables.deposits).collect()
    assert len(fc) == 14 and all(r["forecast_amount"] >= 0 for r in fc)
    last = tables.deposits.agg(F.max(F.to_date("create_time"))).first()[0]
    assert min(r["day"] for r in fc) > last
    # Backtest: fit without the last 14 days and compare with what happened.
    cut = tables.deposits.where(F.to_date("create_time") <= F.date_sub(F.lit(last), 14))
    back = {r["day"]: float(r["forecast_amount"]) for r in models.deposit_forecast(cut).collect()}
    actual = {r["day"]: float(r["amount"]) for r in models.daily_deposit_series(tables.deposits).collect() if r["day"] in back}
    err = sum(abs(back[d] - actual[d]) for d in actual)
    assert err < sum(abs(actual[d]) for d in actual)


def test_risk_score_flags_shared_identities(tables):
    s = models.suspicious_account_score(tables.users, tables.user_devices, tables.user_agents, tables.deposits, tables.withdrawals)
    rows = s.collect()
    assert len(rows) == tables.users.count()
    assert all(0 <= r["score"] <= 100 for r in rows)
    shared = [r for r in rows if r["phone_shared"] > 0]
    assert shared and all("shared_phone" in r["reasons"] for r in shared)
    assert max(r["score"] for r in shared) > max((r["score"] for r in rows if not r["reasons"]), default=0)
