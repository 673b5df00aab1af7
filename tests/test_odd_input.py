"""Odd member changes, payloads, searches and schedules, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans import members, models
from ledgerline.sources.workbooks import unwrap_json
from ledgerline.tables import Tables


def test_json_payload_takes_the_first_real_array(spark):
    payloads = ['{"data":"[draft]","rows":[{"a":1}]}', '[{"b":2}]', '{"error":"none"}', "[broken"]
    df = spark.createDataFrame([(p,) for p in payloads], "text string")
    assert [r[0] for r in df.select(unwrap_json(F.col("text"))).collect()][:3] == [['{"a":1}'], ['{"b":2}'], None]


def test_search_text_with_backslashes(spark):
    names = spark.createDataFrame([("a\\b",), ("a_b",), ("axb",)], "name string")
    found = lambda text: {r[0] for r in names.where(F.col("name").ilike(members.like_pattern(text))).collect()}
    assert found("a\\\\b") == {"a\\b"} and found("a\\_b") == {"a_b"} and found("A\\xb") == {"axb"} and found("a\\") == {"a\\b", "a_b", "axb"}


def test_churn_features_hold_nothing_from_after_the_cutoff(spark, sf_small):
    t = Tables(spark, sf_small)
    cutoff = F.lit(dt.datetime(2024, 12, 1)).cast("timestamp_ntz")
    names = ["user_id", *models.CHURN_FEATURES]
    every = models.churn_features(t.users, t.deposits, t.withdrawals, cutoff).select(names)
    before = [d.where(F.col("create_time") < cutoff) for d in (t.deposits, t.withdrawals)]
    cut = models.churn_features(t.users, *before, cutoff).select(names)
    assert every.exceptAll(cut).count() == 0
