"""Cleaning expressions on dirty raw values (all values here are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.cleaning import clean_text, number_text, parse_time, strip_space, to_money


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).first()["x"]


def test_strip_removes_unicode_space(spark):
    assert one(spark, strip_space(F.col("v")), "\t ab \n ") == "ab"


def test_clean_text_nulls_placeholders_and_cuts(spark):
    assert one(spark, clean_text(F.col("v")), "  NaT ") is None
    assert one(spark, clean_text(F.col("v")), "nat") == "nat"
    assert one(spark, clean_text(F.col("v")), " \t ") is None
    assert one(spark, clean_text(F.col("v"), 3), "abcdef") == "abc"


def test_number_text_drops_trailing_zero(spark):
    assert one(spark, number_text(F.col("v")), "7906850730.0") == "7906850730"
    assert one(spark, number_text(F.col("v")), "12.50") == "12.5"
    assert one(spark, number_text(F.col("v")), "100") == "100"


def test_money_parse(spark):
    assert str(one(spark, to_money(F.col("v")), "1e3")) == "1000.00"
    assert one(spark, to_money(F.col("v")), "1,000") is None
    assert str(one(spark, to_money(F.col("v")), " 110.275 ")) == "110.28"
    assert one(spark, to_money(F.col("v")), "nan") is None


def test_parse_time_formats(spark):
    def f(v, keep=False):
        return one(spark, parse_time(F.col("v"), keep), v)

    assert f("2024-01-05 10:00:00.9") == dt.datetime(2024, 1, 5, 10, 0, 0)
    assert f("2024-01-05 10:00:00.9", True) == dt.datetime(2024, 1, 5, 10, 0, 0, 900000)
    assert f("01/02/2024") == dt.datetime(2024, 1, 2)
    assert f("11/18/2024 11:57") == dt.datetime(2024, 11, 18, 11, 57)
    assert f("2024/11/15 21:04:33") == dt.datetime(2024, 11, 15, 21, 4, 33)
    assert f("2024-12-11 13:12:50+05:30") == dt.datetime(2024, 12, 11, 13, 12, 50)
    assert f("2024-12-11T03:28:26.451") == dt.datetime(2024, 12, 11, 3, 28, 26)
    assert f("2024-01-05") == dt.datetime(2024, 1, 5)
    assert f("junk") is None
    assert f("1732241446000") is None
    assert f("02/30/2024") is None
