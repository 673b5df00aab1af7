"""Every query that has reference SQL returns the same rows as that SQL run on DuckDB."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import sql

from .helpers import TABLES, bag, diff, duck_rows, spark_rows


@pytest.mark.parametrize("name", sql.available())
def test_query_matches_reference_sql(spark, sf_small, name):
    got = bag(spark_rows(getattr(jobs, name)(spark, sf_small)))
    want = bag(duck_rows(sql.load(name), sf_small, TABLES))
    assert got == want, diff(got, want)
