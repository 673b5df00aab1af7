"""End-to-end jobs write a complete new database folder that the queries read back."""

from __future__ import annotations

import tempfile

from ledgerline.plans import pipelines
from ledgerline.tables import Tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_run_import_and_changes(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pipelines.run_import(spark, sf_small, out)
    assert Tables(spark, out).users.count() >= Tables(spark, sf_small).users.count()
    out2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pipelines.run_member_changes(spark, sf_small, out2)
    assert Tables(spark, out2).member_change_rejects.count() > 0
