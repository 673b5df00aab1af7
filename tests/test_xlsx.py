"""The workbook codec round-trips cell text exactly (values are made up for the test)."""

from __future__ import annotations

import pytest

from ledgerline.sources.workbooks import scan_feed_workbooks
from ledgerline.sources.xlsx import column_index, column_letters, read_sheet, write_sheet


def test_round_trip_keeps_text_exactly():
    rows = [
        ["ID", "Name", None, "Note"],
        ["1", "  padded\t", None, "line1\r\nline2"],
        [],
        [None, None, "⭐ ராñe", "_x0041_ literal", "\x01 control"],
        [1.5, True, "0", ""],
    ]
    back = read_sheet(write_sheet(rows))
    expected = [r[:] for r in rows]
    assert back == expected


def test_column_letters():
    for i in (0, 25, 26, 51, 52, 701, 702, 16383):
        assert column_index(column_letters(i)) == i
    assert column_letters(0) == "A" and column_letters(26) == "AA"


def test_feed_workbooks_keep_header_order_and_exact_cells(spark, tmp_path):
    sheet = [["B", "a", "Ω"], ["  Padded\t", 100.0, None], [], [None, 12345678901234567, "x"], [1e-7, 1.5e21, "0"]]
    (tmp_path / "one.xlsx").write_bytes(write_sheet(sheet))
    (tmp_path / "empty.xlsx").write_bytes(write_sheet([]))
    (tmp_path / "other.json").write_text("[]")
    got = {r["row_no"]: [tuple(f) for f in r["fields"]] for r in scan_feed_workbooks(spark, str(tmp_path)).collect()}
    values = [["  Padded\t", "100", None], [None] * 3, [None, "12345678901234567", "x"], ["0.0000001", "1500000000000000000000", "0"]]
    assert got == {i: [*zip(["B", "a", "Ω"], v)] for i, v in enumerate(values, 1)}
    (tmp_path / "cut off.xlsx").write_bytes(write_sheet(sheet)[:100])
    with pytest.raises(Exception, match="cut off.xlsx is not a readable workbook"):
        scan_feed_workbooks(spark, str(tmp_path)).collect()
