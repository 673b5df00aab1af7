"""A minimal workbook (.xlsx) codec for one sheet of cell values.

Spark has no spreadsheet source, so workbooks are decoded and encoded one
file at a time inside ``mapInArrow`` tasks. Only what sheets of member rows
and feed exports need is handled: shared and inline strings, numbers and
booleans, skipped (empty) cells, and the first sheet of the workbook.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable
from decimal import Decimal
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Characters XML 1.0 cannot carry are written as ``_xHHHH_``, the spreadsheet convention;
# text that already looks like such an escape is protected with ``_x005F``.
_XML_INVALID = re.compile("[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f\\ufffe\\uffff]")
_ESCAPE_LIKE = re.compile(r"_x[0-9A-Fa-f]{4}_")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def column_index(letters: str) -> int:
    """Zero-based column index of a cell reference's letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    index += 1
    out = ""
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
        rid = sheet.get(f"{_REL_NS}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                path = target if target.startswith("xl/") else "xl/" + target
                if path in names:
                    return path
    except (KeyError, AttributeError, ET.ParseError):
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/sheet"))
    if not sheets:
        raise ValueError("workbook has no worksheet")
    return sheets[0]


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{_NS}t")) for si in root.findall(f"{_NS}si")]


def plain_number(text: str) -> str:
    """A number cell's digits without exponent or trailing zeros: ``1.50E3`` gives ``1500``."""
    digits = format(Decimal(text), "f")
    digits = digits.rstrip("0").rstrip(".") if "." in digits else digits
    return "0" if digits == "-0" else digits


def read_sheet(data: bytes, number: Callable[[str], object] = float) -> list[list]:
    """Rows of the first sheet as lists of values (str, bool, ``number`` of a number's text, or None), in sheet order.

    Empty cells are None and trailing empty cells are dropped; a row that the
    sheet skips comes back as an empty list so positions stay row numbers.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        sheet = z.read(_first_sheet_path(z))
    rows: list[list] = []
    for row in ET.fromstring(sheet).iter(f"{_NS}row"):
        r = int(row.get("r")) if row.get("r") else len(rows) + 1
        while len(rows) < r - 1:
            rows.append([])
        values: list = []
        for c in row.findall(f"{_NS}c"):
            ref = c.get("r")
            idx = column_index(_CELL_REF.match(ref).group(1)) if ref else len(values)
            while len(values) < idx:
                values.append(None)
            values.append(_cell_value(c, strings, number))
        while values and values[-1] is None:
            values.pop()
        rows.append(values)
    return rows


def _encode_text(text: str) -> str:
    text = _ESCAPE_LIKE.sub(lambda m: "_x005F" + m.group(0), text)
    return _XML_INVALID.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)


def _decode_text(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _cell_value(c, strings: list[str], number: Callable[[str], object]):
    t = c.get("t", "n")
    if t == "inlineStr":
        node = c.find(f"{_NS}is")
        return _decode_text("".join(x.text or "" for x in node.iter(f"{_NS}t"))) if node is not None else None
    v = c.find(f"{_NS}v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return _decode_text(strings[int(v.text)])
    if t in ("str", "e"):
        return v.text
    if t == "b":
        return v.text == "1"
    return number(v.text)


def _cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{repr(value) if isinstance(value, float) else value}</v></c>'
    text = escape(_encode_text(str(value)), {"\r": "&#13;"})
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def write_sheet(rows: list[list]) -> bytes:
    """A one-sheet workbook holding ``rows``; None is an empty cell, text stays text."""
    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(_cell_xml(f"{column_letters(j)}{i}", v) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    sheet = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<worksheet xmlns="{_NS[1:-1]}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>",
        )
        z.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>",
        )
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS[1:-1]}" xmlns:r="{_REL_NS[1:-1]}">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            "</Relationships>",
        )
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return out.getvalue()
