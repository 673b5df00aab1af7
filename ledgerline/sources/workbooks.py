"""Workbook and export-payload files as Spark sources and sinks.

Files are read with the ``binaryFile`` source, one row per file, and decoded
inside ``mapInArrow`` tasks, so many files are decoded in parallel while a
single workbook (which cannot be split) stays in one task. Writing goes the
other way: rows grouped per target file are encoded in ``applyInPandas``
tasks and stored through ``pyarrow.fs``, which reaches local, HDFS and
object-store paths alike.

JSON payloads need no Python at all: Spark's JSON reader returns the raw text
of nested values, so an array or envelope is unwrapped with ``from_json``.
"""

from __future__ import annotations

import json
import math
import posixpath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .xlsx import plain_number, read_sheet, write_sheet

SHEET_ROWS = StructType(
    [
        StructField("file", StringType(), False),
        StructField("row_no", LongType(), False),
        StructField("cells", ArrayType(StringType()), True),
    ]
)
# Envelope keys that may hold the records of a JSON export, in the order they are tried.
ENVELOPE_KEYS = ["data", "rows", "list", "records", "result"]
# Largest number of rows one worksheet holds.
MAX_SHEET_ROWS = 1_048_576


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_file(folder: str, name: str, data: bytes) -> None:
    """Write one file under ``folder`` (local or remote)."""
    filesystem, base = _filesystem(folder)
    filesystem.create_dir(base, recursive=True)
    with filesystem.open_output_stream(posixpath.join(base, name)) as out:
        out.write(data)


def ship(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers."""
    from ..session import ship_to_workers

    ship_to_workers(spark)


def _ship(df: DataFrame) -> None:
    from ..session import ship_to_workers

    ship_to_workers(df.sparkSession)


def _cell_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() and abs(v) < 1e16 else repr(v)
    return str(v)


# Writing


def write_workbooks(rows: DataFrame, folder: str, file_col: str = "file", order_col: str = "row_no", cells_col: str = "cells") -> DataFrame:
    """Write each file's rows, in ``order_col`` order, as the first sheet of one workbook.

    Returns ``(file, rows)`` per workbook written (lazily: nothing is written
    until the result is evaluated). A workbook cannot be split, so all rows
    of a file meet in one task; a sheet holds at most 1,048,576 rows.
    """

    def encode(pdf):
        import pandas as pd

        pdf = pdf.sort_values(order_col)
        name = pdf[file_col].iloc[0]
        if len(pdf) > MAX_SHEET_ROWS:
            raise ValueError(f"{name}: {len(pdf)} rows do not fit one sheet")
        sheet = [[None if c is None else str(c) for c in (cells if cells is not None else [])] for cells in pdf[cells_col]]
        write_file(folder, name, write_sheet(sheet))
        return pd.DataFrame({"file": [name], "rows": [len(pdf)]})

    _ship(rows)
    return rows.groupBy(file_col).applyInPandas(encode, "file string, rows long")


def write_payloads(files: DataFrame, folder: str, name_col: str = "file", content_col: str = "content") -> DataFrame:
    """Write each row's binary ``content`` as the file ``name``; returns ``(file, bytes)`` lazily.

    A row-wise function gets 100 rows at a time, while an Arrow batch would bring
    10,000 payloads into a worker's memory at once.
    """

    def save(name, data):
        write_file(folder, name, data)
        return len(data)

    _ship(files)
    saved = F.udf(save, "long", useArrow=False).asNondeterministic()
    return files.select(F.col(name_col).alias("file"), saved(name_col, content_col).alias("bytes"))


def feed_workbook(records: list[str]) -> bytes:
    """A workbook of header-keyed export rows: keys in first-seen order, JSON null as a blank cell."""
    objs = [json.loads(r) for r in records]
    header: list[str] = []
    for o in objs:
        for k in o:
            if k not in header:
                header.append(k)
    rows = [header] + [[_sheet_value(o.get(k)) for k in header] for o in objs]
    return write_sheet(rows)


def _sheet_value(v):
    if v is None or isinstance(v, (str, bool, int, float)):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


# Reading


def _list_files(spark: SparkSession, folder: str, glob: str | None) -> DataFrame:
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file"), F.col("content"), F.col("length")
    )


def _decode_sheets(batches):
    out_schema = pa.schema([("file", pa.string()), ("row_no", pa.int64()), ("cells", pa.list_(pa.string()))])
    for batch in batches:
        files, rows_no, cells = [], [], []
        for name, data in zip(batch.column("file").to_pylist(), batch.column("content").to_pylist()):
            for i, row in enumerate(read_sheet(data)):
                files.append(name)
                rows_no.append(i)
                cells.append([_cell_text(v) for v in row])
        yield pa.RecordBatch.from_pydict({"file": files, "row_no": rows_no, "cells": cells}, schema=out_schema)


def scan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Every row of the first sheet of every workbook in ``folder``: ``(file, row_no, cells)``.

    ``row_no`` 0 is the first (header) row; cells are text by position, NULL
    for an empty cell, trailing empty cells dropped.
    """
    _ship(spark.range(0))
    return _list_files(spark, folder, glob).mapInArrow(_decode_sheets, SHEET_ROWS)


def _decode_feed_workbooks(batches):
    out_schema = pa.schema([("file", pa.string()), ("position", pa.int64()), ("record", pa.string()), ("error", pa.string())])
    for batch in batches:
        out = {"file": [], "position": [], "record": [], "error": []}
        for name, data in zip(batch.column("file").to_pylist(), batch.column("content").to_pylist()):
            try:
                rows = read_sheet(data)
            except Exception as exc:  # a corrupt payload becomes an error row, not a failed job
                out["file"].append(name)
                out["position"].append(None)
                out["record"].append(None)
                out["error"].append(f"workbook decode error: {type(exc).__name__}: {exc}")
                continue
            header = [_cell_text(h) for h in rows[0]] if rows else []
            for i, row in enumerate(rows[1:], start=1):
                rec = {h: _json_value(row[j] if j < len(row) else None) for j, h in enumerate(header) if h is not None}
                out["file"].append(name)
                out["position"].append(i)
                out["record"].append(json.dumps(rec, ensure_ascii=False, separators=(",", ":")))
                out["error"].append(None)
        yield pa.RecordBatch.from_pydict(out, schema=out_schema)


def _json_value(v):
    if isinstance(v, float) and v.is_integer() and not math.isinf(v) and abs(v) < 2**53:
        return int(v)
    return v


def _decode_named_cells(batches):
    pair = pa.struct([("name", pa.string()), ("value", pa.string())])
    schema = pa.schema([("file", pa.string()), ("row_no", pa.int64()), ("fields", pa.list_(pair))])
    for batch in batches:
        for name, data in zip(batch.column("file").to_pylist(), batch.column("content").to_pylist()):
            try:
                header, *rows = read_sheet(data, plain_number) or [[]]
            except Exception as error:
                raise ValueError(f"{name} is not a readable workbook") from error
            names = [(i, _cell_text(h)) for i, h in enumerate(header) if h is not None]
            fields = [[{"name": n, "value": _cell_text(row[i]) if i < len(row) else None} for i, n in names] for row in rows]
            columns = {"file": [name] * len(rows), "row_no": range(1, len(rows) + 1), "fields": fields}
            yield pa.RecordBatch.from_pydict(columns, schema=schema)


def scan_feed_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """The records of every feed workbook in ``folder``: ``(file, row_no, fields)``.

    The first row of the first sheet names the columns. ``fields`` pairs each name with
    the row's cell, in the sheet's order: a text's exact characters, a number's plain
    digits, NULL for an empty cell. Rows without any value are records too. A file that
    can't be read fails the job and is named; :func:`decode_payloads` goes on instead.
    """
    ship(spark)
    return _list_files(spark, folder, glob).mapInArrow(
        _decode_named_cells, "file string, row_no long, fields array<struct<name:string,value:string>>"
    )


def unwrap_json(text: Column) -> Column:
    """The array of a JSON payload as raw element texts.

    A top-level array is taken as is; otherwise the value of the first
    envelope key that holds an array (even an empty one). Anything else
    yields NULL (no records).
    """
    trimmed = F.ltrim(text)
    obj = F.from_json(text, "map<string,string>", {"mode": "PERMISSIVE"})
    parsed = F.try_parse_json(text)
    arr_text = None
    for key in ENVELOPE_KEYS:
        v = obj[key]
        # The JSON type tells an array from a text that starts with a bracket.
        cond = F.schema_of_variant(F.try_variant_get(parsed, f"$.{key}", "variant")).startswith("ARRAY")
        arr_text = F.when(cond, v) if arr_text is None else arr_text.when(cond, v)
    chosen = F.when(trimmed.startswith("["), text).otherwise(F.when(trimmed.startswith("{"), arr_text))
    return F.from_json(chosen, "array<string>", {"mode": "PERMISSIVE"})


def scan_json_payloads(files: DataFrame) -> DataFrame:
    """One row per element of JSON payloads ``(file, content)``: ``(file, position, record, error)``."""
    arr = files.select("file", unwrap_json(F.col("content").cast("string")).alias("arr"))
    return arr.select("file", F.posexplode("arr").alias("pos", "record")).select(
        "file", (F.col("pos") + 1).cast("bigint").alias("position"), "record", F.lit(None).cast("string").alias("error")
    )


def scan_feed_json(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Records of every JSON export payload in ``folder``: ``(file, position, record)``."""
    return scan_json_payloads(_list_files(spark, folder, glob)).select("file", "position", "record")


def _route_batches(batches):
    """Decode workbook payloads; pass JSON payloads through for Spark to unwrap."""
    out_schema = pa.schema(
        [("file", pa.string()), ("decoder", pa.string()), ("position", pa.int64()), ("record", pa.string()),
         ("error", pa.string()), ("content", pa.binary())]
    )
    for batch in batches:
        out = {k: [] for k in out_schema.names}

        def emit(file, decoder, position=None, record=None, error=None, content=None):
            for k, v in zip(out_schema.names, (file, decoder, position, record, error, content)):
                out[k].append(v)

        for name, data, decoder in zip(
            batch.column("file").to_pylist(), batch.column("content").to_pylist(), batch.column("decoder").to_pylist()
        ):
            if decoder == "json":
                emit(name, "json", content=data)
                continue
            if decoder == "empty":
                emit(name, "empty")
                continue
            decoded = next(_decode_feed_workbooks([pa.RecordBatch.from_pydict({"file": [name], "content": [data]})]))
            errors = decoded.column("error").to_pylist()
            if decoder == "fallback" and any(errors):
                emit(name, "unreadable", error="neither JSON nor a workbook")
                continue
            for pos, rec, err in zip(decoded.column("position").to_pylist(), decoded.column("record").to_pylist(), errors):
                emit(name, "workbook", pos, rec, err)
        yield pa.RecordBatch.from_pydict(out, schema=out_schema)


def route_feed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every landed export payload with the decoder its bytes call for.

    As :func:`decode_payloads`, but a payload that is neither JSON nor a
    workbook counts as empty.
    """
    decoded = decode_payloads(spark, folder)
    unreadable = F.col("decoder") == "unreadable"
    return decoded.withColumns(
        {"decoder": F.when(unreadable, "empty").otherwise(F.col("decoder")), "error": F.when(~unreadable, F.col("error"))}
    )


#: The error of a payload that was decoded but holds no records.
NO_RECORDS = "no records"


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every export payload in ``folder``, and the payloads that can't be decoded.

    ``PK`` magic bytes or a spreadsheet file type mean a workbook, and a
    workbook that fails to decode is an error row. A payload under two bytes
    is empty. Anything else is JSON; a payload that is not JSON is tried as a
    workbook and is an error row if that fails too. JSON without records, such
    as an error message, leaves one row that says so. Returns ``(file, decoder,
    position, record, error)``.

    Each file is read once: one ``mapInArrow`` pass decodes the workbooks and
    hands JSON payloads on unchanged, and Spark's JSON reader unwraps those in
    the same plan.
    """
    files = _list_files(spark, folder, None)
    magic = F.substring(F.col("content"), 1, 2) == F.lit(bytearray(b"PK"))
    sheet_type = F.lower(F.col("file")).endswith(".xlsx") | F.lower(F.col("file")).endswith(".xls")
    is_json = F.try_parse_json(F.col("content").cast("string")).isNotNull()
    route = (
        F.when(magic | sheet_type, F.lit("workbook"))
        .when(F.col("length") < 2, F.lit("empty"))
        .when(is_json, F.lit("json"))
        .otherwise(F.lit("fallback"))
    )
    ship(spark)
    routed = files.select("file", "content", route.alias("decoder"))
    schema = "file string, decoder string, position long, record string, error string, content binary"
    decoded = routed.mapInArrow(_route_batches, schema)
    elements = F.when(F.col("decoder") == "json", unwrap_json(F.col("content").cast("string")))
    exploded = decoded.select("*", F.posexplode_outer(elements).alias("_pos", "_rec"))
    return exploded.select(
        "file",
        "decoder",
        F.when(F.col("decoder") == "json", (F.col("_pos") + 1).cast("bigint")).otherwise(F.col("position")).alias("position"),
        F.when(F.col("decoder") == "json", F.col("_rec")).otherwise(F.col("record")).alias("record"),
        F.when((F.col("decoder") == "json") & F.col("_pos").isNull(), F.lit(NO_RECORDS)).otherwise(F.col("error")).alias("error"),
    )
