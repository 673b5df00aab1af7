"""Web archives: writing pages as WARC files and reading them back with every digest checked.

A file is a row of gzip members, one per record, so it can be read from any
record's start. Pages with the same payload are stored once: the page with the
smallest id holds the payload as a ``response``, the others ``revisit`` it.

Each task writes one file through the file system of the target folder and
returns its path; only returned paths are read. A task that is repeated after
a lost executor writes a new file, and the lost one is never listed.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_to_workers
from ..tables import cut_lineage, read_table, scratch_dir

MIN_SHARED_BYTES = 100
CHUNK = 1 << 18
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(page, date: str) -> bytes:
    """One WARC record: its header and an HTTP response, without the payload for a revisit."""
    payload = page.html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if page.record_type == "response" else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {page.record_type}",
        f"WARC-Record-ID: <urn:page:{page.page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{page.payload_digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page.url:
        lines.append(f"WARC-Target-URI: {''.join(c if c > ' ' else f'%{ord(c):02X}' for c in page.url)}")
    if page.record_type == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{page.refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write all pages as WARC files into ``folder`` and return their paths, one per partition.

    Payloads are the pages' HTML in UTF-8; a null one is empty. Payloads under
    ``MIN_SHARED_BYTES`` are never shared. Repeated rows of the page that holds
    a payload are responses too. Pages without an id never hold a payload for
    others.
    """
    ship_to_workers(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("payload_digest"))
    large = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", F.sha2("html", 256).alias("payload_digest"))
    shared = large.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    rows = rows.join(shared, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first")).alias("refers_to"),
    )
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            out = out or store.open_output_stream(posixpath.join(root, name), compression=None)
            for page in batch.itertuples(index=False):
                gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(gzip.compress(_record(page, date)) + gzip.flush())
        if out:
            out.close()
            yield pd.DataFrame({"path": [posixpath.join(folder, name)]})

    return cut_lineage(rows.withColumns(ids).mapInPandas(save, "path string"))


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    data = stream.read(CHUNK)
    while data:
        gzip, parts = zlib.decompressobj(31), []
        while not gzip.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(gzip.decompress(data))
            data = gzip.unused_data if gzip.eof else stream.read(CHUNK)
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def parse(record: bytes) -> dict:
    """The fields of one record; raises ``ValueError`` where its lengths or digests are wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    block, end = rest[:length], rest[length:]
    name = fields["WARC-Record-ID"]
    if not version.startswith("WARC/") or len(block) != length or end != b"\r\n\r\n":
        raise ValueError(f"record {name} is not framed by its length")
    if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"record {name} differs from its block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    full = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (len(payload) != full or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {name} differs from its payload digest")
    page = lambda field: None if (x := fields.get(field, "None>").rpartition(":")[2][:-1]) == "None" else int(x)
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": full,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "html": payload.decode() if fields["WARC-Type"] == "response" else None,
    }


def read(paths: DataFrame, with_html: bool = True) -> DataFrame:
    """The records of the archives in column ``path``; ``html`` is null for revisits.

    A file is read in order, record by record, and every length and digest is
    checked; damage raises an error that names the record.
    """
    schema = f"{RECORD}, html string" if with_html else RECORD
    ship_to_workers(paths.sparkSession)

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                store, name = _open(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for record in members(stream):
                        rows.append(parse(record))
                        size += len(record) if with_html else 100
                        if size > 1 << 24:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return paths.mapInPandas(load, schema)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record says after a round trip through WARC files."""
    return read(write(read_table(spark, folder, "pages"), scratch_dir(spark, "warc")), with_html=False)
