"""Making this package importable in the Python workers that decode files.

Most of the library runs in the JVM. The workbook codec runs in Python
workers (``mapInArrow``/``applyInPandas``), which import this package. When
the package is not installed on the executors, it is zipped once per
session into the shared checkpoint directory and added with ``addPyFile``.
"""

from __future__ import annotations

import io
import os
import posixpath
import zipfile

from pyspark.sql import SparkSession

from .tables import scratch_dir

_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, parent))
    return out.getvalue()


def ship_to_workers(spark: SparkSession) -> None:
    """Add this package to the session's Python workers, once per SparkContext."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or os.environ.get("LEDGERLINE_INSTALLED_ON_WORKERS") == "1":
        return
    from .sources.workbooks import write_file

    folder = scratch_dir(spark, "pyfiles")
    write_file(folder, "ledgerline.zip", _package_zip())
    sc.addPyFile(posixpath.join(folder, "ledgerline.zip"))
    _SHIPPED.add(key)
