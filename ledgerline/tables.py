"""Reading the stored tables of one database folder.

A database folder holds one Parquet dataset per table, named
``<table>.parquet``. Tables are read with their declared schema, so a scan
never infers types and Catalyst can prune columns and push filters into the
Parquet reader.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table, with its declared schema when it has one."""
    reader = spark.read
    if name not in SCHEMAS:
        return reader.parquet(table_path(root, name))
    return reader.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazily read tables of one database folder; each is read at most once."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Intermediate tables that cut a long lineage are written here; the folder
    comes from ``spark.checkpoint.dir`` so that every executor can reach it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(base)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint directory and return it.

    Iterative jobs call this once per round so that neither the plan nor the
    recovery lineage grows with the number of rounds; a lost executor
    recomputes from the last checkpoint only.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back.

    Like :func:`cut_lineage`, but Spark also forgets what it inferred about the
    columns. In loops that build columns from each other these inferred
    constraints multiply from round to round until planning takes minutes.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
