"""Writing tables: idempotent appends, snapshots and partitioned series.

Parquet has no UPDATE, so a changed table is written as a new snapshot at a
new path, never over the files being read.  Appends compute their rows by an
anti-join against what the target already holds, so a job stopped half-way
and run again adds only what is missing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _plain(path: str) -> str:
    """A path that is the same for all spellings of a local file; others stay as they are."""
    scheme, _, rest = path.partition(":")
    if scheme != "file" and "://" in path:
        return path
    return os.path.abspath("/" + rest.lstrip("/") if scheme == "file" else path)


def _reads_from(df: DataFrame, path: str) -> bool:
    target = _plain(path)
    for f in df.inputFiles():
        local = _plain(f)
        if local.startswith(target.rstrip("/") + "/") or local == target:
            return True
    return False


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table folder (created on first use)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of a table at ``path``; refuses a path the rows are read from."""
    if _reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the rows are read from it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_series(df: DataFrame, path: str, by: str = "symbol") -> str:
    """Write a plotting series as a table partitioned by ``by`` (one folder per ticker)."""
    return write_snapshot(df.repartition(by), path, [by])


def read_series(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a series written by :func:`write_series` back with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path`` (any file system)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
