"""Scans of the stored tables with their declared schemas.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files, as
written by :mod:`tickerpulse.sources.sinks`).  Reading with the declared
schema skips inference and lets Spark push filters and column selections
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table, feed or reference table by name."""
    schema = schemas.TABLES[name]
    return read_path(spark, table_path(base_dir, name), schema).select(*schema.fieldNames())


def read_path(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read Parquet at ``path`` with an optional declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, d).posts``.

    In place of the folder, jobs also take tables that were opened before, by name.
    """

    def __init__(self, spark: SparkSession, base_dir: str | dict[str, DataFrame]):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        if isinstance(self.base_dir, dict):
            return self.base_dir[name]
        return read_table(self.spark, self.base_dir, name)
