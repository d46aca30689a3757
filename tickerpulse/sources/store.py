"""A store of tables that is replaced as a whole.

Every table is written to a new folder, and a small log in the store's folder
records which folder holds which table of which version.  A version has the
tables that changed; the others are as in the version before.  Readers see what
was published last, never a part of the version in the making.
A table counts as written once the log has it: a run that was stopped
continues its version with the tables that are missing, and what it left half
written is never read.  One run at a time may write to a store.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.session import work_dir
from tickerpulse.sources import schemas
from tickerpulse.sources.sinks import append_rows, table_exists
from tickerpulse.sources.tables import Tables

LOG = "version long, name string, path string"
PUBLISHED = "(published)"


class Store:
    def __init__(self, spark: SparkSession, folder: str, first: Tables):
        """``first`` holds the tables to start from until a version is published."""
        self.spark, self.folder, self.first = spark, folder.rstrip("/"), first
        done = self._log().where(F.col("name") == PUBLISHED).agg(F.max("version")).first()[0]
        self.published = done or 0

    def _log(self) -> DataFrame:
        path = f"{self.folder}/log"
        if table_exists(self.spark, path):
            return self.spark.read.schema(LOG).parquet(path)
        return self.spark.createDataFrame([], LOG)

    def _record(self, name: str, path: str | None) -> None:
        row = self.spark.createDataFrame([(self.published + 1, name, path)], LOG)
        append_rows(row.coalesce(1), f"{self.folder}/log")

    def _path(self, first: int, last: int, name: str) -> str | None:
        """Where the newest of these versions that has the table has it."""
        found = self._log().where(F.col("version").between(first, last) & (F.col("name") == name))
        return found.agg(F.max_by("path", "version")).first()[0]

    def read(self, name: str) -> DataFrame:
        """A table as published last, with its declared columns if it has any."""
        path = self._path(1, self.published, name)
        if path is None:
            return getattr(self.first, name)
        declared = schemas.TABLES.get(name)
        return (self.spark.read.schema(declared) if declared else self.spark.read).parquet(path)

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table of the version in the making; built only if no earlier run finished it."""
        if self._path(self.published + 1, self.published + 1, name) is None:
            path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}.parquet"
            build().write.parquet(path)
            self._record(name, path)
        return self.made(name)

    def made(self, name: str) -> DataFrame:
        """A finished table of the version in the making."""
        return self.spark.read.parquet(self._path(self.published + 1, self.published + 1, name))

    def publish(self) -> None:
        """Make the version in the making the one that readers see."""
        self._record(PUBLISHED, None)
        self.published += 1


def open_store(spark: SparkSession, base_dir: str, store_dir: str | None) -> Store:
    """The store in ``store_dir``, or a new one under the shared folder; it starts from the tables in ``base_dir``."""
    return Store(spark, store_dir or work_dir(spark, "store"), Tables(spark, base_dir))
