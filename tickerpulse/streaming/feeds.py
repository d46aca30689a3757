"""Running the feed streams: shared plumbing."""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_path(path: str) -> str:
    """A file-stream source path: a folder as is, a single local file as a one-file glob."""
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(spark: SparkSession, path: str, schema: T.StructType,
              files_per_batch: int | None = None) -> DataFrame:
    """The feed at ``path`` as a stream with its declared schema, in file arrival order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop.

    The same call resumes from ``checkpoint`` after a stop; a batch that was
    started but not committed is replayed with the same id.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def write_until_caught_up(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append what is available now to a Parquet table, each row exactly once, then stop."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(path).awaitTermination()


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the state version of one batch."""
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def read_version(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The state version of ``batch_id``; empty before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, batch_id))


def read_versions_before(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Union of the per-batch parts written by batches before ``batch_id``."""
    if batch_id <= 0:
        return spark.createDataFrame([], schema)
    from pyspark.sql import functions as F

    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return (spark.read.schema(full).option("basePath", root).parquet(root)
            .where(F.col("batch_id") < batch_id).drop("batch_id"))


def latest_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The state version of the highest batch id written under ``root``."""
    from pyspark.sql import functions as F

    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    versions = spark.read.schema(full).option("basePath", root).parquet(root)
    last = versions.agg(F.max("batch_id").alias("batch_id"))
    return versions.join(last, "batch_id", "left_semi").drop("batch_id")
