"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into ``ARCS`` equal arcs.  A row belongs to the arc that its
key hashes to, an arc to the next virtual node clockwise.  No shard takes
more than ``1 + slack`` of the mean load: arcs that don't fit go on clockwise
to the next node whose shard has room.  Only the arcs' loads, at most
``ARCS`` rows, come to Spark's driver; all rows are placed by a join with the
arcs' table, which has that fixed size.

Defined cases: a null text has size 1 and a null checksum; rows with a null
key share an arc; an empty table gives an empty result; other columns are
left out.  The heaviest arc can exceed the bound when it alone is heavier.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARC_BITS = 16
ARCS = 1 << ARC_BITS
VIRTUAL_NODES = 128
SLACK = 0.001


def arc_of(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - ARC_BITS).cast("int")


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node, in ring order."""
    def place(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") % ARCS
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place_arcs(loads: dict[int, int], shards: int, slack: float = SLACK) -> dict[int, int]:
    """The shard of each arc, heavy arcs first, full shards passed over clockwise."""
    nodes = ring(shards)
    arcs = [a for a, _ in nodes]
    room = [(1 + slack) * sum(loads.values()) / shards] * shards
    placed = {}
    for arc in sorted(loads, key=lambda a: (-loads[a], a)):
        home = bisect_left(arcs, arc)
        for step in range(len(nodes)):
            shard = nodes[(home + step) % len(nodes)][1]
            if room[shard] >= loads[arc]:
                break
        else:
            shard = max(range(shards), key=lambda s: (room[s], -s))
        placed[arc] = shard
        room[shard] -= loads[arc]
    return placed


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  slack: float = SLACK) -> DataFrame:
    """``key``, size (UTF-8 bytes + 1), text_crc32, shard and the row's slot in its shard."""
    spark = df.sparkSession
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    rows = df.select(key, size.alias("size"), F.crc32(text).alias("text_crc32"), arc_of(F.col(key)).alias("arc"))
    loads = {r.arc: (r.load, r.n) for r in
             rows.groupBy("arc").agg(F.sum("size").alias("load"), F.count("*").alias("n")).toLocalIterator()}
    placed = place_arcs({a: load for a, (load, _) in loads.items()}, shards, slack)
    filled = [0] * shards
    table = []
    for arc in sorted(placed):
        table.append((arc, placed[arc], filled[placed[arc]]))
        filled[placed[arc]] += loads[arc][1]
    arcs = spark.createDataFrame(pd.DataFrame(table, columns=["arc", "shard", "before"]),
                                 "arc int, shard int, before long")
    within = F.row_number().over(Window.partitionBy("arc").orderBy(key, "text_crc32", "size"))
    return (rows.withColumn("within", within).join(F.broadcast(arcs), "arc")
            .select(key, "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")))


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """All documents in shards of nearly equal bytes, numbered within each shard."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
