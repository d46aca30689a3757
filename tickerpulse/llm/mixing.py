"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but at most
``max_epochs`` times its own size.  What a capped source can't take is shared
anew by weight until no source is above its cap.  In closed form: with
sources in the order of cap / weight, the water level is the largest of
(what is left after the sources before are capped) / (weight of the rest).

A source then takes whole repetitions of all its documents, and of the
remaining fraction as many words as needed, from documents in a seeded random
order; the last of them gives only its first words.  Running sums are split
into ``BINS`` bins a source, so a source with most of the rows is no single task.

Defined cases: a null or empty text has size 0 and takes nothing; a null
source is a source of its own, last in order; an empty table gives an empty
result; other columns are left out.  The id should be unique: equal ids take
their places in the order of their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BINS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """``target`` for each row (missing, name, source_size), which is one source."""
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy("missing", "name")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    level_order = Window.orderBy("ratio", "missing", "name")
    cap = F.col("source_size") * F.lit(float(max_epochs))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - (F.sum("cap").over(level_order) - F.col("cap"))
    rest = F.sum("weight").over(level_order.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", left / rest)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("missing", "name", "source_size", "target"))


def mix_sources(df: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``key``, size (words), source_size, target and taken (words, repetitions counted)."""
    order = F.xxhash64(F.col(key), F.lit(seed))
    rows = df.select(
        F.col(key), F.col(source).isNull().alias("missing"), F.coalesce(source, F.lit("")).alias("name"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"), F.pmod(order, F.lit(BINS)).cast("int").alias("bin"))
    bins = rows.groupBy("missing", "name", "bin").agg(F.sum("size").alias("bin_size"))
    sizes = bins.groupBy("missing", "name").agg(F.sum("bin_size").alias("source_size"))
    before = F.sum("bin_size").over(Window.partitionBy("missing", "name").orderBy("bin")) - F.col("bin_size")
    plan = (bins.withColumn("bin_before", before)
            .join(source_targets(sizes, weights, share, max_epochs), ["missing", "name"]))
    own_before = F.sum("size").over(
        Window.partitionBy("missing", "name", "bin").orderBy("order", key, "size")
        .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    part = words - whole * F.col("source_size") - F.col("bin_before") - F.col("own_before")
    return (rows.withColumn("own_before", own_before)
            .join(plan, ["missing", "name", "bin"])
            .select(key, "size", "source_size", "target",
                    (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", part))).cast("long").alias("taken")))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed 5 : 2 : 1 by source to 150% of their words, no source more than twice."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"), [5, 2, 1])
