"""Who steers the discussion: authors weighted by the influence of those who answer them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.session import work_dir

#: Share of their influence that authors pass on to those they answer.
PASSED_ON = 0.85
DELETED = "[deleted]"
#: Steps between two extrapolations, and the mean change at which values count as settled.
STEPS, SETTLED = 8, 1e-9


def answer_counts(answers: DataFrame, texts: DataFrame) -> DataFrame:
    """``(source, target, answers)``: distinct answers of one author to another.

    ``answers`` has id, parent_id and author, ``texts`` the author of each
    parent_id.  Deleted authors and answers to oneself are left out.
    """
    def known(df: DataFrame) -> DataFrame:
        return df.where(F.col("author").isNotNull() & (F.col("author") != DELETED)).dropna().distinct()

    pairs = known(answers).withColumnRenamed("author", "source").join(known(texts).withColumnRenamed("author", "target"), "parent_id")
    return (pairs.where("source != target").select("id", "source", "target").distinct()
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("answers")))


def extrapolated(values: DataFrame) -> list[float]:
    """Weights of a row's values that bring their changes closest to zero."""
    changes = [F.col("y")[i + 1] - F.col("y")[i] for i in range(STEPS)]
    products = values.agg(*[F.sum(changes[i] * changes[j]) for i in range(STEPS) for j in range(STEPS)]).first()
    matrix = np.array(products, dtype=float).reshape(STEPS, STEPS)
    scale = np.sqrt(np.maximum(np.diag(matrix), np.finfo(float).tiny))
    weights = np.linalg.lstsq(matrix / np.outer(scale, scale), 1 / scale, rcond=1e-13)[0] / scale
    return (weights / weights.sum()).tolist()


def author_influence(answers: DataFrame, texts: DataFrame) -> DataFrame:
    """author, answers_received, answered_by and influence, which sums to 1.

    Everyone starts equal and gets, again and again, what those who answer them
    pass on.  That converges slowly where authors answer each other in circles,
    so after a few steps their values are extrapolated.  Each step is a join of
    the answer counts with one row per author, written to the shared folder.
    Both sides are shuffled: a broadcast would send all authors through the
    driver in every step.
    """
    spark = answers.sparkSession
    folder, tables = work_dir(spark, "influence"), iter(range(10**9))

    def save(table: DataFrame) -> DataFrame:
        table.write.parquet(path := f"{folder}/{next(tables)}")
        return spark.read.schema(table.schema).parquet(path)

    counts = save(answer_counts(answers, texts))
    given = counts.groupBy("source").agg(F.sum("answers").alias("given"))
    shares = save(counts.join(given.hint("merge"), "source").select("source", "target", (PASSED_ON * F.col("answers") / F.col("given")).alias("share")))
    none = F.lit(0).cast("long")
    authors = save(counts.select(F.col("target").alias("author"), "answers", F.lit(1).cast("long").alias("by"))
                   .union(counts.select("source", none, none)).groupBy("author")
                   .agg(F.sum("answers").alias("answers_received"), F.sum("by").alias("answered_by")))
    values = authors.select("author", F.array(F.lit(1.0)).alias("y"))
    while True:
        for _ in range(STEPS):
            passed = (shares.join(values.select(F.col("author").alias("source"), F.element_at("y", -1).alias("last")).hint("merge"), "source")
                      .groupBy(F.col("target").alias("author")).agg(F.sum(F.col("share") * F.col("last")).alias("passed")))
            values = save(values.join(passed.hint("merge"), "author", "left")
                          .select("author", F.array_append("y", 1 + F.coalesce("passed", F.lit(0.0))).alias("y")))
        change, = values.agg(F.avg(F.abs(F.col("y")[STEPS] - F.col("y")[STEPS - 1]))).first()
        if change is None or change < SETTLED:
            break
        mixed = sum(weight * F.col("y")[i + 1] for i, weight in enumerate(extrapolated(values)))
        values = values.select("author", F.array(mixed).alias("y"))
    last = F.element_at("y", -1)
    total = values.agg(F.sum(last).alias("total"))
    return (authors.join(values.hint("merge"), "author").crossJoin(F.broadcast(total))
            .select("author", "answers_received", "answered_by", (last / F.col("total")).alias("influence")))
