"""Exact top-k search by inner product with pivot-table elimination.

For unit or other vectors alike, ``q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2``,
and the triangle inequality over a pivot p gives ``|q - x| >= | |q-p| - |x-p| |``.
The largest such bound over many pivots limits a candidate's score from above
before it is computed.  Candidates are grouped by their nearest pivot, and the
table holds each group's nearest and farthest distance to every pivot.  Each
query scores the group with the highest limit first, and then those whose limit
its k-th best score doesn't exceed; queries that need a group score it together.

Queries and candidates meet in blocks of bounded size, each pair of blocks in
one task; the best k of each block are merged by a window.  Components are
integers, so scores and ties are exact.

Defined cases: vectors that are null or hold a null or non-finite component,
or whose length differs from the query's, take no part; fewer than k
candidates give them all; equal scores go to the smaller id; a component or
score that doesn't fit into a long is an error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 24
QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 10_000
#: Queries that are scored together.
TOGETHER = 500


def whole_components(df: DataFrame, scale: float = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, components floor(scale * x) as long) of all usable vectors."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    def whole(v: Column) -> Column:
        v = v * F.lit(float(scale))
        return F.when(F.abs(v) < 2.0**63, F.floor(v)).otherwise(F.raise_error(F.lit("a component doesn't fit into a long")).cast("long"))

    return df.where(F.col(vector).isNotNull() & usable).select(F.col(key).alias("id"), F.transform(x, whole).alias("v"))


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, a row for each query; an error if one doesn't fit into a long."""
    out = queries @ candidates.T
    if out.dtype == np.int64 and (np.abs(queries.astype(float) @ candidates.T.astype(float) - out) > 2.0**62).any():
        raise OverflowError("a score doesn't fit into a long")
    return out


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    d = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None] - 2 * x @ pivots.T
    return np.sqrt(np.maximum(d, 0))


class PivotTable:
    """Candidates by their nearest pivot, with what limits the scores of each group."""

    def __init__(self, ids: np.ndarray, c: np.ndarray, exact: type):
        order = np.argsort(ids, kind="stable")
        ids, c = ids[order], c[order]
        self.pivots = c[np.linspace(0, len(c) - 1, min(PIVOTS, len(c))).astype(int)].astype(float)
        table, norms = distances(c.astype(float), self.pivots), (c.astype(float) ** 2).sum(1)
        nearest = table.argmin(1)
        groups = [np.flatnonzero(nearest == p) for p in np.unique(nearest)]
        self.groups = [(ids[g], c[g].astype(exact)) for g in groups]
        self.least, self.most = (np.array([f(table[g], axis=0) for g in groups]) for f in (np.min, np.max))
        self.norms = np.array([norms[g].max() for g in groups])

    def limits(self, q: np.ndarray) -> np.ndarray:
        """The most that each query can score in each group."""
        own, sizes = distances(q, self.pivots)[:, None], (q ** 2).sum(1)[:, None] + self.norms
        bound = np.maximum(np.maximum(self.least - own, own - self.most).max(2), 0)
        return (sizes - bound ** 2) / 2 + 1e-6 * sizes + 1e-3

    def best(self, qids: np.ndarray, q: np.ndarray, k: int) -> pd.DataFrame:
        """The k best candidates of each query."""
        limits, exact = self.limits(q.astype(float)), self.groups[0][1].dtype
        q, none = q.astype(exact), np.iinfo(exact).min if exact == np.int64 else -np.inf
        top, found = np.full((len(q), k), none, exact), []
        first = limits.argmax(1)
        for turn in (True, False):
            for g, (ids, c) in enumerate(self.groups):
                rows = np.flatnonzero(((first == g) == turn) & (limits[:, g] >= top[:, 0]))
                if not len(rows):
                    continue
                scores = products(q[rows], c)
                scores[qids[rows, None] == ids] = none
                top[rows] = np.partition(np.hstack([top[rows], scores]), -k, axis=1)[:, -k:]
                least = top[rows, :1]
                hits = (scores >= least) & (scores > none)
                many = np.flatnonzero(hits.sum(1) > k)  # of equal scores, the smallest ids are enough
                equal = scores[many] == least[many]
                hits[many] &= ~equal | (equal.cumsum(1) <= k)
                row, place = np.nonzero(hits)
                found.append((rows[row], ids[place], scores[row, place]))
        row, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((ids, -scores, row))
        row, ids, scores = row[order], ids[order], scores[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pd.DataFrame({"query_id": qids[row[best]], "vec_id": ids[best], "score": scores[best].astype(np.int64)})


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    for length in set(queries.v.map(len)) & set(candidates.v.map(len)):
        qs, cs = (d[d.v.map(len) == length] for d in (queries, candidates))
        q, c = (np.array(d.v.tolist(), np.int64).reshape(len(d), length) for d in (qs, cs))
        most = length * max(np.abs(q).max(initial=0), np.abs(c).max(initial=0)).astype(float) ** 2
        table = PivotTable(cs.id.to_numpy(), c, np.float32 if most < 2**24 else np.float64 if most < 2**52 else np.int64)
        found += [table.best(qs.id.to_numpy()[i: i + TOGETHER], q[i: i + TOGETHER], k) for i in range(0, len(q), TOGETHER)]
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k best candidates of every query, itself left out: query_id, rank, vec_id, score.

    Both have columns ``id`` and ``v`` (integer components).
    """
    parts = [max(1, -(-df.count() // block)) for df, block in ((queries, QUERY_BLOCK), (candidates, CANDIDATE_BLOCK))]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(parts[own])).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(parts[1 - own] - 1)))
        return df.select("id", "v", block.alias(f"b{own}"), other.alias(f"b{1 - own}")).groupBy("b0", "b1")

    def best(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(q, c, k)

    found = dealt(queries, 0).cogroup(dealt(candidates, 1)).applyInPandas(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k highest scores of every vector whose id is divisible by 20, against all vectors."""
    vectors = whole_components(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return top_k(vectors.where(F.col("id") % 20 == 0), vectors, k)
