"""Correlation matrices, the cohort t-test and Granger tests as grouped aggregates.

Results are long DataFrames (one row per group and pair, or per test) so one
call tests any number of tickers or cohorts.  Inputs are daily rows (groups
x days), never post-level rows.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.stats import chi2_upper_p, f_upper_p, t_two_sided_p

PAIR_SCHEMA = "col_a string, col_b string, n bigint, r double"


def _clamp_r(r):
    """Keep rounding from pushing r outside [-1, 1]; NULL stays NULL (least/greatest skip NULLs)."""
    return F.when(r.isNotNull() & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _pearson(x: str, y: str):
    """Pearson r from centred co-moments; NULL for n < 2 or a constant side."""
    return _clamp_r(F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))))


def _unordered_pairs(measures):
    return list(itertools.combinations_with_replacement(range(len(measures)), 2))


def _pair_rows(df: DataFrame, keys, measures) -> DataFrame:
    """One row per input row and unordered measure pair; ``complete`` where both values are present."""
    pairs = [F.struct(F.lit(measures[i]).alias("col_a"), F.lit(measures[j]).alias("col_b"),
                      F.col(measures[i]).cast("double").alias("x"),
                      F.col(measures[j]).cast("double").alias("y"))
             for i, j in _unordered_pairs(measures)]
    return (df.select(*keys, F.explode(F.array(*pairs)).alias("p"))
            .select(*keys, "p.*", (F.col("p.x").isNotNull() & F.col("p.y").isNotNull()).alias("complete")))


def _correlated(rows: DataFrame, keys, x: str, y: str) -> DataFrame:
    """Pair count and r per group and ordered pair.

    Incomplete rows are kept up to here and don't count, so every group has all
    its pairs without a second look at the input.
    """
    agg = (rows.groupBy(*keys, "col_a", "col_b")
           .agg(F.count(F.when(F.col("complete"), 1)).alias("n"), _pearson(x, y).alias("r")))
    a, b = F.col("col_a"), F.col("col_b")
    both_ways = F.array_distinct(F.array(F.struct(a.alias("col_a"), b.alias("col_b")), F.struct(b.alias("col_a"), a.alias("col_b"))))
    return agg.select(*keys, F.explode(both_ways).alias("p"), "n", "r").select(*keys, "p.*", "n", "r")


def pearson_long(df: DataFrame, keys, measures) -> DataFrame:
    """Per group, Pearson r and pair count for every ordered pair of ``measures``.

    Each row is unpivoted into its unordered measure pairs, aggregated per
    group and pair with partial aggregation, then mirrored.  A narrow aggregate
    per pair keeps generated code small, which matters more here than the extra
    rows (inputs are daily rows).  Includes the diagonal; pairs without complete
    rows get ``n = 0`` and NULL ``r``.
    """
    measures, keys = list(measures), list(keys)
    return _correlated(_pair_rows(df, keys, measures), keys, "x", "y")


def spearman_long(df: DataFrame, keys, measures) -> DataFrame:
    """Per group, Spearman r: Pearson r of average ranks within each pair's rows.

    Ranks depend on the pair (rows where both sides are present), so rows
    are unpivoted to one row per pair, ranked per ``(group, pair)`` and
    correlated.  Window partitions are one group's days for one pair.
    """
    measures, keys = list(measures), list(keys)
    part = [*keys, "col_a", "col_b", "complete"]

    def avg_rank(c):
        # Mean of the first and last position of a tie group: rank() and the
        # count of values <= c share one sort of the partition.
        order = Window.partitionBy(*part).orderBy(c)
        upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.when(F.col("complete"), (F.rank().over(order) + F.count(F.lit(1)).over(upto)) / 2.0)

    ranked = _pair_rows(df, keys, measures).select(*part, avg_rank("x").alias("rx"),
                                                   avg_rank("y").alias("ry"))
    return _correlated(ranked, keys, "rx", "ry")


def _inversions(ranks: np.ndarray) -> int:
    """Pairs i < j with ranks[i] > ranks[j], by bottom-up merging (n log^2 n, vectorised)."""
    v = ranks.astype(np.int64).copy()
    n = len(v)
    big = int(v.max()) + 2 if n else 1
    idx = np.arange(n)
    total = 0
    width = 1
    while width < n:
        pair = idx // (2 * width)
        right = (idx // width) % 2 == 1
        comp = pair * big + v
        left_comp = comp[~right]
        right_comp = comp[right]
        if len(right_comp):
            pos = np.searchsorted(left_comp, right_comp, side="right")
            end = np.searchsorted(left_comp, (pair[right] + 1) * big, side="left")
            total += int((end - pos).sum())
        v = v[np.argsort(comp, kind="stable")]
        width *= 2
    return total


def _tied_pairs(*cols: np.ndarray) -> int:
    _, counts = np.unique(np.stack(cols, axis=1), axis=0, return_counts=True)
    return int((counts * (counts - 1) // 2).sum())


def kendall_tau_b(x: np.ndarray, y: np.ndarray) -> float | None:
    """Kendall tau-b of two equal-length arrays without missing values."""
    n = len(x)
    if n < 2:
        return None
    n0 = n * (n - 1) // 2
    t_a, t_b, t_ab = _tied_pairs(x), _tied_pairs(y), _tied_pairs(x, y)
    order = np.lexsort((y, x))
    y_rank = np.unique(y, return_inverse=True)[1]
    discordant = _inversions(y_rank[order])
    concordant = n0 - t_a - t_b + t_ab - discordant
    denom = (n0 - t_a) * (n0 - t_b)
    if denom <= 0:
        return None
    return float((concordant - discordant) / np.sqrt(float(denom)))


def kendall_long(df: DataFrame, keys, measures) -> DataFrame:
    """Per group, Kendall tau-b for every ordered pair, in O(n log^2 n) per pair.

    Each group is one ticker's (or cohort's) daily panel, bounded by the
    number of days, so it is handed to numpy whole with ``applyInPandas``;
    no pairs of rows are ever materialised.
    """
    measures = list(measures)
    keys = list(keys)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("col_a", T.StringType()), T.StructField("col_b", T.StringType()),
        T.StructField("n", T.LongType()), T.StructField("r", T.DoubleType())])

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        head = {k: pdf[k].iloc[0] for k in keys}
        values = {m: pd.to_numeric(pdf[m], errors="coerce").to_numpy(dtype="float64")
                  for m in measures}
        for i, j in _unordered_pairs(measures):
            a, b = measures[i], measures[j]
            x, y = values[a], values[b]
            ok = ~(np.isnan(x) | np.isnan(y))
            tau = kendall_tau_b(x[ok], y[ok])
            rows.append({**head, "col_a": a, "col_b": b, "n": int(ok.sum()), "r": tau})
            if i != j:
                rows.append({**head, "col_a": b, "col_b": a, "n": int(ok.sum()), "r": tau})
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    selected = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    return selected.groupBy(*keys).applyInPandas(per_group, schema)


def pooled_ttest(df: DataFrame, group_col: str, a_value: str, b_value: str,
                 value_col: str = "score", keys=()) -> DataFrame:
    """Two-sided, pooled-variance t-test of ``value_col`` between two groups.

    One aggregate pass with conditional counts, means and sample variances.
    ``t`` and ``p_value`` are NULL when a group has no rows, ``df < 1`` or the
    pooled variance is 0.
    """
    is_a = F.col(group_col) == a_value
    is_b = F.col(group_col) == b_value
    v = F.col(value_col)
    agg = [
        F.count(F.when(is_a, v)).alias("n_a"), F.count(F.when(is_b, v)).alias("n_b"),
        F.avg(F.when(is_a, v)).alias("mean_a"), F.avg(F.when(is_b, v)).alias("mean_b"),
        F.var_samp(F.when(is_a, v)).alias("var_a"), F.var_samp(F.when(is_b, v)).alias("var_b"),
    ]
    grouped = df.groupBy(*keys).agg(*agg) if keys else df.agg(*agg)
    dof = F.col("n_a") + F.col("n_b") - 2
    s2 = F.try_divide((F.col("n_a") - 1) * F.coalesce("var_a", F.lit(0.0))
                      + (F.col("n_b") - 1) * F.coalesce("var_b", F.lit(0.0)), dof.cast("double"))
    ok = (dof >= 1) & (s2 > 0) & (F.col("n_a") > 0) & (F.col("n_b") > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b"))
               / F.sqrt(s2 * (F.try_divide(F.lit(1.0), "n_a") + F.try_divide(F.lit(1.0), "n_b"))))
    return (grouped.withColumn("df", dof.cast("bigint")).withColumn("t", t)
            .select(*keys, "n_a", "n_b", "mean_a", "mean_b", "df", "t",
                    F.when(F.col("t").isNotNull(), t_two_sided_p(F.col("t"), F.col("df")))
                    .alias("p_value")))


GRANGER_SCHEMA_COLS = ["n", "df_denom", "f_stat", "f_pvalue", "chi2_stat", "chi2_pvalue",
                       "lr_stat", "lr_pvalue"]


def _residual_variance(cov: dict, target: str, regressors, scale: dict):
    """Residual variance of ``target`` after regressing on ``regressors`` (with a constant).

    ``cov`` maps ``(a, b)`` to population covariance columns.  Gaussian
    elimination of the covariance matrix (a Schur complement) one regressor at
    a time; a pivot that is (near) zero relative to its variable's variance
    marks a singular fit and gives NULL.
    """
    names = list(regressors) + [target]
    m = {(a, b): cov[(a, b)] if (a, b) in cov else cov[(b, a)] for a in names for b in names}
    singular = F.lit(False)
    for k, pivot_name in enumerate(regressors):
        pivot = m[(pivot_name, pivot_name)]
        singular = singular | pivot.isNull() | (pivot <= F.lit(1e-10) * scale[pivot_name])
        rest = names[k + 1:]
        m = {(a, b): m[(a, b)] - F.try_divide(m[(a, pivot_name)] * m[(pivot_name, b)], pivot)
             for a in rest for b in rest}
    return F.when(~singular, m[(target, target)])


def granger_tests(series: DataFrame, keys, order_cols, x_col: str, y_cols, lags: int = 2) -> DataFrame:
    """Granger tests, both directions, between ``x_col`` and each of ``y_cols``.

    ``series`` holds complete rows; within each group of ``keys`` rows are
    steps ordered by ``order_cols``.  For direction ``score_to_price`` the
    measure is explained by its own lags, then also by lags of ``x_col``;
    ``price_to_score`` swaps the roles.  Returns one row per group, measure
    and direction with n, df_denom and the F, chi-square and likelihood-ratio
    statistics and p-values.
    """
    keys = list(keys)
    p = lags
    long = series.select(*keys, *order_cols, F.col(x_col).cast("double").alias("s"),
                         F.explode(F.array(*[
                             F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                             for m in y_cols])).alias("m"))
    long = long.select(*keys, *order_cols, "s", "m.measure", "m.v")
    w = Window.partitionBy(*keys, "measure").orderBy(*order_cols)
    lagged = long.select(
        *keys, "measure", "s", "v",
        *[F.lag("s", k).over(w).alias(f"s{k}") for k in range(1, p + 1)],
        *[F.lag("v", k).over(w).alias(f"v{k}") for k in range(1, p + 1)],
        F.row_number().over(w).alias("step"))
    fits = F.col("step") > p
    variables = ["s", "v"] + [f"s{k}" for k in range(1, p + 1)] + [f"v{k}" for k in range(1, p + 1)]
    # the first rows have no lags; they stay as nulls, so that short groups are there with n = 0
    fit_rows = lagged.select(*keys, "measure", fits.alias("fits"), *[F.when(fits, F.col(v)).alias(v) for v in variables])
    aggs = [F.count(F.when(F.col("fits"), 1)).alias("n")]
    names = {}
    for i, a in enumerate(variables):
        for b in variables[i:]:
            name = f"c_{a}_{b}"
            names[(a, b)] = name
            aggs.append(F.covar_pop(a, b).alias(name))
    cov = fit_rows.groupBy(*keys, "measure").agg(*aggs)

    cov_cols = {k: F.col(v) for k, v in names.items()}
    scale = {a: F.col(names[(a, a)]) for a in variables}
    out = []
    for direction, own, other in (("score_to_price", "v", "s"), ("price_to_score", "s", "v")):
        own_lags = [f"{own}{k}" for k in range(1, p + 1)]
        other_lags = [f"{other}{k}" for k in range(1, p + 1)]
        res_r = _residual_variance(cov_cols, own, own_lags, scale)
        res_u = _residual_variance(cov_cols, own, own_lags + other_lags, scale)
        out.append(F.struct(F.lit(direction).alias("direction"), (res_r * F.col("n")).alias("ssr_r"), (res_u * F.col("n")).alias("ssr_u")))
    stacked = cov.select(*keys, "measure", "n", F.explode(F.array(*out)).alias("test")).select(*keys, "measure", "n", "test.*")
    n = F.col("n")
    d = (n - 2 * p - 1).cast("bigint")
    ok = (d > 0) & F.col("ssr_r").isNotNull() & F.col("ssr_u").isNotNull() & (F.col("ssr_u") > 0)
    f_stat = F.when(ok, ((F.col("ssr_r") - F.col("ssr_u")) / p) / (F.col("ssr_u") / d))
    chi2 = F.when(ok, n * (F.col("ssr_r") - F.col("ssr_u")) / F.col("ssr_u"))
    lr = F.when(ok & (F.col("ssr_r") > 0), n * F.log(F.col("ssr_r") / F.col("ssr_u")))
    stats = stacked.select(*keys, "measure", "direction", "n", d.alias("df_denom"),
                           f_stat.alias("f_stat"), chi2.alias("chi2_stat"), lr.alias("lr_stat"))
    return stats.select(
        *keys, "measure", "direction", "n", "df_denom",
        "f_stat", f_upper_p(F.col("f_stat"), F.lit(float(p)), F.col("df_denom")).alias("f_pvalue"),
        "chi2_stat", chi2_upper_p(F.col("chi2_stat"), F.lit(float(p))).alias("chi2_pvalue"),
        "lr_stat", chi2_upper_p(F.col("lr_stat"), F.lit(float(p))).alias("lr_pvalue"))
