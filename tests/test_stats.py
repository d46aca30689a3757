import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.operators import stats
from tickerpulse.plans import analysis


def brute_tau_b(x, y):
    c = d = ta = tb = 0
    n = len(x)
    for i, j in itertools.combinations(range(n), 2):
        dx, dy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
        if dx == 0:
            ta += 1
        if dy == 0:
            tb += 1
        if dx * dy > 0:
            c += 1
        elif dx * dy < 0:
            d += 1
    n0 = n * (n - 1) / 2
    denom = (n0 - ta) * (n0 - tb)
    return None if denom == 0 else (c - d) / math.sqrt(denom)


@pytest.mark.parametrize("seed", range(20))
def test_kendall_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 60))
    x = rng.integers(0, 6, n).astype(float)
    y = rng.integers(0, 6, n).astype(float)
    got, want = stats.kendall_tau_b(x, y), brute_tau_b(x, y)
    if want is None:
        assert got is None
    else:
        assert got == pytest.approx(want, abs=1e-12)


def test_inversions_count():
    assert stats._inversions(np.array([3, 2, 1])) == 3
    assert stats._inversions(np.array([0, 1, 2, 3])) == 0
    assert stats._inversions(np.array([1, 0, 1, 0, 2])) == 3


def test_pooled_ttest_worked_example(spark):
    rows = [("a", float(v)) for v in range(1, 6)] + [("b", float(v)) for v in range(2, 7)]
    df = spark.createDataFrame(rows, "cohort string, score double")
    r = stats.pooled_ttest(df, "cohort", "a", "b").first()
    assert (r.n_a, r.n_b, r.df) == (5, 5, 8)
    assert r.t == pytest.approx(-1.0)
    assert r.p_value == pytest.approx(0.346594, abs=1e-6)


def test_pooled_ttest_null_when_no_variance(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0)], "cohort string, score double")
    r = stats.pooled_ttest(df, "cohort", "a", "b").first()
    assert r.t is None and r.p_value is None


def test_pearson_null_for_short_or_constant(spark):
    rows = [("g", 1.0, 5.0), ("g", 2.0, 5.0), ("g", 3.0, 5.0), ("h", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "k string, a double, b double")
    got = {(r.k, r.col_a, r.col_b): (r.n, r.r) for r in stats.pearson_long(df, ["k"], ["a", "b"]).collect()}
    assert len(got) == 8
    assert got[("g", "a", "a")] == (3, pytest.approx(1.0))
    assert got[("g", "a", "b")] == (3, None)
    assert got[("h", "a", "b")] == (1, None)


def test_pearson_is_symmetric_and_bounded(spark):
    rng = np.random.default_rng(3)
    rows = [("g", float(a), float(b), float(c)) for a, b, c in rng.normal(size=(40, 3))]
    rows.append(("g", None, 1.0, 2.0))
    df = spark.createDataFrame(rows, "k string, a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in stats.pearson_long(df, ["k"], ["a", "b", "c"]).collect()}
    for (a, b), (n, r) in got.items():
        assert got[(b, a)] == (n, r)
        assert -1 <= r <= 1
    pdf = df.toPandas()
    assert got[("a", "b")][1] == pytest.approx(pdf["a"].corr(pdf["b"]))


def test_spearman_unchanged_by_monotone_transform(spark):
    rng = np.random.default_rng(5)
    rows = [("g", float(a), float(b)) for a, b in rng.integers(0, 8, size=(30, 2))]
    df = spark.createDataFrame(rows, "k string, a double, b double")
    base = {(r.col_a, r.col_b): r.r for r in stats.spearman_long(df, ["k"], ["a", "b"]).collect()}
    moved = df.withColumn("a", F.exp("a"))
    again = {(r.col_a, r.col_b): r.r for r in stats.spearman_long(moved, ["k"], ["a", "b"]).collect()}
    assert base[("a", "b")] == pytest.approx(again[("a", "b")])
    pdf = df.toPandas()
    ranks = pdf[["a", "b"]].rank(method="average")
    assert base[("a", "b")] == pytest.approx(ranks["a"].corr(ranks["b"]))


def ols_ssr(y, cols):
    x = np.column_stack([np.ones(len(y))] + cols)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return float(resid @ resid)


def test_granger_matches_least_squares(spark):
    rng = np.random.default_rng(11)
    n = 60
    s = rng.normal(size=n)
    v = np.zeros(n)
    for i in range(2, n):
        v[i] = 0.5 * v[i - 1] + 0.3 * s[i - 2] + rng.normal(scale=0.5)
    rows = [("T", i, float(s[i]), float(v[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, step int, score double, close double")
    got = {r.direction: r for r in
           stats.granger_tests(df, ["symbol"], ["step"], "score", ["close"], 2).collect()}
    y = v[2:]
    restricted = ols_ssr(y, [v[1:-1], v[:-2]])
    full = ols_ssr(y, [v[1:-1], v[:-2], s[1:-1], s[:-2]])
    m = n - 2
    d = m - 5
    f = ((restricted - full) / 2) / (full / d)
    r = got["score_to_price"]
    assert (r.n, r.df_denom) == (m, d)
    assert r.f_stat == pytest.approx(f, rel=1e-7)
    assert r.f_pvalue == pytest.approx((1 + 2 * f / d) ** (-d / 2), rel=1e-7)
    assert r.chi2_stat == pytest.approx(m * (restricted - full) / full, rel=1e-7)
    assert r.chi2_pvalue == pytest.approx(math.exp(-r.chi2_stat / 2), rel=1e-7)
    assert r.lr_stat == pytest.approx(m * math.log(restricted / full), rel=1e-7)
    assert got["price_to_score"].f_stat is not None


def test_granger_null_when_too_short(spark):
    df = spark.createDataFrame([("T", i, float(i), float(i * i)) for i in range(4)],
                               "symbol string, step int, score double, close double")
    rows = stats.granger_tests(df, ["symbol"], ["step"], "score", ["close"], 2).collect()
    assert len(rows) == 2
    assert all(r.f_stat is None and r.df_denom <= 0 for r in rows)


def test_ttest_without_one_of_the_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0)], "g string, score double")
    r = stats.pooled_ttest(df, "g", "a", "b").first()
    assert (r.n_a, r.n_b, r.t, r.p_value) == (3, 0, None, None)


@pytest.mark.parametrize("name", ["sentiment_price_corr", "sentiment_price_spearman", "pooled_sentiment_corr", "post_share_corr",
                                  "author_price_corr", "granger_sweep"])
def test_panels_are_read_once(spark, odd, name):
    plan = getattr(analysis, name)(spark, odd)._jdf.queryExecution().executedPlan().toString()
    # the share of a day's posts needs all posts beside the tagged ones
    assert plan.count("/posts.parquet") == (2 if name == "post_share_corr" else 1)
