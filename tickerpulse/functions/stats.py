"""Tail probabilities of the t, F, chi-square and binomial distributions.

Spark ships Apache Commons Math; ``try_reflect`` calls its regularized beta
and gamma functions on each row (the statistics tables are small), and
returns NULL for NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.call_function(
        "try_reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]
    ).cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return _call(_BETA, "regularizedBeta", x, df / 2.0, F.lit(0.5))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F distribution on (d1, d2) degrees of freedom."""
    x = d2 / (d2 + d1 * f)
    return _call(_BETA, "regularizedBeta", x, d2 / 2.0, d1 / 2.0)


def chi2_upper_p(x: Column, k: Column) -> Column:
    """Upper tail of the chi-square distribution with ``k`` degrees of freedom."""
    return _call(_GAMMA, "regularizedGammaQ", k / 2.0, x / 2.0)


def binomial_upper_p(k: Column, n: Column, p: Column) -> Column:
    """Chance of ``k`` or more hits (at least one) in ``n`` draws that hit with probability ``p``."""
    return _call(_BETA, "regularizedBeta", p, k, n - k + 1)
