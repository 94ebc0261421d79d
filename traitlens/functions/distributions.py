"""Student t and F distributions for model summaries.

Only feature-sized numbers go through these, one call for each coefficient or
model, on the driver. The functions are those of Apache Commons Math, which
Spark ships with.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def _commons_math():
    return SparkSession.active().sparkContext._jvm.org.apache.commons.math3


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of a Student t statistic with ``df`` degrees of freedom."""
    if math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    student = _commons_math().distribution.TDistribution(float(df))
    return 2.0 * student.cumulativeProbability(-abs(float(t)))


def t_cdf(t: float, df: float) -> float:
    """Cumulative distribution function of Student's t."""
    return _commons_math().distribution.TDistribution(float(df)).cumulativeProbability(float(t))


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t, for ``p`` between 0 and 1."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    student = _commons_math().distribution.TDistribution(float(df))
    return student.inverseCumulativeProbability(float(p))


def f_upper_tail(f: float, df1: float, df2: float) -> float:
    """P(F > f) for the F distribution with (df1, df2) degrees of freedom."""
    if math.isnan(f):
        return float("nan")
    if f <= 0.0:
        return 1.0
    # The upper tail itself, since 1 - P(F <= f) has no digits left for large f.
    beta = _commons_math().special.Beta
    return beta.regularizedBeta(df2 / (df2 + df1 * float(f)), df2 / 2.0, df1 / 2.0)
