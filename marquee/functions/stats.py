"""Distribution functions applied to small result tables as Arrow-batched UDFs.

Spark has no Student-t or inverse-normal function, so these run in pandas
UDFs; they are only used on per-term, per-dimension or per-row outputs, after
the heavy aggregation has happened in Spark.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (Lentz's method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 3e-16:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(r: float | None, n: float | None) -> float | None:
    """Two-sided p-value of a correlation r over n pairs, from Student's t with n - 2 df."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)):
        return None
    df = n - 2
    if df <= 0:
        return None
    if abs(r) >= 1.0:
        return 0.0
    if r == 0.0:
        return 1.0
    t2 = r * r * df / (1.0 - r * r)
    return regularized_beta(df / 2.0, 0.5, df / (df + t2))


@F.pandas_udf(T.DoubleType())
def _p_value_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
                      for a, b in zip(r, n)], dtype="float64")


def correlation_p_value(r: str | Column, n: str | Column) -> Column:
    """Column of two-sided p-values; 1 for r = 0 (constant inputs)."""
    r = F.col(r) if isinstance(r, str) else r
    n = F.col(n) if isinstance(n, str) else n
    return _p_value_udf(r.cast("double"), n.cast("double"))


_STD_NORMAL = NormalDist()


@F.pandas_udf(T.DoubleType())
def _normal_quantile_udf(p: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(x) or x <= 0 or x >= 1 else _STD_NORMAL.inv_cdf(float(x)) for x in p],
                     dtype="float64")


def normal_quantile(p: str | Column) -> Column:
    p = F.col(p) if isinstance(p, str) else p
    return _normal_quantile_udf(p.cast("double"))


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson r from raw sums; NULL when either side is constant."""
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    return F.when((vx > 1e-12 * F.abs(sxx)) & (vy > 1e-12 * F.abs(syy)),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
