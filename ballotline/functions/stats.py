"""Small statistical helpers that Spark has no built-in for."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _upper_gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x), by series below a + 1, else continued fraction."""
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return min(1.0, math.exp(log_front) * h)


def chi_square_sf(statistic: float, dof: int) -> float:
    """Upper tail P(X >= statistic) of the chi-square distribution with `dof` degrees of freedom."""
    if statistic is None or dof is None or math.isnan(statistic):
        return float("nan")
    if dof <= 0:
        return 1.0 if statistic <= 0 else 0.0
    return _upper_gamma_q(dof / 2.0, statistic / 2.0)


@F.pandas_udf(DoubleType())
def _chi_square_sf_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi_square_sf(s, int(d)) if pd.notna(s) and pd.notna(d) else None for s, d in zip(statistic, dof)])


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Column form of `chi_square_sf`, for aggregated (one row per test) results."""
    return _chi_square_sf_udf(statistic, dof)
