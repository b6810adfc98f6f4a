"""Null- and constant-safe statistics built from JVM aggregates.

Spark's ``corr`` and ``regr_*`` raise under ANSI mode when a side is constant;
these forms return null instead, and mask both inputs to complete pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pair(x: Column, y: Column) -> tuple[Column, Column]:
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x.cast("double")), F.when(both, y.cast("double"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null below two rows or when constant."""
    xm, ym = _pair(x, y)
    return F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))


def ols_slope(y: Column, x: Column) -> Column:
    xm, ym = _pair(x, y)
    return F.try_divide(F.covar_samp(xm, ym), F.var_samp(xm))


def ols_intercept(y: Column, x: Column) -> Column:
    xm, ym = _pair(x, y)
    return F.avg(ym) - ols_slope(y, x) * F.avg(xm)


def pair_count(x: Column, y: Column) -> Column:
    return F.count_if(x.isNotNull() & y.isNotNull())
