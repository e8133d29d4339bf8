"""Null-, NaN- and zero-safe column arithmetic.

Spark runs with ANSI semantics, where ``x / 0`` raises; every division in the
library goes through :func:`safe_div`, which yields null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def zero_if_missing(x: ColumnOrName) -> Column:
    """Null and NaN become 0."""
    x = c(x)
    return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))


def one_if_null(x: ColumnOrName) -> Column:
    return F.coalesce(c(x), F.lit(1.0))


def nan_to_null(x: ColumnOrName) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    x = c(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, null when ``den`` is 0 or either side is null."""
    return F.try_divide(c(num), c(den))


def zero_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, 0 when ``den`` is 0; null inputs stay null."""
    num, den = c(num), c(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def safe_corr(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Pearson correlation as an aggregate; null when undefined.

    ``corr`` raises under ANSI mode on a constant side, so divide the
    population covariance by the deviations with :func:`safe_div`. Rows
    where either side is null are left out, as by all Spark aggregates.
    """
    a, b = c(a), c(b)
    both = a.isNotNull() & b.isNotNull()
    a2 = F.when(both, a)
    b2 = F.when(both, b)
    return safe_div(F.covar_pop(a2, b2), F.stddev_pop(a2) * F.stddev_pop(b2))


def pearson_zero(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Pearson correlation with missing values counted as 0, and 0 when undefined."""
    return F.coalesce(safe_corr(zero_if_missing(a), zero_if_missing(b)), F.lit(0.0))


def normalize_zero(x: ColumnOrName) -> Column:
    """Turn -0.0 into 0.0 so that equal values compare and sort alike."""
    x = c(x)
    return F.when(x == 0, F.lit(0.0)).otherwise(x)
