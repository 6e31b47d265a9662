"""Null-safe arithmetic and window frames shared by the feature operators.

Rules that hold everywhere in the library:

* a prior sum over an empty frame is 0, and it is null when the row's own
  value is null (the row carries no information to lag against);
* a rate over a zero or null denominator is null, never an error and never
  infinity (ANSI division would raise);
* a group sum whose inputs are all null is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ALL = "all"


def prior_frame(spec: WindowSpec, k) -> WindowSpec:
    """Frame of the previous ``k`` rows, or of all previous rows for ``'all'``."""
    if k == ALL:
        return spec.rowsBetween(Window.unboundedPreceding, -1)
    return spec.rowsBetween(-int(k), -1)


def prior_sum(x: Column, spec: WindowSpec, k, null_current: str = "propagate") -> Column:
    """Sum of ``x`` over the previous ``k`` rows (nulls skipped, 0 when none).

    ``null_current='propagate'`` returns null where the row's own ``x`` is null;
    ``'ignore'`` returns the prior sum regardless of the row's own value.
    """
    total = F.coalesce(F.sum(x).over(prior_frame(spec, k)), F.lit(0))
    if null_current == "ignore":
        return total
    return F.when(x.isNotNull(), total)


def prior_count(x: Column, spec: WindowSpec, k) -> Column:
    """Number of non-null ``x`` among the previous ``k`` rows."""
    return F.count(x).over(prior_frame(spec, k))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double; null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def per_90(points: Column, minutes: Column) -> Column:
    """Points per 90 minutes; null when minutes is 0 or null."""
    return safe_div(points * F.lit(90), minutes)


def sum0(x: Column) -> Column:
    """Group sum that is 0 when every input is null."""
    return F.coalesce(F.sum(x), F.lit(0))


def mae(pred: Column, actual: Column, digits: int = 6) -> Column:
    return F.round(F.avg(F.abs(pred - actual)), digits)


def rmse(pred: Column, actual: Column, digits: int = 6) -> Column:
    return F.round(F.sqrt(F.avg(F.pow(pred - actual, 2))), digits)


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
