"""Named aggregate functions usable by fill and aggregate rules.

A rule names its function like a pandas method name (``"mean"``, ``"std"``...) or passes a
callable ``Column -> Column``. The names map to built-in Spark aggregates with pandas'
conventions: sample statistics, identity values for empty sums, and bias-corrected skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _skew(x: Column) -> Column:
    # Adjusted Fisher-Pearson sample skewness: g1 * sqrt(n(n-1)) / (n-2).
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    adj = F.when(n < 3, F.lit(None).cast("double")).when(
        F.stddev_pop(x) == 0, F.lit(0.0)
    ).otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    return adj


def _first(x: Column, order: Column | None) -> Column:
    if order is None:
        raise ValueError("'first' needs an order column")
    return F.min_by(x, F.when(x.isNotNull(), order))


def _last(x: Column, order: Column | None) -> Column:
    if order is None:
        raise ValueError("'last' needs an order column")
    return F.max_by(x, F.when(x.isNotNull(), order))


# Supported names, as in the aggregate and fill rules.
AGG_NAMES = (
    "mean", "median", "min", "max", "sum", "prod", "count", "nunique",
    "std", "var", "sem", "skew", "first", "last",
)


def agg_expr(fn: str | Callable[[Column], Column], x: Column, order: Column | None = None) -> Column:
    """The aggregate ``fn`` of column ``x``; NULLs are skipped.

    ``first`` / ``last`` take the present value at the least / greatest ``order``.
    """
    if callable(fn):
        return fn(x)
    if fn == "mean":
        return F.avg(x)
    if fn == "median":
        return F.median(x)
    if fn == "min":
        return F.min(x)
    if fn == "max":
        return F.max(x)
    if fn == "sum":
        return F.coalesce(F.sum(x), F.lit(0.0))
    if fn == "prod":
        return F.coalesce(F.product(x), F.lit(1.0))
    if fn == "count":
        return F.count(x)
    if fn == "nunique":
        return F.count_distinct(x)
    if fn == "std":
        return F.stddev_samp(x)
    if fn == "var":
        return F.var_samp(x)
    if fn == "sem":
        return F.stddev_samp(x) / F.sqrt(F.count(x))
    if fn == "skew":
        return _skew(x)
    if fn == "first":
        return _first(x, order)
    if fn == "last":
        return _last(x, order)
    raise ValueError(f"unsupported aggregate function {fn!r}; use one of {AGG_NAMES} or a callable")


def agg_name(fn: str | Callable) -> str:
    return fn if isinstance(fn, str) else getattr(fn, "__name__", "agg")
