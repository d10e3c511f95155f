"""Column expressions shared by the panel, grid and matrix jobs.

Everything here returns a ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value (including +/-Infinity) is kept."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def nulls_for_nan(df, cols=None):
    """Turn NaN into NULL in every floating column (or the ones named)."""
    names = cols
    if names is None:
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if not names:
        return df
    return df.withColumns({n: nan_to_null(n) for n in names})


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def mask_range(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Blank values outside ``[lo, hi]``; a bound equal to the value is valid.

    Either bound may be ``None`` (disabled). Values are set to NULL, not clipped.
    """
    x = col_of(c)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (x < F.lit(float(lo)))
    if hi is not None:
        bad = bad | (x > F.lit(float(hi)))
    return F.when(bad, F.lit(None).cast("double")).otherwise(x)


def whole_id(c: str | Column, what: str = "segment id") -> Column:
    """A float-spelled id (``1002.0``) as BIGINT; a fraction fails the job, naming the value."""
    return whole_number(F.nanvl(col_of(c).cast("double"), F.lit(None)), what)


def whole_number(x: Column, what: str) -> Column:
    """A number as BIGINT; a fraction fails the job, naming the value."""
    return F.when(x.isNull(), F.lit(None).cast("bigint")).when(
        x != F.floor(x),
        F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), x.cast("string"))),
    ).otherwise(x.cast("decimal(38,0)").cast("bigint"))


def is_whole(c: str | Column) -> Column:
    x = col_of(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF)) & (x == F.floor(x))


def downstream_view(d: str | Column) -> Column:
    """Distance going downstream: negative (upstream) cells become +Infinity, 0 stays 0."""
    x = col_of(d)
    return (
        F.when(x < 0, F.lit(INF))
        .when(x == 0, F.lit(0.0))
        .otherwise(x)
    )


def upstream_view(d: str | Column) -> Column:
    """Distance going upstream: positive cells become +Infinity, negative ones their magnitude.

    ``0`` and ``-0.0`` give ``0.0`` and ``-Infinity`` gives ``+Infinity``.
    """
    x = col_of(d)
    return (
        F.when(x > 0, F.lit(INF))
        .when(x == 0, F.lit(0.0))
        .otherwise(-x)
    )


def ts_text(c: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(col_of(c), "yyyy-MM-dd HH:mm:ss")


def water_year(c: str | Column) -> Column:
    """Water year (1 October to 30 September), named by the calendar year it ends in."""
    x = col_of(c)
    return (F.year(x) + F.when(F.month(x) >= 10, 1).otherwise(0)).cast("int")
