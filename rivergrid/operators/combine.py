"""Column handling and merging of delivered panels.

Merging is a full outer equi-join on the panel keys in which NULL keys match each other and
repeated keys multiply, folded left to right over the inputs. Clashing measure names get
``_x`` / ``_y`` suffixes, so a rule naming the plain name no longer applies to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.functions.columns import nulls_for_nan
from rivergrid.session import spread
from rivergrid.spec import DEFAULT_DROP, KEYS


def drop_columns(df: DataFrame, cols=DEFAULT_DROP) -> DataFrame:
    """Drop the named columns where present."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_columns(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename ``old -> new`` only where ``old`` exists and ``new`` does not."""
    m = {a: b for a, b in mapping.items() if a in df.columns and b not in df.columns}
    return df.withColumnsRenamed(m) if m else df


def normalise(df: DataFrame, drop=DEFAULT_DROP) -> DataFrame:
    """Drop listed columns, name the time column ``date``, cast it, NaN to NULL."""
    df = rename_columns(drop_columns(df, drop), {"time": "date"})
    if "date" in df.columns:
        df = df.withColumn("date", F.col("date").cast("timestamp_ntz"))
    return nulls_for_nan(df)


def merge_outer(dfs: list[DataFrame], keys=KEYS) -> DataFrame:
    """Full outer join of ``dfs`` on ``keys``; NULL keys match, clashing columns get _x/_y."""

    def merge2(left: DataFrame, right: DataFrame) -> DataFrame:
        clash = [c for c in left.columns if c in right.columns and c not in keys]
        lm = {c: f"{c}_x" for c in clash}
        rm = {c: f"{c}_y" for c in clash}
        lf = left.withColumnsRenamed(lm) if lm else left
        rt = right.withColumnsRenamed(rm) if rm else right
        la, ra = lf.alias("__l"), rt.alias("__r")
        cond = [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in keys]
        j = la.join(ra, on=reduce(lambda a, b: a & b, cond), how="full")
        key_cols = [F.coalesce(F.col(f"__l.{k}"), F.col(f"__r.{k}")).alias(k) for k in keys]
        rest_l = [F.col(f"__l.{c}") for c in lf.columns if c not in keys]
        rest_r = [F.col(f"__r.{c}") for c in rt.columns if c not in keys]
        return j.select(*key_cols, *rest_l, *rest_r)

    return reduce(merge2, dfs)


def merge_unique(left: DataFrame, right: DataFrame, keys=KEYS, rows: int = 0) -> DataFrame:
    """The rows of ``merge_outer([left, right])`` whose key is complete and occurs once in it.

    A key that either side repeats can't be among them, so rows are never paired: both sides are
    laid under each other and every key is reduced to one row with a count for each side. If the number
    of their ``rows`` is given, keys are spread over as many tasks as that needs.
    """
    clash = [c for c in left.columns if c in right.columns and c not in keys]
    sides = [df.withColumnsRenamed({c: f"{c}_{end}" for c in clash}) for df, end in ((left, "x"), (right, "y"))]
    values = [c for df in sides for c in df.columns if c not in keys]
    both = sides[0].withColumn("__side", F.lit(0)).unionByName(sides[1].withColumn("__side", F.lit(1)), allowMissingColumns=True)
    both = spread(both, rows, *keys) if rows else both
    once = reduce(lambda a, b: a & b, [F.count_if(F.col("__side") == i) <= 1 for i in (0, 1)])
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (both.where(whole).groupBy(*keys).agg(once.alias("__once"), *[F.first(c, ignorenulls=True).alias(c) for c in values])
            .where("__once").drop("__once"))


def merge_quarantine(left: DataFrame, right: DataFrame, names=("left", "right"), keys=KEYS) -> DataFrame:
    """The rows of both inputs whose key :func:`merge_unique` leaves out, each once.

    ``source`` is the input's name, ``reason`` null_key or repeated_key, and ``n_merged_rows`` the
    number of rows of the full merge that hold the row: as many as the other input has on its key, but
    at least one. Columns that only one input has are NULL in the other's rows.
    """
    both = left.withColumn("source", F.lit(names[0])).unionByName(right.withColumn("source", F.lit(names[1])), allowMissingColumns=True)
    on_key = Window.partitionBy(*keys)
    counts = [F.count_if(F.col("source") == n).over(on_key) for n in names]
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = both.withColumns({"__left": counts[0], "__right": counts[1]})
    other = F.when(F.col("source") == names[0], F.col("__right")).otherwise(F.col("__left"))
    return counted.where(null_key | (F.greatest("__left", "__right") > 1)).select(
        "source", *[c for c in both.columns if c != "source"],
        F.when(null_key, "null_key").otherwise("repeated_key").alias("reason"),
        F.greatest(other, F.lit(1)).cast("bigint").alias("n_merged_rows"))


def merge_natural(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on every shared column name."""
    shared = tuple(c for c in left.columns if c in right.columns)
    return merge_outer([left, right], shared)
