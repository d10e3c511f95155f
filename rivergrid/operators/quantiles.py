"""Exact quantiles with linear interpolation, computed without holding a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer, so one
large group (the whole table, or a segment holding a third of the rows) lands in one task. Here
the value histogram is stored once and cut into slices at split points that are chosen before the
plan is made. A value's slice follows from the value alone, however the plan is run, and a large
group has many slices. Counts give every slice its rank offset, each slice ranks its own values, and the two
values around each wanted rank are picked by an equi-join on the slice and group.

For probability ``p`` over ``n`` present values the quantile is taken at 0-based position
``p * (n - 1)``, interpolating linearly between its neighbours (the same rule as ``percentile``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.session import cut_lineage


def split_points(values: DataFrame, column: str, slices: int) -> list[float]:
    """At most ``slices - 1`` ascending values that cut the column into slices of about equal size.

    Runs a job; only the split points reach the driver.
    """
    at = [i / slices for i in range(1, slices)]
    if not at:
        return []
    found = values.agg(F.percentile_approx(column, at, 100 * slices)).first()[0]
    return sorted(set(found or []))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                    names: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Per group: one column per probability with the exact interpolated quantile of ``value``.

    NULL values are skipped; groups without a present value have no row.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    spark = df.sparkSession
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = list(groups)
    v = df.where(F.col(value).isNotNull()).select(*g, F.col(value).cast("double").alias("__v"))
    hist = cut_lineage(v.groupBy(*g, "__v").agg(F.count(F.lit(1)).alias("__c")))

    splits = F.array(*[F.lit(s) for s in split_points(hist, "__v", nparts)]).cast("array<double>")
    ranged = hist.withColumn("__pid", F.size(F.filter(splits, lambda s: s <= F.col("__v"))))
    part = ranged.groupBy("__pid", *g).agg(F.sum("__c").alias("__s"))
    by_group = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    part = part.select(
        "__pid", *g, "__s",
        F.coalesce(F.sum("__s").over(by_group.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"),
        F.sum("__s").over(by_group).alias("__n"),
    )
    local = Window.partitionBy("__pid", *g).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.withColumn("__cum", F.sum("__c").over(local))

    # Wanted ranks per group, and the partition holding each of them.
    wanted = part.select(
        "__pid", *g, "__off", "__s", "__n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("k"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])).alias("__q"),
    ).select("__pid", *g, "__off", "__s", "__n", F.col("__q.k").alias("__k"),
             (F.col("__q.p") * (F.col("__n") - 1)).alias("__pos"))
    bounds = wanted.select("__pid", *g, "__off", "__s", "__k", "__pos",
                           F.explode(F.array(F.floor("__pos").cast("long"), F.ceil("__pos").cast("long"))).alias("__r"))
    located = bounds.where((F.col("__r") >= F.col("__off")) & (F.col("__r") < F.col("__off") + F.col("__s")))
    hit = located.join(ranked, on=["__pid", *g], how="inner").where(
        (F.col("__r") >= F.col("__off") + F.col("__cum") - F.col("__c"))
        & (F.col("__r") < F.col("__off") + F.col("__cum"))
    ).select(*g, "__k", "__pos", "__r", "__v").distinct()

    return _interpolated(hit, g, names)


def _interpolated(hit: DataFrame, groups: list[str], names: list[str]) -> DataFrame:
    """One row per group from the values ``__v`` at the ranks ``__r`` around each wanted position."""
    per_k = hit.groupBy(*groups, "__k", "__pos").agg(
        F.min_by("__v", "__r").alias("__lo"), F.max_by("__v", "__r").alias("__hi"), F.min("__r").alias("__rlo"))
    frac = F.col("__pos") - F.col("__rlo")
    q = F.when(F.col("__hi") == F.col("__lo"), F.col("__lo")).otherwise(
        (F.lit(1.0) - frac) * F.col("__lo") + frac * F.col("__hi"))
    per_k = per_k.select(*groups, "__k", q.alias("__q"))
    return per_k.groupBy(*groups).agg(*[F.max(F.when(F.col("__k") == i, F.col("__q"))).alias(n) for i, n in enumerate(names)])


def running_quantiles(changes: DataFrame, groups: list[str], step: str, steps: DataFrame, probs: list[float],
                      names: list[str], slices: int = 512) -> DataFrame:
    """Exact quantiles of every group as of each step, with ``n_present``, the number of values then.

    A row of ``changes`` says that ``change`` copies of ``value`` come to its group at ``step``, or leave
    it if the number is negative. ``steps`` has the steps to report, one per row, and every step of
    ``changes``. Groups have no row for steps at which they are empty.

    Counts per slice of values and step add up to the slice that holds each wanted rank, and only the
    values of such slices are put in order. Groups and steps must be few, such as columns and months.
    """
    hist = cut_lineage(changes.groupBy(*groups, step, F.col("value").alias("__v")).agg(F.sum("change").alias("__c")))
    sliced = _sliced(hist, groups, slices)
    counts = sliced.groupBy(*groups, "__slice", step).agg(F.sum("__c").alias("__s"))
    all_steps = steps.agg(F.sort_array(F.collect_set(step)).alias("steps")).scalar()
    cells = counts.select(*groups, "__slice").distinct().withColumn(step, F.explode(all_steps)).join(counts, [*groups, "__slice", step], "left")
    upto = cells.withColumn("__s", F.coalesce(F.sum("__s").over(Window.partitionBy(*groups, "__slice").orderBy(step)), F.lit(0)))

    def values(places: DataFrame) -> DataFrame:
        places = places.withColumnRenamed(step, "__step")
        held = places.join(sliced, [*groups, "__slice"]).where(F.col(step) <= F.col("__step"))
        return held.drop(step).withColumnRenamed("__step", step)

    return _from_slices(upto, values, [*groups, step], probs, names)


def combined_quantiles(hist: DataFrame, groups: list[str], part: str, wholes: DataFrame, probs: list[float],
                       names: list[str], slices: int = 512) -> DataFrame:
    """Exact quantiles of wholes that share parts, with ``n_present``, the number of their values.

    ``hist`` has the counts ``n`` of every ``value`` per group and part, and ``wholes`` the parts of each
    whole, one per row. Only counts per slice are copied to all wholes of a part, and the values of the
    slices that hold a wanted rank. Groups, parts and wholes must be few.
    """
    whole = [c for c in wholes.columns if c != part]
    present = hist.where("value IS NOT NULL").select(*groups, part, F.col("value").alias("__v"), F.col("n").alias("__c"))
    sliced = _sliced(present, groups, slices)
    counts = sliced.groupBy(*groups, "__slice", part).agg(F.sum("__c").alias("__s"))
    counts = counts.join(wholes, part).groupBy(*groups, *whole, "__slice").agg(F.sum("__s").alias("__s"))
    return _from_slices(counts, lambda places: places.join(wholes, whole).join(sliced, [*groups, "__slice", part]), [*groups, *whole], probs, names)


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """Exact quantiles of whole columns, one row per column with its name as ``column_name``.

    Approximate quantiles just below and above each wanted one cut a column into slices. All slices
    are counted, but only the values of those that hold a wanted rank are put in order. So few values
    are moved, and the result is exact however good the approximation is. Columns without a present
    value have no row.
    """
    near = sorted({min(max(p + d, 0.0), 1.0) for p in probs for d in (-0.001, 0.001)})
    found = df.agg(*[F.percentile_approx(F.col(f"`{c}`").cast("double"), near, 5000) for c in columns]).first()
    splits = F.array(*[F.array(*map(F.lit, s or ())).cast("array<double>") for s in found])
    values = df.select(F.posexplode(F.array(*[F.col(f"`{c}`").cast("double") for c in columns])).alias("__at", "__v")).where("__v IS NOT NULL")
    before = [F.when(F.get(F.get(splits, F.col("__at")), F.lit(i)) <= F.col("__v"), 1).otherwise(0) for i in range(len(near))]
    sliced = values.withColumn("__slice", reduce(lambda a, b: a + b, before))
    counts = sliced.groupBy("__at", "__slice").agg(F.count(F.lit(1)).alias("__s"))
    held = lambda places: sliced.join(F.broadcast(places), ["__at", "__slice"]).withColumn("__c", F.lit(1))
    column = F.get(F.array(*map(F.lit, columns)), F.col("__at")).alias("column_name")
    return _from_slices(counts, held, ["__at"], probs, names).select(column, *names)


def _sliced(hist: DataFrame, groups: list[str], slices: int) -> DataFrame:
    """``hist`` with the slice of each value ``__v``: the number of its group's split points up to it.

    The result is stored, since both the counts per slice and the values of single slices are taken from it.
    """
    splits = cut_lineage(hist.groupBy(*groups).agg(
        F.array_distinct(F.percentile_approx("__v", [i / slices for i in range(1, slices)], 20 * slices)).alias("__splits")))
    found = hist.join(splits, groups).withColumn("__slice", F.lit(0))
    # Found by halving the range of split points, one column after the other.
    for stride in (1 << b for b in reversed(range(slices.bit_length()))):
        ahead = F.get("__splits", F.col("__slice") + stride - 1) <= F.col("__v")
        found = found.withColumn("__slice", F.col("__slice") + F.when(ahead, stride).otherwise(0))
    return cut_lineage(found.drop("__splits"))


def _from_slices(counts: DataFrame, values: Callable[[DataFrame], DataFrame], keys: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """Quantiles per ``keys`` from the number ``__s`` of values in each slice.

    ``values`` gives the counted values (``__v``, ``__c``) of the slices that it is asked for.
    """
    all_slices = Window.partitionBy(*keys)
    placed = counts.withColumns({
        "__off": F.sum("__s").over(all_slices.orderBy("__slice")) - F.col("__s"), "n_present": F.sum("__s").over(all_slices)})
    positions = F.array(*[F.struct(F.lit(i).alias("k"), (F.lit(float(p)) * (F.col("n_present") - 1)).alias("pos")) for i, p in enumerate(probs)])
    wanted = placed.where("__s > 0").withColumn("__q", F.explode(positions)).select(
        *keys, "__slice", "__off", "__s", "n_present", F.col("__q.k").alias("__k"), F.col("__q.pos").alias("__pos"),
        F.explode(F.array_distinct(F.array(F.floor("__q.pos"), F.ceil("__q.pos")))).alias("__r"))
    wanted = cut_lineage(wanted.where("__r >= __off AND __r < __off + __s").withColumn("__r_in", F.col("__r") - F.col("__off")))
    held = values(wanted.select(*keys, "__slice").distinct()).groupBy(*keys, "__slice", "__v").agg(F.sum("__c").alias("__c")).where("__c > 0")
    before = F.sum("__c").over(Window.partitionBy(*keys, "__slice").orderBy("__v")) - F.col("__c")
    hit = wanted.join(held.withColumn("__before", before), [*keys, "__slice"]).where("__r_in >= __before AND __r_in < __before + __c")
    return _interpolated(hit, [*keys, "n_present"], names)


def stacked(df: DataFrame, keep: list[str], cols: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form of ``cols``: one row per input row and column, with the column's name."""
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols
    ])))
