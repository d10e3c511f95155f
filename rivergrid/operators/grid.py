"""Dense segment-by-date grids and their array layouts.

The sparse panel (one row per present segment-date key) stays the working form; grids are made
last. A subset's grid is every pair of its distinct segments and distinct dates, so calendar
gaps stay gaps and new cells hold NULL in every variable.

Segments and dates of a subset are brought together by an equi-join on ``(subset, bucket)``: segments
are hashed into buckets of about ``segs_per_bucket`` and each subset's date axis is replicated once
per bucket, so every task emits a bounded slice of the grid and no subset's grid lands in one
task. Axis numbering uses a range-partitioned sort with per-partition offsets instead of a
global window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.functions.columns import nan_to_null
from rivergrid.operators.subsets import FULL, fan_out, member_segments
from rivergrid.session import cut_lineage

SEG, DATE = "seg_id_nat", "date"


def _in_buckets(segs: DataFrame, dates: DataFrame, seg: str, segs_per_bucket: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with a bucket ``__b``: each segment in one of its subset's, each row of ``dates`` in all of them."""
    nb = (
        segs.groupBy("subset").agg(F.count(F.lit(1)).alias("__n"))
        .select("subset", F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(segs_per_bucket))).cast("int").alias("__nb"))
    )
    return (segs.join(nb, "subset").withColumn("__b", F.pmod(F.xxhash64(seg), F.col("__nb")).cast("int")).drop("__nb"),
            dates.join(nb, "subset").withColumn("__b", F.explode(F.sequence(F.lit(0), F.col("__nb") - 1))).drop("__nb"))


def axis_product(seg_axis: DataFrame, date_axis: DataFrame, seg: str = SEG, date: str = DATE,
                 segs_per_bucket: int = 512) -> DataFrame:
    """Every ``(subset, seg, date)`` with ``seg`` and ``date`` on the same subset's axes."""
    segs, dates = _in_buckets(seg_axis, date_axis, seg, segs_per_bucket)
    return segs.join(dates, on=["subset", "__b"], how="inner").select("subset", seg, date)


def densify(panel: DataFrame, members: DataFrame, seg: str = SEG, date: str = DATE,
            segs_per_bucket: int = 512, keys: DataFrame | None = None) -> DataFrame:
    """Dense grid per subset (``full`` plus every named list) of the sparse, key-unique ``panel``.

    The panel's rows are cells as they are. Only the dates that a segment lacks are looked for, in one
    row per segment, so values are never moved to find their cell. ``keys`` may name a table with the
    same keys that is cheaper to read.
    """
    keys = panel if keys is None else keys
    held = fan_out(keys.groupBy(seg).agg(F.collect_list(date).alias("__held")), members, seg)
    axes = held.select("subset", F.explode("__held").alias(date)).distinct().groupBy("subset").agg(F.collect_list(date).alias("__dates"))
    segs, dates = _in_buckets(held, axes, seg, segs_per_bucket)
    gaps = segs.join(dates, on=["subset", "__b"], how="inner").select("subset", seg, F.explode(F.array_except("__dates", "__held")).alias(date))
    values = [c for c in panel.columns if c not in (seg, date)]
    return fan_out(panel, members, seg).select("subset", seg, date, *values).unionByName(gaps, allowMissingColumns=True)


def grid_sizes(panel: DataFrame, members: DataFrame, seg: str = SEG, date: str = DATE) -> DataFrame:
    """Per subset: distinct segments, distinct dates, their product and present rows.

    Subsets without rows get zeros. Sizes come from exact distinct counts, so a caller can check
    a grid's size before building it.
    """
    from rivergrid.operators.subsets import subset_names

    named = member_segments(members).withColumnRenamed("seg_id_nat", seg)
    keys = panel.select(seg, date)
    rows = keys.select(F.lit(FULL).alias("subset"), seg, date).unionByName(
        keys.join(named, on=seg, how="inner").select("subset", seg, date)
    )
    stats = rows.groupBy("subset").agg(
        F.count_distinct(seg).alias("n_segments"),
        F.count_distinct(date).alias("n_dates"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    out = subset_names(members).join(stats, "subset", "left").na.fill(0, ["n_segments", "n_dates", "n_rows"])
    return out.select(
        "subset",
        F.col("n_segments").cast("bigint").alias("n_segments"),
        F.col("n_dates").cast("bigint").alias("n_dates"),
        (F.col("n_segments") * F.col("n_dates")).cast("bigint").alias("n_cells"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def global_index(axis: DataFrame, col: str, name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` from 0 in ascending order, without a global window.

    Values are range-partitioned; each partition numbers its own slice, and a prefix sum of the
    per-partition counts (one row per partition) gives its offset. The partitioned axis is stored
    before it is numbered, so both steps see the same partitions.
    """
    spark = axis.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(axis.select(col).distinct().repartitionByRange(n, col).withColumn("__pid", F.spark_partition_id()))
    local = ranged.withColumn("__r", F.row_number().over(Window.partitionBy("__pid").orderBy(col)))
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__c"))
    offsets = counts.select(
        "__pid",
        (F.sum("__c").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).na.fill(0, ["__off"])
    return local.join(F.broadcast(offsets), "__pid").select(
        col, (F.col("__off") + F.col("__r") - 1).cast("bigint").alias(name)
    )


def pack_arrays(grid: DataFrame, outer: str | list[str], inner: str, chunk_size: int, values: list[str],
                inner_name: str | None = None, per: list[str] | None = None, axis: DataFrame | None = None) -> DataFrame:
    """Lay each variable of a dense grid out along the ``inner`` axis, in chunks.

    One row per ``(outer, chunk)``: ``inner_name`` holds the chunk's inner coordinates ascending
    and each variable an aligned array, NULLs kept in place. The inner axis is numbered from 0
    over the grid's distinct values, or over each ``per`` group's own values (every subset grid
    has its own axis); ``chunk`` is that number divided by ``chunk_size``. ``axis`` may name a table
    that holds the same inner values (and ``per`` columns), such as the sparse panel, and spares
    building the grid a second time to find them.
    """
    axis = grid if axis is None else axis
    inner_name = inner_name or inner
    outer = [outer] if isinstance(outer, str) else list(outer)
    if per:
        # One row per group and axis value: bounded by the axis length, not by the data.
        idx = axis.select(*per, inner).distinct().select(*per, inner, (F.row_number().over(Window.partitionBy(*per).orderBy(inner)) - 1).alias("__i"))
        rows = grid.join(idx, on=[*per, inner], how="inner")
    else:
        rows = grid.join(global_index(axis.select(inner), inner, "__i"), on=inner, how="inner")
    rows = rows.withColumn(
        "chunk", F.floor(F.col("__i") / F.lit(chunk_size)).cast("int")
    )
    packed = rows.groupBy(*outer, "chunk").agg(
        F.sort_array(F.collect_list(F.struct(F.col("__i"), F.col(inner), *[F.col(v) for v in values]))).alias("__cells")
    )
    return packed.select(
        *outer, "chunk",
        F.col(f"__cells.{inner}").alias(inner_name),
        *[F.col(f"__cells.{v}").alias(v) for v in values],
    )


def flatten_grid(df: DataFrame, outer: list[str], coord: str, values: list[str], coord_name: str | None = None) -> DataFrame:
    """Inverse of :func:`pack_arrays`: one row per outer key and coordinate, NaN as NULL.

    Cells without data keep NULL in every variable.
    """
    coord_name = coord_name or coord
    zipped = F.arrays_zip(F.col(coord).alias(coord_name), *[F.col(v).alias(v) for v in values])
    out = df.select(*outer, F.inline(zipped))
    return out.withColumns({v: nan_to_null(v) for v in values})


def flatten_axes(grids: DataFrame, axes: list[str], variables: list[str]) -> DataFrame:
    """One row per combination of coordinates of grids with any number of axes.

    Every row of ``grids`` is a grid: each of ``axes`` is a column with that axis's coordinates, and each
    of ``variables`` a struct of ``axes``, the names of the axes it lies on, and ``values``, a plain list in
    which the last of them runs fastest. Names may come in any order and differ between variables and
    grids; a variable on fewer axes has the same value along the others, and one on no axis a single
    value. NaN becomes NULL, and so do the values of a variable that is NULL. A list whose length doesn't
    fit its axes, or an unknown axis, fails the job. A grid with an empty axis has no rows.
    """
    size = {a: F.size(F.coalesce(a, F.array())).cast("long") for a in axes}
    times = lambda factors: reduce(lambda n, f: n * f, factors, F.lit(1).cast("long"))
    cells = times(size.values())

    def steps(v: str) -> Column:
        """How far apart neighbours along each axis lie in the list of ``v``; 0 if it doesn't lie on the axis."""
        place = {a: F.array_position(F.col(v)["axes"], a) for a in axes}
        return F.array(*[F.when(place[a] > 0, times(F.when(place[b] > place[a], size[b]).otherwise(1) for b in axes)).otherwise(0) for a in axes])

    def listed(v: str) -> Column:
        on, values = F.col(v)["axes"], F.col(v)["values"]
        length = times(F.when(F.array_position(on, a) > 0, size[a]).otherwise(1) for a in axes)
        wrong = (F.when(F.size(F.array_except(on, F.array(*map(F.lit, axes)))) > 0, F.raise_error(F.lit(f"{v} lies on an axis that its grid doesn't have")))
                 .when(F.size(values) != length, F.raise_error(F.lit(f"{v} has more or fewer values than its axes have places"))))
        return F.coalesce(wrong, values)

    # What holds for a whole grid is found once, before its cells are told apart.
    whole = grids.where(cells > 0).select(
        *[F.col(a).alias(f"__axis_{a}") for a in axes], F.array(*size.values()).alias("__sizes"), F.sequence(F.lit(0).cast("long"), cells - 1).alias("__cells"),
        *[listed(v).alias(f"__values_{v}") for v in variables], *[steps(v).alias(f"__steps_{v}") for v in variables])
    numbered = whole.withColumn("__cell", F.explode("__cells"))
    # Where a cell lies on each axis; the last axis runs fastest.
    places, rest = {}, F.col("__cell")
    for i, a in reversed(list(enumerate(axes))):
        n = F.get("__sizes", F.lit(i))
        places[f"__place_{a}"], rest = rest % n, F.floor(rest / n)
    placed = numbered.withColumns(places)
    at = lambda v: reduce(lambda n, i: n + F.col(f"__place_{axes[i]}") * F.get(f"__steps_{v}", F.lit(i)), range(len(axes)), F.lit(0).cast("long"))
    return placed.select(*[F.get(f"__axis_{a}", F.col(f"__place_{a}").cast("int")).alias(a) for a in axes],
                         *[nan_to_null(F.get(f"__values_{v}", at(v).cast("int"))).alias(v) for v in variables])


def fill_share(panel: DataFrame, members: DataFrame, values: list[str]) -> DataFrame:
    """Per subset and variable: cells of the subset's dense grid, cells holding a value, their share.

    Only the sparse panel is counted; a subset without rows has no cells and a NULL share.
    """
    named = member_segments(members)
    counts = [F.count(v).alias(v) for v in values]
    own = panel.groupBy(SEG).agg(*counts)
    rows = own.withColumn("subset", F.lit(FULL)).unionByName(own.join(named, SEG).select(*own.columns, "subset"))
    present = rows.groupBy("subset").agg(*[F.sum(v).alias(v) for v in values])
    stats = grid_sizes(panel, members).select("subset", "n_cells").join(present, "subset", "left")
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.coalesce(v, F.lit(0)).cast("bigint").alias("n_present")) for v in values])
    return stats.select("subset", "n_cells", F.inline(cells)).select(
        "subset", "variable", "n_cells", "n_present",
        F.try_divide(F.col("n_present").cast("double"), F.col("n_cells").cast("double")).alias("share"))
