"""Panel jobs: model output, temperature, discharge and combined observations.

Each job normalises its inputs, removes excluded segments, sets repeated or incomplete keys
aside in a quarantine, applies the ordered range/fill rules and aggregate rules to the whole
table, profiles it, and lays it out as one dense segment-by-date grid per subset (``full`` plus
every named list). Statistics are computed before subsetting, so every subset keeps the
whole-network fills.

The ``*_build`` / ``*_profile`` functions return lazy DataFrames; :func:`run_panel_job` writes
every output of one panel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivergrid.functions.columns import mask_range
from rivergrid.operators.combine import drop_columns, merge_quarantine, merge_unique, normalise
from rivergrid.operators.grid import densify, fill_share, grid_sizes, pack_arrays
from rivergrid.operators.keys import exclude_segments, key_check, split_quarantine
from rivergrid.operators.profile import profile, profile_history, subset_profile, write_profile_log
from rivergrid.operators.quality import apply_aggs, apply_qa, mask_counts
from rivergrid.operators.subsets import fan_out
from rivergrid.session import cut_lineage, scratch_path, spread
from rivergrid.sources.tables import Tables
from rivergrid.spec import MODEL_VARIABLES, OUTLET_SEGMENT, PLAIN_MODEL_SPEC, PanelSpec, standard_spec

MODEL_SPEC = standard_spec("model")
TEMPERATURE_SPEC = standard_spec("temperature")
FLOW_SPEC = standard_spec("flow")
COMBINED_SPEC = standard_spec("combined")
OBSERVED = ("temp_obs", "flow_obs")


@dataclass
class Panel:
    """A cleaned sparse panel and the rows set aside while cleaning it.

    ``keys`` has the panel's keys, which no rule changes, read from stored rows.
    """

    clean: DataFrame
    quarantine: DataFrame
    spec: PanelSpec
    keys: DataFrame


def _ruled(stored: DataFrame, quarantine: DataFrame, spec: PanelSpec) -> Panel:
    """Lay the rules over stored rows with good keys.

    What fills and aggregates need is stored as small tables, so reading the cleaned panel again costs
    a scan of the stored rows and no second copy of them.
    """
    return Panel(apply_aggs(apply_qa(stored, spec.qa), spec.aggs), quarantine, spec, stored.select(*spec.keys))


def prepare(df: DataFrame, spec: PanelSpec) -> Panel:
    """Normalise, exclude, quarantine, then rules and aggregates over the whole table."""
    clean, quarantine = split_quarantine(exclude_segments(normalise(df, spec.drop), spec.exclude), spec.keys, store=True)
    return _ruled(clean, quarantine, spec)


def prepare_merged(left: DataFrame, right: DataFrame, spec: PanelSpec, names=("left", "right")) -> Panel:
    """Two inputs merged on the panel keys, with the rules and aggregates of ``spec``.

    The quarantine has the delivered rows, each once, under the ``names`` of their inputs; repeated
    keys are never multiplied.
    """
    whole = [exclude_segments(normalise(df, ()), spec.exclude) for df in (left, right)]
    merged = merge_unique(*[drop_columns(df, spec.drop) for df in whole], spec.keys)
    return _ruled(cut_lineage(merged), merge_quarantine(*whole, names, spec.keys), spec)


# ---- panels from a data folder -------------------------------------------------------------

def model_panel(spark: SparkSession, base_dir: str, spec: PanelSpec = MODEL_SPEC) -> Panel:
    return prepare(Tables(spark, base_dir).model_daily(), spec)


def temperature_panel(spark: SparkSession, base_dir: str, spec: PanelSpec = TEMPERATURE_SPEC) -> Panel:
    return prepare(Tables(spark, base_dir).temp_obs(), spec)


def flow_panel(spark: SparkSession, base_dir: str, spec: PanelSpec = FLOW_SPEC) -> Panel:
    return prepare(Tables(spark, base_dir).flow_obs(), spec)


def combined_panel(spark: SparkSession, base_dir: str, spec: PanelSpec = COMBINED_SPEC) -> Panel:
    t = Tables(spark, base_dir)
    return prepare_merged(t.temp_obs(), t.flow_obs(), spec, OBSERVED)


def plain_model_panel(spark: SparkSession, base_dir: str) -> Panel:
    return prepare(Tables(spark, base_dir).model_daily(), PLAIN_MODEL_SPEC)


def unchecked_observation_panel(spark: SparkSession, base_dir: str) -> Panel:
    """Temperature (as ``temp_c``) and discharge merged, with no rule and no exclusion."""
    return prepare_merged(*_unchecked_observations(spark, base_dir), PanelSpec("observations", drop=(), exclude=()), OBSERVED)


def _unchecked_observations(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base_dir)
    return (t.temp_obs().select("seg_id_nat", "date", F.col("mean_temp_c").alias("temp_c")),
            t.flow_obs().select("seg_id_nat", "date", "discharge_cms"))


def _grid(spark, base_dir, panel: Panel) -> DataFrame:
    return densify(panel.clean, Tables(spark, base_dir).subset_members(), keys=panel.keys)


# ---- queries -------------------------------------------------------------------------------

def model_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense, checked and gap-filled model grids for the full network and every subset."""
    return _grid(spark, base_dir, model_panel(spark, base_dir))


def temperature_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense temperature grids; sites sharing a segment-day quarantine that key."""
    return _grid(spark, base_dir, temperature_panel(spark, base_dir))


def flow_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense, range-checked discharge grids."""
    return _grid(spark, base_dir, flow_panel(spark, base_dir))


def combined_obs_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense grids of temperature and discharge merged on segment and date."""
    return _grid(spark, base_dir, combined_panel(spark, base_dir))


def model_grids_plain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model grids with only the water-temperature range check; nothing excluded or filled."""
    return _grid(spark, base_dir, plain_model_panel(spark, base_dir))


def obs_temp_flow_grids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unchecked temperature and discharge grids for the full network and every subset."""
    return _grid(spark, base_dir, unchecked_observation_panel(spark, base_dir))


def model_panel_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of a repeated or incomplete model key, with the reason and key row count."""
    return model_panel(spark, base_dir).quarantine


def combined_panel_quarantine(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The temperature and discharge rows that the combined panel leaves out, each once, with the
    number of merged rows that it would have been part of.

    They are written to ``out_path``, or to a new folder under the shared checkpoint folder.
    """
    t, path = Tables(spark, base_dir), out_path or scratch_path(spark, "combined_quarantine")
    inputs = [exclude_segments(df, COMBINED_SPEC.exclude) for df in (t.temp_obs(), t.flow_obs())]
    rows = merge_quarantine(*inputs, OBSERVED).withColumn("value", F.coalesce("mean_temp_c", "discharge_cms"))
    rows.select("source", "seg_id_nat", "date", "site_id", "value", "reason", "n_merged_rows").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _key_check(df: DataFrame, exclude=(OUTLET_SEGMENT,)) -> DataFrame:
    return key_check(exclude_segments(normalise(df, ()), exclude).select("seg_id_nat", "date"))


def model_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return _key_check(Tables(spark, base_dir).model_daily())


def temperature_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return _key_check(Tables(spark, base_dir).temp_obs())


def flow_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return _key_check(Tables(spark, base_dir).flow_obs())


def combined_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated or segment-less keys of temperature merged with discharge.

    A key with t temperature and f discharge rows counts t * f joined rows when both are
    positive, else t + f; counting per input and combining avoids materialising the product.
    """
    t = Tables(spark, base_dir)
    tc = exclude_segments(t.temp_obs(), (OUTLET_SEGMENT,)).groupBy("seg_id_nat", "date").agg(F.count(F.lit(1)).alias("t"))
    fc = exclude_segments(t.flow_obs(), (OUTLET_SEGMENT,)).groupBy("seg_id_nat", "date").agg(F.count(F.lit(1)).alias("f"))
    j = tc.alias("a").join(
        fc.alias("b"),
        (F.col("a.seg_id_nat").eqNullSafe(F.col("b.seg_id_nat"))) & (F.col("a.date").eqNullSafe(F.col("b.date"))),
        "full",
    )
    tt, ff = F.coalesce(F.col("t"), F.lit(0)), F.coalesce(F.col("f"), F.lit(0))
    n = F.when((tt > 0) & (ff > 0), tt * ff).otherwise(tt + ff)
    out = j.select(
        F.coalesce(F.col("a.seg_id_nat"), F.col("b.seg_id_nat")).alias("seg_id_nat"),
        F.coalesce(F.col("a.date"), F.col("b.date")).alias("date"),
        n.cast("bigint").alias("n_rows"),
    )
    return out.where((F.col("n_rows") > 1) | F.col("seg_id_nat").isNull() | F.col("date").isNull())


def model_panel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile(model_panel(spark, base_dir).clean)


def panel_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model panel's profile as of each month's delivery."""
    return profile_history(Tables(spark, base_dir).model_daily(), MODEL_SPEC)


def temperature_panel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile(temperature_panel(spark, base_dir).clean)


def flow_panel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile(flow_panel(spark, base_dir).clean)


def combined_panel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile(combined_panel(spark, base_dir).clean)


def subset_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the cleaned model panel per subset, with whole-network fills kept."""
    panel = model_panel(spark, base_dir).clean
    values = [c for c in panel.columns if c not in ("seg_id_nat", "date")]
    return subset_profile(panel, Tables(spark, base_dir).subset_members(), values)


def panel_grid_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid sizes of the model, temperature, flow and combined panels per subset."""
    members = Tables(spark, base_dir).subset_members()
    out = None
    t, keys = Tables(spark, base_dir), ("seg_id_nat", "date")
    one = {"model": t.model_daily(), "temperature": t.temp_obs(), "flow": t.flow_obs()}
    inputs = {name: exclude_segments(df.select(*keys), MODEL_SPEC.exclude) for name, df in one.items()}
    rows = {name: df.count() for name, df in one.items()}
    panels = {name: split_quarantine(spread(df, rows[name], *keys))[0] for name, df in inputs.items()}
    panels["combined"] = merge_unique(inputs["temperature"], inputs["flow"], keys, rows["temperature"] + rows["flow"])
    for name, panel in panels.items():
        sizes = grid_sizes(panel, members).select(F.lit(name).alias("panel"), "*")
        out = sizes if out is None else out.unionByName(sizes)
    return out


def grid_fill_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of dense model-grid cells holding a value, per subset and variable."""
    panel = model_panel(spark, base_dir).clean
    return fill_share(panel, Tables(spark, base_dir).subset_members(), [*MODEL_VARIABLES, "seg_width_mean"])


def qa_mask_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule on the model panel: present, blanked below/above, filled and still-null counts."""
    df = exclude_segments(normalise(Tables(spark, base_dir).model_daily(), MODEL_SPEC.drop), MODEL_SPEC.exclude)
    clean, _ = split_quarantine(df)
    return mask_counts(clean, MODEL_SPEC.qa)


def _full_model_grid(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """The model panel's stored keys, its dense grid over the full network, and its variables."""
    panel = model_panel(spark, base_dir)
    grid = densify(panel.clean, Tables(spark, base_dir).subset_members().limit(0), keys=panel.keys).drop("subset")
    return panel.keys, grid, [c for c in panel.clean.columns if c not in ("seg_id_nat", "date")]


def model_segment_major_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense full model grid packed per segment into yearly (365-day) chunks of date-ordered arrays."""
    keys, grid, values = _full_model_grid(spark, base_dir)
    return pack_arrays(grid, "seg_id_nat", "date", 365, values, inner_name="dates", axis=keys)


def model_date_major_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense full model grid packed per day into chunks of 1,000 segment-ordered values."""
    keys, grid, values = _full_model_grid(spark, base_dir)
    return pack_arrays(grid, "date", "seg_id_nat", 1000, values, inner_name="seg_ids", axis=keys)


def model_panel_chunked_by_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every subset's dense model grid (``full`` included) packed per segment into yearly
    (365-day) chunks of date-ordered arrays, counted along that subset's own date axis."""
    panel, members = model_panel(spark, base_dir), Tables(spark, base_dir).subset_members()
    grid = densify(panel.clean, members, keys=panel.keys)
    values = [c for c in grid.columns if c not in ("subset", "seg_id_nat", "date")]
    return pack_arrays(grid, ["subset", "seg_id_nat"], "date", 365, values, inner_name="dates", per=["subset"],
                       axis=fan_out(panel.keys, members))


# ---- writing a whole panel job -------------------------------------------------------------

def run_panel_job(panel: Panel, members: DataFrame, out_dir: str, segment_major: bool = False) -> dict[str, str]:
    """Write the quarantine, the cleaned sparse table, its profile log and one dense grid per
    subset (``{name}{suffix}_grid/subset=...``), all overwriting earlier outputs.

    The cleaned table is written first and read back, so the profile and the grids start from
    stored data rather than recomputing the cleaning.
    """
    spark = panel.clean.sparkSession
    base = f"{out_dir.rstrip('/')}/{panel.spec.name}{panel.spec.suffix}"
    paths = {"quarantine": f"{base}_quarantine", "panel": f"{base}_panel", "grid": f"{base}_grid"}
    panel.quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    panel.clean.write.mode("overwrite").parquet(paths["panel"])
    stored = spark.read.schema(panel.clean.schema).parquet(paths["panel"])
    paths["log"] = write_profile_log(profile(stored), out_dir, panel.spec.name, panel.spec.suffix)
    grid = densify(stored, members)
    if segment_major:
        values = [c for c in stored.columns if c not in ("seg_id_nat", "date")]
        grid = pack_arrays(grid, ["subset", "seg_id_nat"], "date", 365, values, inner_name="dates", per=["subset"],
                           axis=fan_out(stored, members))
    grid.write.mode("overwrite").partitionBy("subset").parquet(paths["grid"])
    return paths


def read_grids(spark: SparkSession, path: str) -> DataFrame:
    """The per-subset grids a panel job stored, ``subset`` first and kept as text.

    Subset names come back from folder names; reading with the stored schema and ``subset`` as
    a string stops Spark from turning a name such as ``007`` into a number.
    """
    stored = spark.read.parquet(path).schema
    if "subset" not in stored.names:
        # No grid has a cell, so there is no folder to tell subsets by.
        return spark.read.parquet(path).select(F.lit(None).cast("string").alias("subset"), "*")
    data = [f for f in stored.fields if f.name != "subset"]
    schema = T.StructType([*data, T.StructField("subset", T.StringType(), True)])
    grids = spark.read.schema(schema).option("basePath", path).parquet(path)
    return grids.select("subset", *[f.name for f in data])


def temperature_panel_written_grids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole temperature panel job into a new folder under the shared checkpoint folder
    and read its stored per-subset grids back: the rows the lazy grid promises, after the write."""
    out = scratch_path(spark, "temperature_panel_job")
    paths = run_panel_job(temperature_panel(spark, base_dir), Tables(spark, base_dir).subset_members(), out)
    return read_grids(spark, paths["grid"])


# ---- subsets and fill statistics -----------------------------------------------------------

def subset_member_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """List entries that cannot name a grid segment: fractional, unknown, excluded or repeated."""
    from pyspark.sql import Window

    t = Tables(spark, base_dir)
    m = t.subset_members()
    known = t.reaches().select(F.col("seg_id_nat").cast("double").alias("seg_id_nat"), F.lit(True).alias("__known"))
    first = Window.partitionBy("subset", "seg_id_nat").orderBy("pos")
    j = m.join(known, "seg_id_nat", "left").withColumn("__rank", F.row_number().over(first))
    v = F.col("seg_id_nat")
    problem = (
        F.when(v != F.floor(v), F.lit("fraction"))
        .when(F.col("__known").isNull(), F.lit("unknown"))
        .when(v == F.lit(float(OUTLET_SEGMENT)), F.lit("excluded"))
        .when(F.col("__rank") > 1, F.lit("repeated"))
    )
    return j.select("subset", "pos", "seg_id_nat", problem.alias("problem")).where(F.col("problem").isNotNull())


def subset_membership_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per surveyed segment: every subset containing it, ``full`` included, sorted."""
    from rivergrid.operators.subsets import membership_lookup

    t = Tables(spark, base_dir)
    return membership_lookup(t.reaches(), t.subset_members())


def _model_clean_unruled(spark: SparkSession, base_dir: str) -> DataFrame:
    df = exclude_segments(normalise(Tables(spark, base_dir).model_daily(), MODEL_SPEC.drop), MODEL_SPEC.exclude)
    return split_quarantine(df)[0]


def segment_aggregate_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment, modelled width under every supported aggregate function."""
    from rivergrid.functions.aggregates import agg_expr
    from rivergrid.operators.quantiles import exact_quantiles

    df = _model_clean_unruled(spark, base_dir)
    x, order = F.col("seg_width"), F.col("date")
    names = ["mean", "median", "min", "max", "sum", "count", "nunique", "std", "var", "sem", "skew", "first", "last"]
    aggs = [agg_expr(n, x, order).alias(f"seg_width_{n}") for n in names if n != "median"]
    out = df.groupBy("seg_id_nat").agg(*aggs)
    # The median comes from the range-partitioned ranking, so a segment with very many rows is
    # not sorted inside one task.
    med = exact_quantiles(df, ["seg_id_nat"], "seg_width", [0.5], ["seg_width_median"])
    out = out.join(med, "seg_id_nat", "left")
    return out.select("seg_id_nat", *[f"seg_width_{n}" for n in names]).withColumns({
        "seg_width_count": F.col("seg_width_count").cast("bigint"),
        "seg_width_nunique": F.col("seg_width_nunique").cast("bigint"),
    })


def date_fill_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date, statistics of masked upstream inflow temperature a grouped fill would use."""
    from rivergrid.operators.quantiles import exact_quantiles

    df = _model_clean_unruled(spark, base_dir).withColumn(
        "seg_tave_upstream", mask_range("seg_tave_upstream", -10.0, 50.0))
    v = F.col("seg_tave_upstream")
    stats = df.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_present"),
        F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"), F.stddev_samp(v).alias("std"),
    )
    med = exact_quantiles(df, ["date"], "seg_tave_upstream", [0.5], ["median"])
    return stats.join(med, "date", "left").select("date", "n_rows", "n_present", "mean", "median", "min", "max", "std")


def global_fill_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table statistics of masked groundwater temperature a global fill would use."""
    from rivergrid.operators.quantiles import exact_quantiles

    df = _model_clean_unruled(spark, base_dir).withColumn("seg_tave_gw", mask_range("seg_tave_gw", 0.0, 50.0))
    v = F.col("seg_tave_gw")
    median = exact_quantiles(df, [], "seg_tave_gw", [0.5], ["median"]).select("median").scalar()
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_present"),
        F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("sum"), F.stddev_samp(v).alias("std"), F.var_samp(v).alias("var"),
    ).select("n_rows", "n_present", "mean", median.alias("median"), "min", "max", "sum", "std", "var")


def run_observation_grids_job(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the unchecked observation grids segment-major (yearly array chunks per segment and
    subset), plus temperature-only and discharge-only full grids, and the quarantine.

    The single-variable grids hold every key that is unique in their own table, whatever the other
    table has on it, and rows without a value too.
    """
    panel = unchecked_observation_panel(spark, base_dir)
    members = Tables(spark, base_dir).subset_members()
    base = f"{out_dir.rstrip('/')}/{panel.spec.name}"
    paths = {"quarantine": f"{base}_quarantine", "panel": f"{base}_panel"}
    panel.quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    panel.clean.write.mode("overwrite").parquet(paths["panel"])
    stored = spark.read.parquet(paths["panel"])
    grid = densify(stored, members)
    paths["grid"] = f"{base}_grid"
    pack_arrays(grid, ["subset", "seg_id_nat"], "date", 365, ["temp_c", "discharge_cms"], inner_name="dates",
                per=["subset"], axis=fan_out(stored, members)) \
        .write.mode("overwrite").partitionBy("subset").parquet(paths["grid"])
    for var, rows in zip(("temp_c", "discharge_cms"), _unchecked_observations(spark, base_dir)):
        only = cut_lineage(split_quarantine(rows)[0])
        full = densify(only, members.limit(0)).drop("subset")
        paths[var] = f"{base}_{var}_full_grid"
        pack_arrays(full, "seg_id_nat", "date", 365, [var], inner_name="dates", axis=only).write.mode("overwrite").parquet(paths[var])
    return paths
