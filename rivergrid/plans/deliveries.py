"""Panel jobs straight from delivered CSV files and one rule file.

The rule file, YAML or JSON, says how every panel is made: ``subsetDict`` (subset name: CSV file of its
segment ids), ``qaDict`` and ``aggDict`` (see :class:`rivergrid.spec.PanelSpec`), ``segsToExclude`` and
``suffix``. Rules that name a variable which a panel lacks don't apply to it, so one file serves all.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivergrid.functions.columns import whole_id
from rivergrid.operators.subsets import subset_names
from rivergrid.plans.panels import Panel, prepare, prepare_merged, read_grids, run_panel_job
from rivergrid.session import cut_lineage
from rivergrid.sources.csv import scan_csv
from rivergrid.spec import KEYS, PanelSpec

try:
    import yaml
except ImportError:
    yaml = None

#: Panels by the delivered tables that they are made of.
PANELS = {"model_daily": ["model_daily"], "temp_obs": ["temp_obs"], "flow_obs": ["flow_obs"], "combined_obs": ["temp_obs", "flow_obs"]}


def read_rules(spark: SparkSession, path: str) -> dict:
    """The contents of a rule file. Relative paths in ``subsetDict`` are meant from its folder."""
    text = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    rules = yaml.safe_load(text) if yaml else json.loads(text)
    folder = path.rstrip("/").rpartition("/")[0]
    full = lambda p: p if p.startswith("/") or ":/" in p or not folder else f"{folder}/{p}"
    return rules | {"subsetDict": {name: full(p) for name, p in (rules.get("subsetDict") or {}).items()}}


def _plain_uri(path: F.Column) -> F.Column:
    return F.regexp_replace(path, "^file:/+", "/")


def read_subset_lists(spark: SparkSession, files: Mapping[str, str], column: str = "seg_id_nat") -> DataFrame:
    """Named segment lists (subset, seg_id_nat, pos) from CSV files, or folders that hold one each.

    ``pos`` is the place of the id in its file, from 0. Ids may be spelled like ``1002.0``; one with a
    fraction fails the job, naming it.
    """
    schema = "subset string, seg_id_nat double, pos long"
    if not files:
        return spark.createDataFrame([], schema)
    text = spark.read.text(list(dict.fromkeys(files.values())), wholetext=True)
    where = _plain_uri(F.col("_metadata.file_path"))
    lines = F.filter(F.split("value", r"\r?\n"), lambda line: line != "")
    fields = lambda line: F.transform(F.split(line, ","), lambda f: F.trim(F.replace(f, F.lit('"'), F.lit(""))))
    found = text.select(F.explode(F.array(where, F.regexp_replace(where, "/[^/]*$", ""))).alias("file"), lines.alias("lines"))
    found = found.select("file", F.array_position(fields(F.get("lines", F.lit(0))), column).alias("at"), F.posexplode(F.slice("lines", F.lit(2), F.size("lines"))).alias("pos", "line"))
    names = spark.createDataFrame([(n, p.rstrip("/")) for n, p in files.items()], "subset string, file string")
    value = F.get(fields(F.col("line")), F.col("at").cast("int") - 1).cast("double")
    listed = found.join(names.select("subset", _plain_uri(F.col("file")).alias("file")), "file")
    return listed.select("subset", whole_id(value, "subset member id").cast("double").alias("seg_id_nat"), F.col("pos").cast("long").alias("pos"))


def read_delivered_panel(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A delivered panel with the types that its fields have, stored once for all jobs that use it.

    Measurements hold no line breaks, so large files are read by many tasks. Segment ids may be
    spelled like ``1002.0``; one with a fraction fails the job, naming it.
    """
    raw = scan_csv(spark, path, line_breaks=False)
    return cut_lineage(raw.withColumn("seg_id_nat", whole_id("seg_id_nat", "seg_id_nat")))


def grid_report(grids: DataFrame, members: DataFrame, panel: str, suffix: str) -> DataFrame:
    """Per subset and measure of written grids: their size and what their cells hold.

    Subsets without a cell are listed too, with zeros.
    """
    measures = [f.name for f in grids.schema.fields if f.name not in ("subset", *KEYS) and isinstance(f.dataType, T.NumericType)]
    # All segments of a grid have the same dates.
    per_segment = grids.groupBy("subset", "seg_id_nat").agg(F.count(F.lit(1)).alias("dates"), *[
        F.struct(F.count(m).alias("n"), F.sum(m).alias("sum"), F.min(m).alias("min"), F.max(m).alias("max")).alias(m) for m in measures])
    sizes = per_segment.groupBy("subset").agg(F.count(F.lit(1)).alias("segments"), F.max("dates").alias("dates"), *[
        F.struct(F.sum(f"{m}.n").alias("n"), F.sum(f"{m}.sum").alias("sum"), F.min(f"{m}.min").alias("min"), F.max(f"{m}.max").alias("max")).alias(m)
        for m in measures])
    rows = subset_names(members).join(sizes, "subset", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return rows.select("subset", "segments", "dates", F.inline(F.array(*[F.struct(F.lit(m).alias("variable"), F.col(m).alias("cells")) for m in measures]))).select(
        F.lit(panel).alias("panel"), "subset", "variable",
        F.concat_ws("_", F.lit(panel), "subset", F.lit(suffix or None)).alias("output_name"),
        number(F.col("segments")).alias("n_segments"), number(F.col("dates")).alias("n_dates"), number(F.col("cells.n")).alias("n_present"),
        F.col("cells.min").cast("double").alias("min_value"), F.col("cells.max").cast("double").alias("max_value"),
        F.try_divide("cells.sum", "cells.n").cast("double").alias("mean_value"))


def run_delivery(spark: SparkSession, files: Mapping[str, str | list[str]], rule_file: str, out_dir: str) -> DataFrame:
    """Make every panel of :data:`PANELS` whose tables ``files`` has, and report what their grids hold.

    For each panel the quarantine, the cleaned table, its profile log and the grids of all subsets are
    written to ``out_dir``, overwriting earlier ones (see :func:`rivergrid.plans.panels.run_panel_job`).
    """
    rules = read_rules(spark, rule_file)
    suffix = rules.get("suffix") or ""
    members = cut_lineage(read_subset_lists(spark, rules["subsetDict"]))
    tables = {name: read_delivered_panel(spark, path) for name, path in files.items()}
    report = None
    for name, parts in PANELS.items():
        if not set(parts) <= set(tables):
            continue
        spec = PanelSpec.from_dict(name, rules | {"suffix": suffix and f"_{suffix}"})
        inputs = [tables[p] for p in parts]
        panel: Panel = prepare(*inputs, spec) if len(inputs) == 1 else prepare_merged(*inputs, spec, parts)
        grids = read_grids(spark, run_panel_job(panel, members, out_dir)["grid"])
        found = grid_report(grids, members, name, suffix)
        report = found if report is None else report.unionByName(found)
    if report is None:
        raise ValueError(f"no panel can be made of {', '.join(files) or 'no table'}")
    return report
