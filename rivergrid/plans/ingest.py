"""Ingest jobs: load delivered tables into typed tables with standard key names.

Every input row gives one output row; nothing is filtered, masked or deduplicated. Writes
overwrite the target, so a rerun after a stop produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.operators.grid import flatten_axes
from rivergrid.operators.subsets import parse_subset_lists
from rivergrid.sources.tables import FLOW_OBS, MODEL_DAILY, TEMP_OBS, Tables

MODEL_COLUMNS = ["seg_id_nat", "date"] + [f.name for f in MODEL_DAILY.fields[2:]]


def ingest_model_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model output typed, ``time`` named ``date``, NaN as NULL, unknown columns kept after ours."""
    df = Tables(spark, base_dir).model_daily()
    extra = [c for c in df.columns if c not in MODEL_COLUMNS]
    return df.select(*MODEL_COLUMNS, *extra)


def ingest_temp_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature observations typed, NaN as NULL, every row kept (late rows and copies too)."""
    df = Tables(spark, base_dir).temp_obs()
    return df.select(*[f.name for f in TEMP_OBS.fields])


def unmatched_temp_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output: temperature rows not matched to a segment."""
    return ingest_temp_obs(spark, base_dir).where(F.col("seg_id_nat").isNull())


def ingest_flow_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discharge typed, NaN as NULL; fill values and negatives kept."""
    df = Tables(spark, base_dir).flow_obs()
    return df.select("seg_id_nat", "site_id", "date", "discharge_cms")


def ingest_subset_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subset lists with integer ids; a fractional id or a list named ``full`` fails the job."""
    return parse_subset_lists(Tables(spark, base_dir).subset_members())


def load_release(grids: DataFrame, out_path: str) -> DataFrame:
    """Flatten gridded model output with the axes segment, year and day of the year, write it to
    ``out_path``, overwriting, and return the written rows.

    Every combination of coordinates has a row, with or without data. ``date`` is that day at midnight,
    NULL for day 366 of a shorter year. See :func:`rivergrid.operators.grid.flatten_axes`.
    """
    axes = ["seg_id_nat", "year", "day"]
    variables = [c for c in grids.columns if c not in axes]
    rows = flatten_axes(grids, axes, variables)
    day = F.date_add(F.make_date("year", F.lit(1), F.lit(1)), F.col("day") - 1)
    date = F.when(F.year(day) == F.col("year"), day.cast("timestamp_ntz")).alias("date")
    write_typed(rows.select(*axes, date, *variables), out_path)
    return grids.sparkSession.read.parquet(out_path)


def write_typed(df: DataFrame, path: str) -> str:
    """Write a typed table, overwriting any earlier one."""
    df.write.mode("overwrite").parquet(path)
    return path


def run_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write all typed tables plus the side output of temperature rows without a segment."""
    out = out_dir.rstrip("/")
    return {
        "model_daily": write_typed(ingest_model_daily(spark, base_dir), f"{out}/model_daily"),
        "temp_obs": write_typed(ingest_temp_obs(spark, base_dir), f"{out}/temp_obs"),
        "temp_obs_unmatched": write_typed(unmatched_temp_obs(spark, base_dir), f"{out}/temp_obs_unmatched"),
        "flow_obs": write_typed(ingest_flow_obs(spark, base_dir), f"{out}/flow_obs"),
        "subset_lists": write_typed(ingest_subset_lists(spark, base_dir), f"{out}/subset_lists"),
    }


__all__ = ["ingest_model_daily", "ingest_temp_obs", "ingest_flow_obs", "ingest_subset_lists", "run_ingest", "FLOW_OBS"]
