"""Typed readers for the delivered tables.

Each reader takes a table path (a Parquet file or folder), checks that the required columns
exist with castable types, casts the known columns to their types, turns NaN into NULL in the
measures, and lets unknown extra columns pass through. Nothing is filtered or deduplicated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivergrid.functions.columns import nulls_for_nan, whole_id
from rivergrid.spec import MODEL_VARIABLES

L, S, D, TS, B = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType(), T.BooleanType()

MODEL_DAILY = T.StructType(
    [T.StructField("seg_id_nat", L), T.StructField("time", TS)]
    + [T.StructField(v, D) for v in MODEL_VARIABLES]
)
TEMP_OBS = T.StructType([
    T.StructField("seg_id_nat", L), T.StructField("subseg_id", S), T.StructField("site_id", S),
    T.StructField("date", TS), T.StructField("mean_temp_c", D), T.StructField("min_temp_c", D),
    T.StructField("max_temp_c", D), T.StructField("in_time_holdout", B),
    T.StructField("in_space_holdout", B), T.StructField("test", B),
])
FLOW_OBS = T.StructType([
    T.StructField("seg_id_nat", L), T.StructField("site_id", S), T.StructField("date", TS),
    T.StructField("discharge_cms", D),
])
REACHES = T.StructType([
    T.StructField("seg_id_nat", L), T.StructField("subseg_id", S), T.StructField("to_seg_id", L),
    T.StructField("basin", S), T.StructField("reach_name", S), T.StructField("seg_length_m", D),
    T.StructField("seg_slope", D), T.StructField("seg_elev_m", D), T.StructField("seg_width_m", D),
])
REACH_DISTANCES = T.StructType([
    T.StructField("from_seg", L), T.StructField("to_seg", L), T.StructField("distance_m", D),
])
SUBSET_MEMBERS = T.StructType([
    T.StructField("subset", S), T.StructField("seg_id_nat", D), T.StructField("pos", L),
])


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: ``name.parquet`` if present, else ``name``."""
    p = os.path.join(base_dir, f"{name}.parquet")
    return p if os.path.exists(p) or "://" in base_dir else os.path.join(base_dir, name)


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    if isinstance(dst, (T.LongType, T.DoubleType)) and isinstance(src, numeric):
        return True
    if isinstance(dst, T.TimestampNTZType) and isinstance(src, (T.TimestampType, T.DateType, T.StringType)):
        return True
    if isinstance(dst, T.StringType) and isinstance(src, T.StringType):
        return True
    if isinstance(dst, T.BooleanType) and isinstance(src, T.BooleanType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...], what: str) -> DataFrame:
    """Check required columns and types, cast known columns, keep unknown ones as they are."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in have]
    if missing:
        raise ValueError(f"{what}: required column(s) missing: {', '.join(missing)}")
    casts = {}
    for f in schema.fields:
        if f.name in have:
            if not _castable(have[f.name], f.dataType):
                raise TypeError(f"{what}: column {f.name} has type {have[f.name].simpleString()}, "
                                f"expected {f.dataType.simpleString()}")
            if have[f.name] != f.dataType:
                fractional = isinstance(have[f.name], (T.FloatType, T.DoubleType, T.DecimalType))
                casts[f.name] = (whole_id(df[f.name], f"{what}: {f.name}") if fractional and isinstance(f.dataType, T.LongType)
                                 else df[f.name].cast(f.dataType))
    return df.withColumns(casts) if casts else df


def read_model_daily(spark: SparkSession, path: str) -> DataFrame:
    """Model output with ``time`` renamed ``date`` (only when no ``date`` exists), NaN as NULL."""
    df = spark.read.parquet(path)
    cols = set(df.columns)
    if "seg_id_nat" not in cols or not ({"date", "time"} & cols):
        raise ValueError("model_daily: needs seg_id_nat and one of date or time")
    df = conform(df, T.StructType(MODEL_DAILY.fields + [T.StructField("date", TS)]), ("seg_id_nat",), "model_daily")
    if "date" not in cols:
        df = df.withColumnRenamed("time", "date")
    return nulls_for_nan(df)


def read_temp_obs(spark: SparkSession, path: str) -> DataFrame:
    df = conform(spark.read.parquet(path), TEMP_OBS, ("seg_id_nat", "date"), "temp_obs")
    return nulls_for_nan(df, ["mean_temp_c", "min_temp_c", "max_temp_c"])


def read_flow_obs(spark: SparkSession, path: str, nan_as_null: bool = True) -> DataFrame:
    df = conform(spark.read.parquet(path), FLOW_OBS, ("seg_id_nat", "date"), "flow_obs")
    return nulls_for_nan(df, ["discharge_cms"]) if nan_as_null else df


def read_reaches(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), REACHES, ("seg_id_nat", "to_seg_id", "seg_length_m"), "reaches")


def read_reach_distances(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), REACH_DISTANCES, ("from_seg", "to_seg", "distance_m"), "reach_distances")


def read_subset_members(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), SUBSET_MEMBERS, ("subset", "seg_id_nat", "pos"), "subset_members")


class Tables:
    """The delivered tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base_dir = spark, base_dir

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def model_daily(self) -> DataFrame:
        return read_model_daily(self.spark, self.path("model_daily"))

    def temp_obs(self) -> DataFrame:
        return read_temp_obs(self.spark, self.path("temp_obs"))

    def flow_obs(self, nan_as_null: bool = True) -> DataFrame:
        return read_flow_obs(self.spark, self.path("flow_obs"), nan_as_null)

    def reaches(self) -> DataFrame:
        return read_reaches(self.spark, self.path("reaches"))

    def reach_distances(self) -> DataFrame:
        return read_reach_distances(self.spark, self.path("reach_distances"))

    def subset_members(self) -> DataFrame:
        return read_subset_members(self.spark, self.path("subset_members"))
