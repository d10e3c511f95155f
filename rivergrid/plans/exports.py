"""Exports of cleaned panels for people and other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivergrid.plans.panels import model_panel
from rivergrid.session import scratch_path
from rivergrid.sources.csv import scan_csv, sink_csv


def export_model_panel_csv(spark: SparkSession, base_dir: str, out_path: str) -> str:
    """Write the cleaned full model table (before densifying) as header-carrying CSV."""
    return sink_csv(model_panel(spark, base_dir).clean, out_path)


def panel_csv_export(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Export the cleaned model table as CSV and read it back with the table's schema.

    Without ``out_path`` the files go to a new folder under the shared checkpoint folder.
    """
    clean = model_panel(spark, base_dir).clean
    path = out_path or scratch_path(spark, "model_panel_csv")
    sink_csv(clean, path)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in clean.schema.fields])
    return scan_csv(spark, path, schema)
