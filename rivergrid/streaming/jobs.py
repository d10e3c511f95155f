"""Streaming jobs: keep observation and model tables current as delivery files arrive.

Every job reads a landing folder as a file stream, handles each micro-batch idempotently (see
:mod:`rivergrid.streaming.upsert`), and checkpoints progress, so a stopped job resumes where it
left off and late rows update the day they belong to however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.functions.columns import mask_range, nulls_for_nan, present
from rivergrid.operators.combine import normalise
from rivergrid.operators.keys import exclude_segments, split_quarantine
from rivergrid.plans.observations import segment_day_temperature_from
from rivergrid.sources.tables import FLOW_OBS, MODEL_DAILY, TEMP_OBS
from rivergrid.spec import OUTLET_SEGMENT, standard_spec
from rivergrid.streaming.monthly_panel import MonthlyPanel
from rivergrid.streaming.upsert import BATCH, MONTH, MonthStore, by_day, month_of, overwrite_months, read_table, run_stream

TEMP_VALUES = ["mean_temp_c", "min_temp_c", "max_temp_c"]


# ---- temperature --------------------------------------------------------------------------

def segment_day_temperature_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Segment-day temperature aggregates upserted as observation rows arrive; copies count once
    even across batches and restarts."""
    store = MonthStore(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, months = store.merge(nulls_for_nan(batch, TEMP_VALUES), batch_id)
        store.publish("segment_day", segment_day_temperature_from(by_day(rows.drop(BATCH, MONTH))), months, ordered=True)
        store.clear(spark)

    run_stream(spark, landing, TEMP_OBS, root, handle, files_per_batch)
    return store.table(spark, "segment_day")


def temperature_panel_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The cleaned sparse temperature panel kept current; keys that become repeated move to the
    quarantine table."""
    store = MonthStore(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, months = store.merge(nulls_for_nan(batch, TEMP_VALUES), batch_id)
        keyed = exclude_segments(rows.select("seg_id_nat", "date", "mean_temp_c", "site_id", BATCH), (OUTLET_SEGMENT,))
        # Rows are put in order and their keys counted once for both tables.
        clean, quarantine = split_quarantine(by_day(keyed), store=store.stage)
        store.publish("panel", clean.select("seg_id_nat", "date", "mean_temp_c"), months, ordered=True)
        store.publish("quarantine", quarantine, months)
        store.clear(spark)

    run_stream(spark, landing, TEMP_OBS, root, handle, files_per_batch)
    return store.table(spark, "panel")


# ---- discharge ----------------------------------------------------------------------------

def flow_daily_stream_counts(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-day counts of discharge rows, reporting gauges and usable values, kept current."""
    store = MonthStore(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, months = store.merge(batch, batch_id)
        counts = rows.groupBy("date").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("site_id").alias("n_gauges"),
            F.count_if(present("discharge_cms")).alias("n_present"),
        )
        store.publish("daily_counts", counts, months)
        store.clear(spark)

    run_stream(spark, landing, FLOW_OBS, root, handle, files_per_batch)
    return store.table(spark, "daily_counts")


def validate_flow(df: DataFrame) -> DataFrame:
    """Each row with ``accepted`` and the first failing ``reason`` (NULL when accepted)."""
    q = F.col("discharge_cms")
    reason = (
        F.when(F.col("seg_id_nat").isNull(), F.lit("no_segment"))
        .when(q.isNull() | F.isnan(q), F.lit("no_value"))
        .when(q < 0, F.lit("negative"))
    )
    out = df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return nulls_for_nan(out, ["discharge_cms"]).select(
        "seg_id_nat", "site_id", "date", "discharge_cms", "accepted", "reason")


def flow_stream_validation(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Accepted discharge rows go to the flow table, rejected ones to a quarantine with a reason."""
    base = root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_flow(batch).withColumn(BATCH, F.lit(batch_id).cast("long")).cache()
        for name, cond in (("accepted", F.col("accepted")), ("quarantine", ~F.col("accepted"))):
            (checked.where(cond).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(f"{base}/{name}"))
        checked.unpersist()

    run_stream(spark, landing, FLOW_OBS, root, handle, files_per_batch)
    out = validate_flow(spark.createDataFrame([], FLOW_OBS))
    for name in ("accepted", "quarantine"):
        # Either table may be without rows.
        stored = read_table(spark, f"{base}/{name}", out.schema)
        out = out if stored is None else out.unionByName(stored.drop(BATCH))
    return out


def flow_table_upsert(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge gauge rows into a table keyed by (site_id, date): new keys insert, stored keys are
    replaced. Values are stored as delivered (NaN stays NaN)."""
    store = MonthStore(root)
    table = f"{store.root}/flow"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("date").isNotNull()).dropDuplicates(["site_id", "date"])
        rows = rows.select("site_id", "date", "seg_id_nat", "discharge_cms").withColumn(MONTH, month_of("date"))
        existing = read_table(spark, table, rows.schema)
        merged = rows
        if existing is not None:
            touched = existing.join(rows.select(MONTH).distinct(), MONTH, "left_semi")
            merged = touched.join(rows.select("site_id", "date"), ["site_id", "date"], "left_anti").unionByName(rows)
        overwrite_months(store.stage(merged), table)
        store.clear(spark)

    run_stream(spark, landing, FLOW_OBS, root, handle, files_per_batch)
    stored = read_table(spark, table)
    return None if stored is None else stored.drop(MONTH)


# ---- model --------------------------------------------------------------------------------

def model_panel_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The cleaned model panel kept current as model days arrive.

    A batch revises just the months it touches. Fills and means over all months come from sums stored
    per month, so reading the panel computes none of them from its rows.
    """
    panel = MonthlyPanel(root, standard_spec("model"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, months = panel.store.merge(normalise(batch, ()), batch_id)
        panel.replace(rows.drop(BATCH), months)
        panel.store.clear(spark)

    run_stream(spark, landing, MODEL_DAILY, root, handle, files_per_batch)
    return panel.panel(spark)


__all__ = [
    "segment_day_temperature_stream", "temperature_panel_stream", "flow_daily_stream_counts",
    "flow_stream_validation", "flow_table_upsert", "model_panel_stream", "validate_flow", "mask_range",
]
