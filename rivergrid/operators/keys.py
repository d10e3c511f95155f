"""Key checks: find segment-date keys that cannot be laid on a grid, and set their rows aside.

A grid needs each (segment, date) key once with both parts present. Nothing is averaged or
deduplicated silently: repeated or incomplete keys go, with all their rows, to a quarantine.
The key count is a window over the key itself, so a segment carrying many rows is still spread
over all its dates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.session import cut_lineage
from rivergrid.spec import KEYS


def with_key_count(df: DataFrame, keys=KEYS, name: str = "n_key_rows") -> DataFrame:
    """Add the number of rows sharing each row's key; NULL key parts match each other."""
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def _null_key(keys) -> F.Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def split_quarantine(df: DataFrame, keys=KEYS, store: bool | Callable[[DataFrame], DataFrame] = False) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows).

    Quarantined rows keep their values and gain ``reason`` ('null_key' before
    'repeated_key') and ``n_key_rows``. With ``store`` the counted rows are stored, so that keys are
    counted once however often either part is read. A function given as ``store`` stores them and
    returns them as stored, for a caller that removes them itself.
    """
    counted = with_key_count(df, keys)
    if store:
        counted = store(counted) if callable(store) else cut_lineage(counted)
    bad_null = _null_key(keys)
    clean = counted.where(~bad_null & (F.col("n_key_rows") == 1)).drop("n_key_rows")
    quarantine = counted.where(bad_null | (F.col("n_key_rows") > 1)).withColumn(
        "reason", F.when(bad_null, F.lit("null_key")).otherwise(F.lit("repeated_key"))
    ).select(*df.columns, "reason", F.col("n_key_rows").cast("bigint").alias("n_key_rows"))
    return clean, quarantine


def key_check(df: DataFrame, keys=KEYS) -> DataFrame:
    """One row per key that is repeated or has a NULL part, with its row count ``n_rows``."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
        .where((F.col("n_rows") > 1) | _null_key(keys))
    )


def exclude_segments(df: DataFrame, ids, col: str = "seg_id_nat") -> DataFrame:
    """Remove rows of the listed segments; rows without a segment stay."""
    ids = list(ids)
    if not ids:
        return df
    return df.where(~F.coalesce(F.col(col).isin(ids), F.lit(False)))
