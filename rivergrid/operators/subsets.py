"""Named segment subsets.

A subset list names segments with float-spelled ids (``1002.0``) and a line position. A list
value names a segment when it equals the id as a number; values with a fraction name nothing.
``full`` is reserved for the whole network. Subset rows are cut from the whole-table result,
so fills computed over the full network are kept in every subset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivergrid.functions.columns import is_whole, whole_id

FULL = "full"


def _reserved_check(subset_col: str = "subset") -> F.Column:
    return F.when(
        F.col(subset_col) == F.lit(FULL),
        F.raise_error(F.lit("subset name 'full' is reserved for the whole network")),
    ).otherwise(F.col(subset_col))


def parse_subset_lists(members: DataFrame) -> DataFrame:
    """Validated list table: integer ids; a fractional id or a list named ``full`` fails the job."""
    return members.select(
        _reserved_check().alias("subset"),
        whole_id("seg_id_nat", "subset member id").alias("seg_id_nat"),
        F.col("pos").cast("bigint").alias("pos"),
    )


def member_segments(members: DataFrame) -> DataFrame:
    """Distinct ``(subset, seg_id_nat)`` pairs named by whole-number list values."""
    return (
        members.where(is_whole("seg_id_nat"))
        .select(_reserved_check().alias("subset"),
                F.col("seg_id_nat").cast("decimal(38,0)").cast("bigint").alias("seg_id_nat"))
        .distinct()
    )


def fan_out(df: DataFrame, members: DataFrame, seg: str = "seg_id_nat") -> DataFrame:
    """Rows of every named subset plus ``full``, with a leading ``subset`` column.

    A row appears once in ``full`` and once in each subset naming its segment; repeated or
    unknown list values have no effect.
    """
    named = member_segments(members).withColumnRenamed("seg_id_nat", seg).groupBy(seg).agg(F.collect_list("subset").alias("__named"))
    subsets = F.concat(F.array(F.lit(FULL)), F.coalesce("__named", F.array().cast("array<string>")))
    return df.join(named, on=seg, how="left").select(F.explode(subsets).alias("subset"), *df.columns)


def membership_lookup(segments: DataFrame, members: DataFrame, seg: str = "seg_id_nat") -> DataFrame:
    """Per segment: the sorted distinct subset names containing it, ``full`` included."""
    named = member_segments(members)
    per_seg = named.groupBy(seg).agg(F.collect_set("subset").alias("__named"))
    out = segments.select(seg).join(per_seg, on=seg, how="left")
    subsets = F.array_sort(F.array_union(F.array(F.lit(FULL)), F.coalesce(F.col("__named"), F.array().cast("array<string>"))))
    return out.select(seg, subsets.alias("subsets")).withColumn("n_subsets", F.size("subsets").cast("int"))


def subset_names(members: DataFrame) -> DataFrame:
    """Every subset name (``full`` first) as rows of ``subset``."""
    named = members.select(_reserved_check().alias("subset")).distinct()
    return named.sparkSession.createDataFrame([(FULL,)], "subset string").unionByName(named)
