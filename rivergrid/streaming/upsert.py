"""Idempotent upserts driven by Structured Streaming micro-batches.

Delivered rows arrive as files in a landing folder. Each micro-batch is handled in
``foreachBatch``: its rows are added to a row store partitioned by month and batch, replacing any
rows an earlier attempt of the same batch wrote. Rows of earlier batches are never written again.
Derived tables are then recomputed for just the months the batch touched and swapped in with dynamic
partition overwrite.
Because a replayed batch rewrites exactly the same partitions with the same content, the
checkpointed stream survives restarts and lost executors without loss or double counting.

Dynamic overwrite replaces only partitions that get rows. So every derived month also gets one
marker row, which readers leave out: a month whose last row leaves a table is replaced as well. A
table that is changed from its own rows is staged first, so no query overwrites what it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "__month"
BATCH = "__batch"
MARKER = "__marker"
#: Month of rows without a date, and one that always has a marker, so that no table is without files.
UNDATED, ALWAYS = "undated", "always"


def month_of(col: str) -> F.Column:
    """The partition value of a row: the month of its date."""
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM"), F.lit(UNDATED))


def _folder(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table stored at ``path``, or None if nothing was ever written there.

    A table that may be without rows needs its ``schema``.
    """
    fs, folder = _folder(spark, path)
    if not fs.exists(folder):
        return None
    return spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)


def overwrite_months(df: DataFrame, path: str, *within: str, ordered: bool = False) -> None:
    """Replace the month partitions present in ``df`` (and only those) at ``path``.

    With ``within``, months are divided further by these columns, and only such parts are replaced.

    Rows are clustered by month with a rebalance, not a plain repartition: adaptive execution
    splits a month too large for one task over several writers and merges small ones, so files
    stay of a reasonable size and a busy month is never written by a single task. Rows that are
    ``ordered`` by date already (see :func:`by_day`) are written as they lie.
    """
    placed = df if ordered else df.hint("rebalance", MONTH)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH, *within).parquet(path)


def by_day(rows: DataFrame, date: str = "date", seg: str = "seg_id_nat") -> DataFrame:
    """``rows`` dealt to tasks in the order of their dates, all rows of a segment and day to the same one.

    Counting or reducing them by segment and day then needs no further shuffle, and neither does writing
    the result by month.
    """
    return rows.repartitionByRange(date, seg)


class MonthStore:
    """Rows of a stream kept by month, each tagged with the micro-batch that delivered it, and the
    tables derived from them."""

    def __init__(self, root: str, date_col: str = "date"):
        self.root = root.rstrip("/")
        self.rows = f"{self.root}/rows"
        self.date_col = date_col
        self._staged: list[str] = []

    def stage(self, df: DataFrame) -> DataFrame:
        """``df`` as written to a folder of its own and read back; ``clear`` removes the folder."""
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._staged.append(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def clear(self, spark: SparkSession) -> None:
        """Remove what this store has staged."""
        while self._staged:
            fs, folder = _folder(spark, self._staged.pop())
            fs.delete(folder, True)

    def merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, list[str]]:
        """Store the batch's rows; return every stored row of the months it touched, and these months."""
        tagged = batch.withColumn(MONTH, month_of(self.date_col)).withColumn(BATCH, F.lit(batch_id).cast("long"))
        overwrite_months(tagged, self.rows, BATCH)
        stored = read_table(batch.sparkSession, self.rows, tagged.schema)
        months = [r[0] for r in stored.where(F.col(BATCH) == batch_id).select(MONTH).distinct().collect()]
        return stored.where(F.col(MONTH).isin(months)), months

    def publish(self, name: str, derived: DataFrame, months: list[str], ordered: bool = False) -> None:
        """Replace ``months`` in table ``name`` by what was ``derived`` from their rows, but not from the
        table itself. For ``ordered`` see :func:`overwrite_months`."""
        one = derived.sparkSession.range(0, 1, numPartitions=1)
        markers = one.select(F.explode(F.lit([*months, ALWAYS])).alias(MONTH), F.lit(True).alias(MARKER))
        dated = derived.withColumns({MONTH: month_of(self.date_col), MARKER: F.lit(False)})
        marked = dated.unionByName(markers, allowMissingColumns=True)
        overwrite_months(marked, f"{self.root}/{name}", ordered=ordered)

    def table(self, spark: SparkSession, name: str) -> DataFrame | None:
        """A derived table's rows; None if no file has arrived yet."""
        t = read_table(spark, f"{self.root}/{name}")
        return None if t is None else t.where(~F.col(MARKER)).drop(MONTH, MARKER)


def run_stream(spark: SparkSession, landing: str, schema: T.StructType, root: str,
               handle: Callable[[DataFrame, int], None], files_per_batch: int | None = None,
               file_glob: str = "*.parquet") -> None:
    """Process every file now in ``landing`` through ``handle`` and stop (available-now trigger).

    Progress is checkpointed under ``root`` so a later call resumes with files that arrived since.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    q = (
        reader.parquet(landing).writeStream
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()

