"""Intermediate tables in the cluster's shared folder.

A job that needs an expensive result twice writes it once as Parquet and reads it back: the rows
survive lost executors, later steps read only the columns they need, and Spark knows the table's
real size when it chooses a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivergrid.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and return it as read back.

    The folder is this run's own; it is deleted when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
