"""Wide matrices in CSV files, read as one row per cell.

A matrix file has the header ``from,<id>,<id>,...`` and one line per origin. Lines are read as text and
cut into numbered fields, and the header's fields name them by their number. So no plan or row grows
with the matrix, however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivergrid.functions.columns import whole_id
from rivergrid.sources.csv import NA_TOKENS


def read_matrix_files(spark: SparkSession, paths: str | list[str], name: Column, from_col: str = "from") -> tuple[DataFrame, DataFrame]:
    """(headers, cells) of wide CSV matrices.

    ``name`` says how a matrix is called by the column ``file``, its path. Headers have matrix, seg and
    pos, counted from 0 in the order of the columns; cells have matrix, from_seg, to_seg and distance_m,
    NULL where a field is empty or missing. Ids may be spelled like ``1002.0``; one with a fraction fails
    the job, naming it, and so does a line with more or fewer fields than the header.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), F.split(F.replace("value", F.lit('"'), F.lit("")), ",", -1).alias("fields"))
    lines = lines.where("size(fields) > 1").select(name.alias("matrix"), "fields")
    head = F.trim(F.get("fields", F.lit(0))) == from_col
    columns = F.slice("fields", F.lit(2), F.size("fields"))
    names = lines.where(head).select("matrix", F.posexplode(columns).alias("pos", "label"))
    headers = names.select("matrix", whole_id(F.col("label"), "matrix column").alias("seg"), "pos")
    width = lines.where(head).select("matrix", F.size("fields").alias("width"))
    origin = whole_id(F.when(~head, F.get("fields", F.lit(0))), "matrix row").alias("from_seg")
    whole = lines.where(~head).join(width, "matrix").select("matrix", origin, F.when(
        F.size("fields") != F.col("width"), F.raise_error(F.concat_ws(" ", F.lit("matrix"), "matrix", F.lit("has a line of"), F.size("fields"), F.lit("fields instead of"), "width")))
        .otherwise(columns).alias("fields"))
    cells = whole.select("matrix", "from_seg", F.posexplode("fields").alias("pos", "field"))
    value = F.when(~F.trim("field").isin(list(NA_TOKENS)), F.trim("field")).cast("double")
    return headers, cells.join(headers, ["matrix", "pos"]).select("matrix", "from_seg", F.col("seg").alias("to_seg"), value.alias("distance_m"))
