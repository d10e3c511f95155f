"""Making this package importable in Spark's Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import rivergrid

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send the package's code to the workers, once for each Spark application.

    Functions that run in workers are sent by name, so their modules have to be there, however the
    session was started.
    """
    if spark.sparkContext.applicationId in _sent:
        return
    root = Path(rivergrid.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="rivergrid-code-")) / "rivergrid.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for path in sorted(root.rglob("*.py")):
            z.write(path, path.relative_to(root.parent))
    spark.sparkContext.addPyFile(str(archive))
    _sent.add(spark.sparkContext.applicationId)
