"""Making the package importable by Python workers.

Pandas-backed operators run navflow functions inside executor Python workers.
When navflow is not installed on the cluster's nodes, ``ship_package`` zips
this package once per Spark application and hands the archive to Spark, which
serves it to every executor, the same mechanism as ``spark-submit --py-files``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _write_archive(path: str) -> None:
    root = os.path.dirname(os.path.abspath(__file__))
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("navflow", os.path.relpath(full, root)))


def ship_package(spark: SparkSession) -> None:
    """Distribute the navflow sources to every executor (once per application).

    The archive is written on the driver's machine only; ``addPyFile`` copies it
    from there to the executors, whatever storage the tables are on.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    path = os.path.join(tempfile.mkdtemp(prefix="navflow-"), "navflow.zip")
    _write_archive(path)
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
