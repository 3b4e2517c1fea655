"""Tables replaced atomically: each write is a new version folder.

A write goes to ``<root>/v=<id>`` and then an atomic rename replaces the
``<root>/_CURRENT`` pointer, so readers see the old or the new version and
a job can read the current version while writing the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _jvm(self):
        sc = self.spark.sparkContext
        return sc._jvm, sc._jsc.hadoopConfiguration()

    def current(self) -> str | None:
        """Folder of the current version, or None before the first write."""
        jvm, conf = self._jvm()
        pointer = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_CURRENT")
        fs = pointer.getFileSystem(conf)
        if not fs.exists(pointer):
            return None
        stream = fs.open(pointer)
        try:
            version = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
        finally:
            stream.close()
        return f"{self.root}/{version}"

    def read(self) -> DataFrame | None:
        path = self.current()
        return None if path is None else self.spark.read.parquet(path)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new current version and return it, read back."""
        version = f"v={uuid.uuid4().hex}"
        path = f"{self.root}/{version}"
        df.write.mode("overwrite").parquet(path)
        jvm, conf = self._jvm()
        hpath = jvm.org.apache.hadoop.fs.Path
        tmp = hpath(f"{self.root}/_CURRENT.{uuid.uuid4().hex}.tmp")
        fs = tmp.getFileSystem(conf)
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(version, "utf-8"))
        finally:
            out.close()
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(tmp.toUri(), conf)
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        fc.rename(tmp, hpath(f"{self.root}/_CURRENT"), options)
        return self.spark.read.parquet(path)
