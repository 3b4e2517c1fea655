"""Report files: one text file per portfolio, written by the executors.

Lines are clustered by portfolio and sorted by line number; each task then
writes the reports of its portfolios through ``pyarrow.fs`` (local, HDFS or
object stores) straight under the output folder as
``<investor_id>_<portfolio_id>_stats.txt``.  Portfolios that would share a name,
or whose ids can't name a file, get a digest of both ids in their place.  A file is first written under a
temporary name and then moved into place, so a retried task rewrites the same
files and no reader ever sees a half-written report.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navflow.operators.joins import bounded_broadcast
from navflow.runtime import ship_package

MANIFEST_SCHEMA = T.StructType([
    T.StructField("investor_id", T.StringType()),
    T.StructField("portfolio_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("lines", T.LongType()),
])

# The longest file name of common file systems.
MAX_NAME_BYTES = 255


def with_file_names(lines: DataFrame) -> DataFrame:
    """Adds ``file_name``, unique for each (investor_id, portfolio_id)."""
    plain = F.concat("investor_id", F.lit("_"), "portfolio_id", F.lit("_stats.txt"))
    # A plain name has an underscore between the ids, so no digest equals one.
    digest = F.concat(F.sha2(F.to_json(F.struct("investor_id", "portfolio_id")), 256), F.lit("_stats.txt"))
    usable = ~plain.contains("/") & ~plain.contains("\0") & (F.octet_length(plain) <= MAX_NAME_BYTES)
    named = lines.withColumn("file_name", F.when(usable, plain).otherwise(digest))
    portfolios = named.select("investor_id", "portfolio_id", "file_name").distinct()
    shared = portfolios.groupBy("file_name").count().filter("count > 1").select("file_name", F.lit(True).alias("_shared"))
    named = named.join(bounded_broadcast(shared), "file_name", "left")
    return named.withColumn("file_name", F.when(F.col("_shared"), digest).otherwise(F.col("file_name"))).drop("_shared")


def arrow_uri(path: str) -> str:
    """The path as ``pyarrow`` names it: Hadoop's ``s3a://`` and ``s3n://`` are its ``s3://``."""
    return re.sub(r"^s3[an]://", "s3://", path)


def _writer(out_dir: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(arrow_uri(out_dir))
        filesystem.create_dir(root, recursive=True)
        current: tuple[str, str, str] | None = None
        lines: list[str] = []
        written: list[tuple[str, str, str, int]] = []

        def flush() -> None:
            if current is None:
                return
            tmp = f"{root}/.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(tmp) as out:
                out.write("".join(f"{line}\n" for line in lines).encode("utf-8"))
            with filesystem.open_input_stream(tmp) as stored:
                n_lines = stored.read().count(b"\n")
            filesystem.move(tmp, f"{root}/{current[2]}")
            written.append((*current, n_lines))

        for df in batches:
            for *ids, line in zip(df["investor_id"], df["portfolio_id"], df["file_name"], df["line"]):
                key = tuple(ids)
                if key != current:
                    flush()
                    current, lines = key, []
                lines.append(line)
            if written:
                yield pd.DataFrame(written, columns=["investor_id", "portfolio_id", "file_name", "lines"])
                written = []
        flush()
        if written:
            yield pd.DataFrame(written, columns=["investor_id", "portfolio_id", "file_name", "lines"])

    return write


def write_report_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write every portfolio's report and return the manifest of files.

    ``lines`` has investor_id, portfolio_id, line_no and line.  The manifest
    (one row per file) is written beside the reports, which is the action
    that runs the writers.
    """
    spark = lines.sparkSession
    ship_package(spark)
    ordered = (
        with_file_names(lines).repartition("investor_id", "portfolio_id")
        .sortWithinPartitions("investor_id", "portfolio_id", "line_no")
        .select("investor_id", "portfolio_id", "file_name", "line")
    )
    manifest = ordered.mapInPandas(_writer(out_dir.rstrip("/")), MANIFEST_SCHEMA)
    manifest_path = f"{out_dir.rstrip('/')}/_manifest"
    manifest.write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path)
