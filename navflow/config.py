"""Constants of the domain and session helpers."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Fixed market holidays as (month, day); there are no movable or substitute
# holidays.  Saturdays and Sundays are never trading days either.
HOLIDAYS = [(1, 1), (1, 6), (3, 25), (5, 1), (8, 15), (10, 28), (12, 25), (12, 26)]

# The fixed reporting period of the statistics, both ends inclusive.
PERIOD_START = dt.date(2020, 1, 1)
PERIOD_END = dt.date(2024, 12, 31)

# Shares outstanding assumed for a portfolio missing from the shares table.
DEFAULT_SHARES = 1000

# Stored NAV measures are DECIMAL(10,2); in-flight money is DECIMAL(18,2);
# prices are DECIMAL(12,2).
STORED = "decimal(10,2)"
MONEY = "decimal(18,2)"
PRICE = "decimal(12,2)"

# Identifier and text length limits of the dimension tables.
ID_MAX_CHARS = 10
TEXT_MAX_CHARS = 100


def build_session(app_name: str = "navflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session configured for navflow jobs.

    Adaptive execution re-plans joins and coalesces partitions from runtime
    statistics and splits skewed join partitions; the session time zone is
    pinned so dates never shift.  Extra ``conf`` entries override these.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream state under it, so that
    every executor and a restarted driver see the same files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        # A local session has one machine, so its own scratch folder is
        # shared by the driver and every executor thread.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="navflow-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/navflow/{job}/{uuid.uuid4().hex}"
