"""Session settings and the shared work folder.

``build_session`` is a convenience for local runs and tests.  On a cluster the
session comes from the platform; jobs then only read its settings.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast of small
# sides, skew-join splitting, partition coalescing) and UTC timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "venuelens", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, models and streaming progress below it, and cut
    long lineage with ``DataFrame.checkpoint()`` into it.  When the session
    names none, a folder inside ``spark.sql.warehouse.dir`` is used.
    """
    context = spark.sparkContext
    named = context._jsc.sc().getCheckpointDir()
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value and named.isDefined():
        return named.get().rstrip("/")
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        value = f"{warehouse}/_venuelens_work"
    if named.isEmpty():
        context.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for the outputs of jobs over one input folder.

    Outputs of different input folders never mix: the folder name carries a
    digest of the input path.  The package version is part of the path, so a
    new storage layout never reads an older one's files.
    """
    from venuelens import __version__

    location = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([checkpoint_dir(spark), "venuelens", __version__, tag, *parts])
