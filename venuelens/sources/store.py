"""Versioned outputs: every run writes a new folder, readers take the newest
complete one.

A job never deletes or overwrites an existing folder.  Publishing ``df`` to
``base`` writes ``base/v_<run id>``; the run id starts with a UTC timestamp,
so the newest version sorts last.  A version counts once its completion
marker exists (Spark's ``_SUCCESS`` file by default), so a run that stopped
half-way is never read.  Old versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators.relational import content_tag

PREFIX = "v_"


def new_run_id() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def current_version(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The newest complete version folder under ``base``, or None."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()),
                   reverse=True)
    for name in names:
        if name.startswith(PREFIX) and exists(spark, f"{base.rstrip('/')}/{name}/{marker}"):
            return f"{base.rstrip('/')}/{name}"
    return None


def version_path(base: str, run_id: str | None = None) -> str:
    return f"{base.rstrip('/')}/{PREFIX}{run_id or new_run_id()}"


def publish(df: DataFrame, base: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version under ``base``; return its folder."""
    path = version_path(base)
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def read_current(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """The newest complete Parquet version under ``base``."""
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete version under {base}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def files_tag(spark: SparkSession, path: str) -> str:
    """A short name for the files at ``path`` as they are now: it changes when one is
    added, removed or rewritten.  Their contents are not read."""
    if not exists(spark, path):
        return "none"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return content_tag(files.select("path", "length", "modificationTime"))
