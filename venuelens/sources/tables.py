"""Reading the Parquet tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """No rows, in a form that lets the optimizer drop joins with them."""
    fields = StructType.fromDDL(schema).fields
    return spark.range(1).where(F.lit(False)).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
