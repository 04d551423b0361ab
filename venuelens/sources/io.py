"""Sources and sinks for listing tables.

* ``read_listings_csv``       - a headered CSV folder of listings.
* ``read_jdbc_table``         - a database table, read in parallel ranges.
* ``read_listing_files``      - delivered CSV files stored one row per line.
* ``read_first_available``    - the first usable source of a priority list.
* ``load_table``              - recreate a typed listings table, written in
                                batches of at most 50,000 rows per file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.operators.relational import row_positions
from venuelens.session import checkpoint_dir
from venuelens.sources.csv_lines import NULL_TOKENS, accepted_records, parse_listing_lines
from venuelens.sources.schema import LISTING_COLUMNS, LISTING_SCHEMA, conform_listings

LOAD_BATCH_ROWS = 50_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def empty_listings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LISTING_SCHEMA)


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Listings from a headered CSV folder: quoted fields may hold commas,
    line feeds and doubled quotes; NA-like tokens become null.  All fields
    are read as text and conformed to the listing schema.  Without an id column, rows
    are numbered in an order that their contents alone decide, so the same rows keep
    their ids however they are cut into files."""
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    nulled = raw.select(*[F.when(F.col(f"`{c}`").isin(NULL_TOKENS), F.lit(None))
                          .otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    if "listing_id" not in nulled.columns:
        checkpoint_dir(spark)
        values = [F.col(f"`{c}`") for c in nulled.columns]
        nulled = row_positions(nulled, [F.xxhash64(*values), *values], "listing_id")
    return conform_listings(nulled)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, **options) -> DataFrame:
    """A whole database table.  With a numeric ``partition_column`` and its
    bounds the read is split into ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def with_file_listing_ids(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Give file records a unique ``listing_id``: the file's position among
    the sorted distinct file names in the high 31 bits, the record number in
    the low 32.

    Names come from the line table, so nothing is parsed for them; the window
    sorts one row per file.
    """
    position = F.row_number().over(Window.orderBy("file_name")) - 1
    files = lines.select("file_name").distinct().withColumn("_file_index", position.cast("long"))
    return (records.join(files, "file_name")
            .withColumn("listing_id",
                        F.shiftleft(F.col("_file_index"), 32) + F.col("record_no").cast("long"))
            .drop("_file_index"))


def read_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """Accepted records of delivered files (one row per line at ``path``),
    as listings with ids derived from file and record number."""
    lines = spark.read.parquet(path)
    records = accepted_records(parse_listing_lines(lines))
    return conform_listings(with_file_listing_ids(records, lines))


@dataclass(frozen=True)
class Source:
    """One candidate source: ``kind`` is ``'table'`` (Parquet listings),
    ``'csv'`` (a CSV folder), ``'lines'`` (delivered files as lines) or
    ``'jdbc'`` (``path`` is the URL, ``options['dbtable']`` the table)."""
    kind: str
    path: str
    options: dict | None = None


def _read_source(spark: SparkSession, source: Source) -> DataFrame:
    if source.kind == "table":
        # Merging schemas reads the footer of every file, in parallel, so that one
        # damaged file shows before the source is chosen.
        return conform_listings(spark.read.option("mergeSchema", "true").parquet(source.path))
    if source.kind == "csv":
        return read_listings_csv(spark, source.path)
    if source.kind == "lines":
        return read_listing_files(spark, source.path)
    if source.kind == "jdbc":
        opts = dict(source.options or {})
        table = opts.pop("dbtable")
        return conform_listings(read_jdbc_table(spark, source.path, table, **opts))
    raise ValueError(f"unknown source kind {source.kind!r}")


def read_first_available(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Rows of the first source that exists and can be read.

    A missing path, a table with any corrupt file and a database that does not
    answer are skipped.  Later sources are never read.  With no usable
    source the result is empty with the full listing schema.
    """
    for source in sources:
        if source.kind != "jdbc" and not path_exists(spark, source.path):
            continue
        try:
            df = _read_source(spark, source)
            df.schema  # resolve now, so an unreadable source is skipped here
        except (PySparkException, Py4JJavaError):
            continue
        return df.select(*LISTING_COLUMNS)
    return empty_listings(spark)


def load_table(df: DataFrame, path: str, batch_rows: int = LOAD_BATCH_ROWS) -> DataFrame:
    """Recreate the listings table at ``path`` with the fixed schema and load
    every row, at most ``batch_rows`` rows per written file.

    Each load is a new complete version of the table (``sources.store``);
    the table's content is its newest version, so a rerun leaves the same
    content and never doubles rows.  Returns the table as stored.
    """
    from venuelens.sources.store import publish
    version = publish(conform_listings(df), path, "parquet", maxRecordsPerFile=batch_rows)
    return df.sparkSession.read.schema(LISTING_SCHEMA).parquet(version)


def read_loaded_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by ``load_table``."""
    from venuelens.sources.store import read_current
    return read_current(spark, path, LISTING_SCHEMA)


def load_table_jdbc(df: DataFrame, url: str, table: str, batch_rows: int = LOAD_BATCH_ROWS,
                    column_types: str | None = None, **options) -> None:
    """Recreate ``table`` in a database with the listing schema and insert
    every row in batches of ``batch_rows``.

    The table is dropped and created again, then filled.  Column types come
    from the database's Spark dialect (64-bit id, integer votes, its text
    type for the rest) unless ``column_types`` names them.
    """
    writer = (conform_listings(df).write.format("jdbc").mode("overwrite")
              .option("url", url).option("dbtable", table)
              .option("batchsize", batch_rows).option("truncate", False))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
