"""Parse delivered CSV files, stored one row per physical line, into listing
records.

Input rows are ``(file_name, line_no, line, arrived_at)``.  A CSV record can
span lines when a quoted field holds a line feed, so record boundaries are
found from quote parity: a line starts a new record exactly when the number
of quote characters before it in its file is even.  That is a running sum
per file.  To keep a very large file from landing in one task, lines are cut
into chunks of ``LINE_CHUNK`` lines; each chunk is scanned on its own and the
per-chunk totals (a small table) are accumulated and joined back.

Fields are split and unquoted with JVM regular expressions, so no Python
runs per record.  The header (record 0 of each file) maps fields to columns
by name.  Records with a field count other than 17 are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.sources.schema import HEADER_RENAMES, SOURCE_COLUMNS

LINE_CHUNK = 65536

# Field texts that mean "missing" in delivered files.
NULL_TOKENS = ["NA", "N/A", "NULL", "nan", "None"]

# One CSV field after the start of the record or a comma: a quoted field
# (doubled quotes inside) or an unquoted run without commas.  Possessive
# quantifiers keep the matcher from backtracking on long fields.
FIELD_PATTERN = r'(?:^|,)("(?:[^"]++|"")*+"|[^,]*+)'

INTEGER_PATTERN = r"^[+-]?[0-9]+$"

PARSED_COLUMNS = ["file_name", "record_no", *SOURCE_COLUMNS]

PARSED_SCHEMA = ", ".join(
    ["file_name string", "record_no int"]
    + [f"{c} {'int' if c == 'votes' else 'string'}" for c in SOURCE_COLUMNS])


def first_deliveries(lines: DataFrame, chunk: int = LINE_CHUNK) -> DataFrame:
    """Lines of the earliest delivery of every file name, each line once.

    The rows are hash-partitioned by file and line chunk, the layout the
    record numbering needs next, so removing repeated lines and scanning the
    chunks share one shuffle.  The per-file earliest arrival is one row per
    file and joins without moving the lines.
    """
    firsts = earliest_deliveries(lines)
    return lines_of(lines, firsts, chunk)


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per file name: its earliest arrival."""
    return lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))


def lines_of(lines: DataFrame, deliveries: DataFrame, chunk: int = LINE_CHUNK) -> DataFrame:
    """The lines of the given ``(file_name, arrived_at)`` deliveries, each
    line once, hash-partitioned by file and line chunk."""
    chunked = (lines.join(deliveries.select("file_name", "arrived_at"),
                          ["file_name", "arrived_at"], "left_semi")
               .withColumn("_chunk", F.floor((F.col("line_no") - 1) / chunk)))
    return (chunked.repartition("file_name", "_chunk")
            .dropDuplicates(["file_name", "_chunk", "line_no"]))


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def number_records(lines: DataFrame, chunk: int = LINE_CHUNK) -> DataFrame:
    """Tag every line with the 0-based number of the record it belongs to
    (the header is record 0)."""
    if "_chunk" not in lines.columns:
        lines = lines.withColumn("_chunk", F.floor((F.col("line_no") - 1) / chunk))
    lines = (lines.select("file_name", "line_no", "line", "_chunk")
             .withColumn("_q", _quote_count(F.col("line"))))
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    before_in_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("_q_local", F.coalesce(F.sum("_q").over(before_in_chunk), F.lit(0)))
    even_local = (F.col("_q_local") % 2 == 0)
    # Per chunk: its quote total, and how many lines would start a record if
    # the chunk were entered at even or at odd parity.
    chunks = (lines.groupBy("file_name", "_chunk")
              .agg(F.sum("_q").alias("_cq"),
                   F.count_if(even_local).alias("_starts_even"),
                   F.count_if(~even_local).alias("_starts_odd")))
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_parity_in",
                               F.coalesce(F.sum("_cq").over(earlier), F.lit(0)) % 2)
    chunk_starts = F.when(F.col("_parity_in") == 0, F.col("_starts_even")).otherwise(
        F.col("_starts_odd"))
    chunks = (chunks.withColumn("_chunk_starts", chunk_starts)
              .withColumn("_starts_before",
                          F.coalesce(F.sum("_chunk_starts").over(earlier), F.lit(0)))
              .select("file_name", "_chunk", "_parity_in", "_starts_before"))
    lines = (lines.join(chunks, ["file_name", "_chunk"])
             .withColumn("_start", ((F.col("_parity_in") + F.col("_q_local")) % 2 == 0).cast("int")))
    through = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    record = F.col("_starts_before") + F.sum("_start").over(through)
    return lines.select("file_name", "line_no", "line", (record - 1).cast("int").alias("record_no"))


def assemble_records(lines: DataFrame) -> DataFrame:
    """One row per CSV record: ``file_name, record_no, text`` with the
    record's lines joined by line feeds in line order."""
    numbered = number_records(lines)
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (numbered.groupBy("file_name", "record_no")
            .agg(F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("text")))


def split_fields(text: Column) -> Column:
    """The raw (still quoted) fields of one record."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def canonical_header(name: Column) -> Column:
    """A delivered header name under its canonical column name."""
    out = name
    for old, new in HEADER_RENAMES.items():
        out = F.when(name == old, F.lit(new)).otherwise(out)
    return out


def to_value(field: Column) -> Column:
    """Unquoted field text, or null for an empty field or a null token."""
    v = unquote(field)
    return F.when((v == "") | v.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)


def parse_records(records: DataFrame) -> DataFrame:
    """Split records into fields and map them to the canonical columns by the
    file's header.  Returns every data record with ``field_count``,
    ``accepted`` and its raw ``text``, plus the 17 columns (null when the
    record is quarantined)."""
    with_fields = records.withColumn("_fields", split_fields(F.col("text")))
    header = F.transform("_fields", lambda f: canonical_header(unquote(f)))
    # One row per file: where each canonical column sits in its header.
    positions = (with_fields.where(F.col("record_no") == 0)
                 .select("file_name", header.alias("_header"))
                 .select("file_name", *[F.array_position("_header", c).cast("int").alias(f"_pos_{c}")
                                        for c in SOURCE_COLUMNS]))
    n = F.size("_fields")
    data = (with_fields.where(F.col("record_no") >= 1)
            .withColumn("field_count", n.cast("int"))
            .withColumn("accepted", n == len(SOURCE_COLUMNS))
            .withColumn("_values", F.when(F.col("accepted"), F.transform("_fields", to_value)))
            .join(positions, "file_name", "left"))
    cols = []
    for c in SOURCE_COLUMNS:
        pos = F.col(f"_pos_{c}")
        value = F.when(pos > 0, F.element_at(F.col("_values"), pos))
        if c == "votes":
            value = F.when(value.rlike(INTEGER_PATTERN), value).try_cast("int")
        cols.append(value.alias(c))
    return data.select("file_name", "record_no", "field_count", "accepted", "text", *cols)


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Parse the earliest delivery of every file in ``lines``."""
    return parse_records(assemble_records(first_deliveries(lines)))


def accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("accepted").select(*PARSED_COLUMNS)


def quarantined_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("file_name", "record_no", "field_count", "text")


def file_date(file_name: Column) -> Column:
    """The 8-digit ``YYYYMMDD`` date carried in a delivered file's name."""
    digits = F.regexp_extract(file_name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def ingest_quality_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, first arrival, data records of the
    earliest delivery, and how many were accepted or quarantined."""
    deliveries = (lines.groupBy("file_name")
                  .agg(F.count_distinct("arrived_at").cast("int").alias("deliveries"),
                       F.min("arrived_at").alias("first_arrived_at")))
    counts = (parse_listing_lines(lines).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("data_records"),
                   F.count_if("accepted").alias("accepted")))
    return (deliveries.join(counts, "file_name", "left")
            .select("file_name", file_date(F.col("file_name")).alias("file_date"),
                    "first_arrived_at", "deliveries",
                    F.coalesce("data_records", F.lit(0)).cast("long").alias("data_records"),
                    F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"))
            .withColumn("quarantined", F.col("data_records") - F.col("accepted"))
            .orderBy("file_name"))
