"""The delivered-file ingest against a brute-force character-by-character
CSV reader written here, plus rerun and re-delivery behaviour."""

from __future__ import annotations

import datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from venuelens import jobs
from venuelens.sources import csv_lines
from venuelens.sources.schema import HEADER_RENAMES, SOURCE_COLUMNS

NULL_TOKENS = {"", "NA", "N/A", "NULL", "nan", "None"}


def read_records(text: str) -> list[list[str]]:
    """Split CSV text into records of raw field texts, keeping every
    character (CR included) outside the quoting."""
    records, fields, field, quoted, i = [], [], [], False, 0
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                field.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(field))
            field = []
        elif ch == "\n":
            fields.append("".join(field))
            records.append(fields)
            fields, field = [], []
        else:
            field.append(ch)
        i += 1
    fields.append("".join(field))
    records.append(fields)
    return records


def expected_rows(tables_dir: str):
    lines = pq.read_table(f"{tables_dir}/listing_files.parquet").to_pandas()
    first = lines.groupby("file_name")["arrived_at"].transform("min")
    lines = lines[lines["arrived_at"] == first].drop_duplicates(["file_name", "line_no"])
    rows, counts = [], {}
    for name, part in lines.groupby("file_name"):
        text = "\n".join(part.sort_values("line_no")["line"])
        header, *data = read_records(text)
        header = [HEADER_RENAMES.get(h, h) for h in header]
        accepted = 0
        for number, fields in enumerate(data, start=1):
            if len(fields) != len(SOURCE_COLUMNS):
                continue
            accepted += 1
            values = dict(zip(header, [None if f in NULL_TOKENS else f for f in fields]))
            votes = values.get("votes")
            votes = int(votes) if votes is not None and votes.lstrip("+-").isdigit() else None
            values["votes"] = votes
            rows.append((name, number, *[values.get(c) for c in SOURCE_COLUMNS]))
        counts[name] = (len(data), accepted)
    return rows, counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, scale):
    tables = data_dir(scale)
    expected, _ = expected_rows(tables)
    got = jobs.ingest_listing_files(spark, tables)
    assert got.columns == ["file_name", "record_no", *SOURCE_COLUMNS]
    assert_same_rows([tuple(r) for r in got.collect()], expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_report_counts(spark, scale):
    tables = data_dir(scale)
    _, counts = expected_rows(tables)
    report = {r["file_name"]: r for r in jobs.ingest_quality_report(spark, tables).collect()}
    assert set(report) == set(counts)
    for name, (records, accepted) in counts.items():
        row = report[name]
        assert (row["data_records"], row["accepted"]) == (records, accepted)
        assert row["quarantined"] == records - accepted
        assert row["file_date"] is not None and row["deliveries"] >= 1


def test_record_spanning_chunks(spark):
    # Made-up file whose quoted field spans lines across a chunk boundary.
    rows = [("f_20260101.csv", 1, "a,b", None), ("f_20260101.csv", 2, '1,"x', None),
            ("f_20260101.csv", 3, "y", None), ("f_20260101.csv", 4, 'z",2', None),
            ("f_20260101.csv", 5, "3,4", None)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, arrived_at timestamp")
    records = csv_lines.number_records(lines, chunk=2).orderBy("line_no").collect()
    assert [r["record_no"] for r in records] == [0, 1, 1, 1, 2]
    assembled = csv_lines.assemble_records(lines).orderBy("record_no").collect()
    assert assembled[1]["text"] == '1,"x\ny\nz",2'
