"""JDBC table load and read against an in-memory embedded Derby database
(inside the test's own JVM; no server or port)."""

from __future__ import annotations

from venuelens.sources.io import load_table_jdbc, read_jdbc_table
from venuelens.sources.schema import LISTING_COLUMNS, conform_listings


def test_jdbc_round_trip(spark):
    url = "jdbc:derby:memory:venuelens_test;create=true"
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    # Made-up listings, one with a comma, quotes and a line break.
    rows = [(1, "A, \"B\"\nC", "4.1/5", 10), (2, "Plain", None, None), (3, "Third", "NEW", 0)]
    df = conform_listings(spark.createDataFrame(rows, "listing_id long, name string, rate string, votes int"))
    for _ in range(2):
        load_table_jdbc(df, url, "LISTINGS", batch_rows=2, **options)
    back = read_jdbc_table(spark, url, "LISTINGS", partition_column="listing_id", lower_bound=1,
                           upper_bound=4, num_partitions=2, **options)
    assert back.columns == LISTING_COLUMNS
    got = sorted(tuple(r) for r in back.select("listing_id", "name", "rate", "votes").collect())
    assert got == sorted(rows)


def test_jdbc_source_as_fallback(spark, tmp_path):
    from venuelens.sources.io import Source, read_first_available
    url = "jdbc:derby:memory:venuelens_fallback;create=true"
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = conform_listings(spark.createDataFrame([(7, "Only")], "listing_id long, name string"))
    load_table_jdbc(df, url, "FALLBACK", **options)
    got = read_first_available(spark, [
        Source("table", str(tmp_path / "missing")),
        Source("jdbc", url, {"dbtable": "FALLBACK", **options})])
    assert [(r["listing_id"], r["name"]) for r in got.collect()] == [(7, "Only")]
