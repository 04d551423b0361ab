"""Source priority, the batched table load and the CSV export round trip."""

from __future__ import annotations

from venuelens import jobs
from venuelens.plans import dashboard
from venuelens.sources.io import Source, load_table, read_first_available, read_listings_csv
from venuelens.sources.schema import LISTING_COLUMNS
from venuelens.sources.tables import table_path


def test_first_available_source_order(spark, sf001, tmp_path):
    table = table_path(sf001, "listings")
    lines = table_path(sf001, "listing_files")
    missing = str(tmp_path / "missing.parquet")
    empty_dir = tmp_path / "not_a_table"
    empty_dir.mkdir()
    got = read_first_available(spark, [Source("table", table), Source("lines", lines)])
    assert got.columns == LISTING_COLUMNS
    assert got.exceptAll(spark.read.parquet(table).select(*LISTING_COLUMNS)).count() == 0
    assert got.count() == spark.read.parquet(table).count()
    from_files = read_first_available(
        spark, [Source("table", missing), Source("table", str(empty_dir)), Source("lines", lines)])
    loaded = jobs.ingest_listing_files(spark, sf001)
    assert from_files.count() == loaded.count()
    assert from_files.select("listing_id").distinct().count() == from_files.count()
    nothing = read_first_available(spark, [Source("table", missing)])
    assert nothing.columns == LISTING_COLUMNS and nothing.count() == 0


def test_table_with_one_damaged_file_is_skipped(spark, sf0001, tmp_path):
    table = tmp_path / "listings.parquet"
    raw = spark.read.parquet(table_path(sf0001, "listings"))
    raw.repartition(3).write.parquet(str(table))
    part = sorted(table.glob("part-*"))[-1]
    part.write_bytes(part.read_bytes()[:200])
    (table / f".{part.name}.crc").unlink(missing_ok=True)
    good = table_path(sf0001, "listings")
    assert read_first_available(spark, [Source("table", str(table)), Source("table", good)]).count() == raw.count()
    assert read_first_available(spark, [Source("table", str(table))]).count() == 0


def test_load_table_replaces_content(spark, sf001, tmp_path):
    raw = spark.read.parquet(table_path(sf001, "listings"))
    path = str(tmp_path / "listings_table")
    first = load_table(raw, path, batch_rows=300).count()
    again = load_table(raw, path, batch_rows=300)
    assert first == again.count() == raw.count()
    assert again.exceptAll(raw.select(*LISTING_COLUMNS)).count() == 0
    versions = sorted((tmp_path / "listings_table").iterdir())
    assert len(versions) == 2
    files = [p for p in versions[-1].iterdir() if p.name.endswith(".parquet")]
    assert len(files) >= raw.count() // 300
    from venuelens.sources.io import read_loaded_table
    assert read_loaded_table(spark, path).count() == raw.count()


def test_export_round_trip(spark, tmp_path):
    # Made-up listings with commas, quotes, line breaks, padding and accents.
    rows = [(1, "Café \"Uno\", Inc ", " Old Town", "4.1/5", 12, "600", "North Indian, Chinese",
             "Yes", "No", "Delivery"),
            (2, "Line\nBreak", "Hill", "3.0/5", 0, "1,200", "Thai", " yes ", "Yes", "Dine-out"),
            (3, "Plain", "Hill", "NEW", None, None, None, None, None, None)]
    raw = spark.createDataFrame(rows, "listing_id long, name string, location string, rate string, "
                                      "votes int, approx_cost_for_two string, cuisines string, "
                                      "online_order string, book_table string, listed_in_type string")
    from venuelens.plans.cleaning import clean_dashboard
    dash = clean_dashboard(raw.withColumn("dish_liked", raw["name"]))
    path = str(tmp_path / "export")
    back = dashboard.read_export(spark, dashboard.export_filtered_listings(dash, path))
    expected = dashboard.grid_columns(dashboard.facet_filter(dash))
    assert back.count() == expected.count() == 2
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_read_listings_csv(spark, tmp_path):
    # Made-up CSV in the delivered dialect: bracketed headers, NA tokens.
    text = ('url,address,name,online_order,book_table,rate,votes,phone,location,rest_type,'
            'dish_liked,cuisines,approx_cost(for two people),reviews_list,menu_item,'
            'listed_in(type),listed_in(city)\n'
            'u1,"1, Main Rd",A,Yes,No,4.1/5,10,NA,Town,Cafe,N/A,"Thai, Chinese","1,200",[],[],Delivery,Town\n')
    path = tmp_path / "in.csv"
    path.write_text(text, encoding="utf-8")
    df = read_listings_csv(spark, str(path))
    row = df.first()
    assert df.columns == LISTING_COLUMNS
    assert row["address"] == "1, Main Rd" and row["phone"] is None and row["dish_liked"] is None
    assert row["approx_cost_for_two"] == "1,200" and row["votes"] == 10
    assert row["listed_in_type"] == "Delivery"


def test_cleaning_audit_agrees_with_profiles(spark, sf001):
    audit = {r["profile"]: r for r in jobs.cleaning_audit(spark, sf001).collect()}
    raw = spark.read.parquet(table_path(sf001, "listings"))
    for profile in ["eda", "segment", "market", "dashboard", "strict", "training"]:
        row = audit[profile]
        assert row["final_rows"] == getattr(jobs, f"clean_{profile}")(spark, sf001).count()
        assert row["raw_rows"] == raw.count() and row["raw_columns"] == 18
        assert row["has_target"] and row["non_empty"]
    assert audit["eda"]["duplicates_removed"] == raw.count() - jobs.dedup_listings(spark, sf001).count()
    filled = jobs.clean_training(spark, sf001)
    assert filled.where("clean_rate IS NULL OR clean_cost IS NULL").count() == 0


def test_corrupt_file_is_skipped_and_junk_votes_are_missing(spark, tmp_path):
    # A made-up damaged table and a made-up listing with a votes text that is no number.
    (tmp_path / "bad.parquet").write_bytes(b"PAR1 not a table PAR1")
    (tmp_path / "rows.csv").write_text("name,votes\nA,n.a.\nB,12\n")
    found = read_first_available(spark, [Source("table", str(tmp_path / "bad.parquet")),
                                            Source("csv", str(tmp_path / "rows.csv"))]).collect()
    assert sorted((r.name, r.votes) for r in found) == [("A", None), ("B", 12)]


def test_export_keeps_empty_text_and_null_apart(spark, tmp_path):
    rows = [("", 3.0, 1, None, None), ('a "b", c\n', 4.0, 2, 300.0, ""), (None, 5.0, None, 1.5, " x ")]
    dash = spark.createDataFrame(rows, "name string, clean_rate double, votes long, clean_cost double, cuisines string")
    dash = dash.selectExpr("*", "'Hub' AS location", "'Yes' AS online_order", "'' AS book_table", "'Mid' AS price_tier")
    back = dashboard.read_export(spark, dashboard.export_filtered_listings(dash, str(tmp_path / "export")))
    found = {tuple(r) for r in back.select("Restaurant", "Rating", "Votes", "Cost", "Cuisines").collect()}
    assert found == set(rows)
    assert {tuple(r) for r in back.select("Locality", "Booking").collect()} == {("Hub", "")}


def test_csv_ids_do_not_depend_on_the_files(spark, tmp_path):
    rows = spark.range(60).selectExpr("concat('n', id % 50) AS name", "id % 7 AS votes")
    ids = []
    for parts in (1, 5):
        folder = str(tmp_path / f"in{parts}")
        rows.repartition(parts).write.option("header", True).csv(folder)
        ids.append(sorted((r.listing_id, r.name, r.votes) for r in read_listings_csv(spark, folder).collect()))
    assert ids[0] == ids[1] and len({k for k, _, _ in ids[0]}) == 60
