"""End-to-end studies return their profile and store side outputs equal to
the stand-alone queries over the same input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from venuelens import jobs
from venuelens.plans import business, studies
from venuelens.sources.store import read_current
from venuelens.sources.tables import read_table


def same(a, b):
    assert a.columns == b.columns
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    return True


def test_report_runs(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "listings")
    out = str(tmp_path / "eda")
    eda = studies.eda_report_run(raw, out)
    assert same(eda, jobs.clean_eda(spark, sf001))
    assert same(read_current(spark, f"{out}/service_kpis"), jobs.service_kpis(spark, sf001))
    assert same(read_current(spark, f"{out}/top_locations"), jobs.top_locations(spark, sf001))
    assert read_current(spark, f"{out}/cleaning_audit").count() == 1
    # A rerun replaces every output with identical content.
    studies.eda_report_run(raw, out)
    assert same(read_current(spark, f"{out}/sample_plot_points"), jobs.sample_plot_points(spark, sf001))

    out = str(tmp_path / "market")
    market = studies.market_report_run(raw, out)
    assert same(market, jobs.clean_market(spark, sf001))
    for name in studies.MARKET_VIEWS:
        assert same(read_current(spark, f"{out}/{name}"), getattr(jobs, name)(spark, sf001)), name


def test_sql_analytics_counts(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "listings")
    counts = {r["query_name"]: r["result_rows"]
              for r in studies.sql_analytics_run(raw, str(tmp_path / "sql")).collect()}
    assert set(counts) == set(business.BUSINESS_QUERIES)
    for name, query in business.BUSINESS_QUERIES.items():
        assert counts[name] == query(raw).count(), name
    assert counts["total_records"] == 1


def test_dashboard_refresh_empty_source(spark, tmp_path):
    from venuelens.sources.io import Source
    out = str(tmp_path / "dash")
    stored = studies.dashboard_refresh(spark, [Source("table", str(tmp_path / "none"))], out)
    assert stored.count() == 0
    assert stored.columns == jobs.clean_dashboard.__globals__["cleaning"].DASHBOARD_COLUMNS
    from venuelens.plans import dashboard
    assert dashboard.overview_insights(stored).first().asDict() == {
        "top_vote_location": "N/A", "highest_cost_location": "N/A"}
    assert dashboard.overview_kpis(stored).first()["active_venues"] == 0


def test_dashboard_views_read_the_stored_table(spark, sf0001, tmp_path):
    folder = str(tmp_path / "tables")
    listings = spark.read.parquet(f"{sf0001}/listings.parquet")
    listings.write.parquet(f"{folder}/listings.parquet")
    first = jobs.overview_kpis(spark, folder).first()
    assert first == jobs.overview_kpis(spark, sf0001).first()
    assert all("/dashboard/" in path for path in jobs.locality_hubs(spark, folder).inputFiles())
    # More listings make a new table.
    listings.withColumn("listing_id", -F.col("listing_id")).write.mode("append").parquet(f"{folder}/listings.parquet")
    assert jobs.overview_kpis(spark, folder).first().active_venues == 2 * first.active_venues
