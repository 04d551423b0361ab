"""Plan shape: what reaches the scan, where Python runs, and which physical
operators cut the work."""

from __future__ import annotations

import pytest

from venuelens import jobs
from venuelens.plans import business

ROW_LEVEL = ["clean_eda", "clean_segment", "clean_market", "clean_dashboard", "clean_strict",
             "clean_training", "parse_listing_fields", "dedup_listings", "bayesian_scores"]


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", sorted(business.BUSINESS_QUERIES) + ROW_LEVEL)
def test_scan_prunes_long_text_and_runs_no_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "reviews_list" not in text and "menu_item" not in text
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(jobs.priciest_locations(spark, sf001))
    assert "PushedFilters: [IsNotNull(approx_cost_for_two)]" in text
    assert "ReadSchema: struct<location:string,approx_cost_for_two:string>" in text


def test_cuts_are_top_k_and_group_limits(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(jobs.priciest_locations(spark, sf001))
    assert "TakeOrderedAndProject" in plan_text(jobs.most_voted(spark, sf001))
    assert "WindowGroupLimit" in plan_text(jobs.top_voted_per_location(spark, sf001))
    assert "TakeOrderedAndProject" in plan_text(jobs.sample_plot_points(spark, sf001))


@pytest.mark.parametrize("name", ["clean_eda", "clean_segment", "clean_market", "tier_summary",
                                  "cost_distribution", "approx_bayesian_prior"])
def test_listings_are_scanned_once(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1


def test_small_sides_are_broadcast(spark, sf001):
    assert "BroadcastExchange" in plan_text(jobs.top_location_cost(spark, sf001))
    assert "BroadcastExchange" in plan_text(jobs.clean_dashboard(spark, sf001))
    assert "BroadcastExchange" in plan_text(jobs.online_order_share(spark, sf001))
