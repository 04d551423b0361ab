"""Laws of the statistics and sketch queries that plain SQL does not state."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from venuelens import jobs


@pytest.fixture(scope="module")
def dash(spark, sf001):
    return jobs.clean_dashboard(spark, sf001).toPandas()


def test_approx_quantiles_rank_error(spark, sf001, dash):
    got = jobs.approx_cost_quantiles_by_location(spark, sf001).toPandas().set_index("location")
    for loc, group in dash.groupby("location"):
        values = np.sort(group["clean_cost"].to_numpy())
        n = len(values)
        row = got.loc[loc]
        assert row["n"] == n
        assert row["q25"] <= row["q50"] <= row["q75"]
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            lo = np.searchsorted(values, row[name], "left")
            hi = np.searchsorted(values, row[name], "right")
            assert hi > lo, "reported value must occur in the group"
            allowed = max(1.0, 0.01 * n)
            assert lo - allowed <= p * n <= hi + allowed


def test_approx_distinct_names(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/listings.parquet")
    got = jobs.approx_distinct_names_by_location(spark, sf001).toPandas()
    exact = raw.groupby("location", dropna=False)["name"].nunique()
    sizes = raw.groupby("location", dropna=False).size()
    for _, row in got.iterrows():
        key = row["location"] if row["location"] is not None else np.nan
        e = exact[key] if key in exact.index else exact[exact.index.isna()].iloc[0]
        n = sizes[key] if key in sizes.index else sizes[sizes.index.isna()].iloc[0]
        assert row["listings"] == n
        assert abs(row["distinct_names"] - e) <= 0.05 * e


def test_approx_prior(spark, sf001, dash):
    row = jobs.approx_bayesian_prior(spark, sf001).first()
    votes = dash["votes"].to_numpy(dtype=float)
    assert row["rows"] == len(votes)
    assert math.isclose(row["prior_mean"], dash["clean_rate"].mean(), rel_tol=1e-9)
    assert np.percentile(votes, 59.5) <= row["prior_votes"] <= np.percentile(votes, 60.5)


def test_welch_test_matches_numpy(spark, sf001):
    strict = jobs.clean_strict(spark, sf001).toPandas()
    strict = strict[strict["clean_rate"].notna()]
    yes = strict.loc[strict["book_table"] == "Yes", "clean_rate"].to_numpy()
    no = strict.loc[strict["book_table"] == "No", "clean_rate"].to_numpy()
    a, b = yes.var(ddof=1) / len(yes), no.var(ddof=1) / len(no)
    t = (yes.mean() - no.mean()) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a * a / (len(yes) - 1) + b * b / (len(no) - 1))
    row = jobs.booking_rating_welch_test(spark, sf001).first()
    assert (row["n_yes"], row["n_no"]) == (len(yes), len(no))
    assert math.isclose(row["t"], t, rel_tol=1e-9) and math.isclose(row["dof"], dof, rel_tol=1e-9)
    assert 0.0 <= row["p_value"] <= 1.0


def test_rating_density_curves(spark, sf001):
    curves = jobs.rating_density_by_online_order(spark, sf001).toPandas()
    eda = jobs.clean_eda(spark, sf001).toPandas()
    for answer, curve in curves.groupby("online_order"):
        curve = curve.sort_values("point_no")
        values = eda.loc[eda["online_order"] == answer, "clean_rate"].to_numpy()
        h = values.std(ddof=1) * len(values) ** (-0.2)
        assert len(curve) == 200
        assert math.isclose(curve["x"].iloc[0], values.min() - 3 * h, rel_tol=1e-9)
        assert math.isclose(curve["x"].iloc[-1], values.max() + 3 * h, rel_tol=1e-9)
        x = curve["x"].iloc[57]
        expected = np.exp(-0.5 * ((x - values) / h) ** 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
        assert math.isclose(curve["density"].iloc[57], expected, rel_tol=1e-9)
        assert abs(np.trapezoid(curve["density"], curve["x"]) - 1) < 0.01
    assert curves["median_marker"].nunique() == 1


def test_sample_plot_points(spark, sf001):
    rows = jobs.sample_plot_points(spark, sf001).collect()
    eda = {r["listing_id"]: r for r in jobs.clean_eda(spark, sf001).collect()}
    ids = [r["listing_id"] for r in rows]
    assert len(ids) == len(set(ids)) == min(2500, len(eda))
    for r in rows:
        assert r["clean_rate"] == eda[r["listing_id"]]["clean_rate"]


def test_explore_listing_pages(spark, sf001):
    rows = jobs.explore_listings(spark, sf001).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["page_no"] == math.ceil(r["position"] / 15) for r in rows)
    keys = [(-r["Votes"], r["listing_id"]) for r in rows]
    assert keys == sorted(keys)
    assert all(r["Delivery"] == "Yes" and r["Rating"] >= 3.5 for r in rows)
