"""Generic operators against brute-force results on generated data."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from venuelens.operators import relational, stats


def random_frame(spark, n=500, seed=7):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a", "b", "c", None]), float(rng.randint(0, 20)),
             rng.choice([None, rng.gauss(3.5, 0.4)])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, g string, v double, x double"), rows


def test_running_total_shares_ties(spark):
    df, rows = random_frame(spark)
    totals = df.groupBy("g").agg(F.sum("v").alias("t")).union(
        spark.createDataFrame([("tie1", 100.0), ("tie2", 100.0)], "g string, t double"))
    got = {r["g"]: r["run"] for r in relational.running_total_desc(totals, "t", "run", 4).collect()}
    pdf = totals.toPandas()
    for _, row in pdf.iterrows():
        assert math.isclose(got[row["g"]], pdf.loc[pdf["t"] >= row["t"], "t"].sum())
    assert got["tie1"] == got["tie2"]


def test_row_positions_match_a_sort(spark):
    df, rows = random_frame(spark)
    got = relational.row_positions(df.repartition(5), [F.desc("v"), F.asc("id")]).collect()
    expected = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert [r["id"] for r in sorted(got, key=lambda r: r["position"])] == [r[0] for r in expected]
    assert sorted(r["position"] for r in got) == list(range(1, len(rows) + 1))


def test_top_n_per_group(spark):
    df, rows = random_frame(spark)
    got = relational.top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, "rk").collect()
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))[:3]
        assert [r["id"] for r in sorted((r for r in got if r["g"] == g), key=lambda r: r["rk"])] == [
            r[0] for r in members]


def test_sample_and_split_ignore_partitioning(spark):
    df, rows = random_frame(spark)
    a = relational.sample_n(df, 50, 42, "id").collect()
    b = relational.sample_n(df.repartition(7), 50, 42, "id").collect()
    assert len(a) == 50 and {r["id"] for r in a} == {r["id"] for r in b}
    assert len(relational.sample_n(df, 10_000, 42, "id").collect()) == len(rows)
    s1 = {r["id"]: r["split"] for r in relational.hash_split(df, 0.2, 42, "id").collect()}
    s2 = {r["id"]: r["split"] for r in relational.hash_split(df.repartition(3), 0.2, 42, "id").collect()}
    assert s1 == s2
    share = sum(v == "test" for v in s1.values()) / len(s1)
    assert abs(share - 0.2) <= 0.005 + 3 * math.sqrt(0.16 / len(s1))


def test_value_counts(spark):
    df, rows = random_frame(spark)
    counts = relational.value_counts(df, "g", "n", 2).collect()
    expected = pd.Series([r[1] for r in rows if r[1] is not None]).value_counts()
    expected = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    assert [(r["g"], r["n"]) for r in counts] == expected


def test_content_tag_follows_rows_not_their_order(spark):
    df, _ = random_frame(spark)
    tag = relational.content_tag(df)
    assert relational.content_tag(df.repartition(5)) == tag
    assert relational.content_tag(df.limit(3)) != tag and relational.content_tag(df.union(df)) != tag


def test_column_operators(spark):
    df, rows = random_frame(spark)
    renamed = relational.project(df, ["id", "v"], ["key", "value"])
    assert renamed.columns == ["key", "value"] and renamed.count() == len(rows)
    assert relational.project(df, ["v"]).columns == ["v"]
    assert relational.drop_missing(df, ["g", "x"]).count() == sum(r[1] is not None and r[3] is not None for r in rows)
    filled = relational.fill_defaults(df, {"g": " none ", "new": 3}, strip_text=True).collect()
    assert [r["g"] for r in filled] == [r[1] or "none" for r in rows] and {r["new"] for r in filled} == {3}
    pages = [r["id"] for r in relational.page(df.repartition(3), 10, 20, ["id"]).collect()]
    assert pages == list(range(20, 30))


def test_impute_fills_with_whole_column_statistics(spark):
    df, rows = random_frame(spark)
    known = [r[3] for r in rows if r[3] is not None]
    for method, want in (("median", np.median(known)), ("mean", np.mean(known))):
        got = {r["id"]: r["x"] for r in relational.impute(df, {"x": method}).collect()}
        assert all(math.isclose(got[r[0]], want if r[3] is None else r[3]) for r in rows)
    nothing = df.where("x is null")
    assert {r["x"] for r in relational.impute(nothing, {"x": "mean"}, {"x": 7.0}).collect()} == {7.0}


def test_group_summary_distinct_values_and_largest_keys(spark):
    df, rows = random_frame(spark)
    sizes = pd.Series([r[1] for r in rows]).value_counts(dropna=False)
    groups = relational.group_summary(df, ["g"], [F.count(F.lit(1)).alias("n")], having=F.col("n") > 1)
    assert {r["g"]: r["n"] for r in groups.collect()} == {k if isinstance(k, str) else None: n for k, n in sizes.items()}
    assert relational.group_summary(df, ["g"], [F.count("*").alias("n")], keep_null_keys=False).count() == 3
    values = relational.distinct_values(df.withColumn("h", F.lit("b")), ["g", "h"], exclude=["a"])
    assert [tuple(r) for r in values.collect()] == [("g", "b", 1), ("g", "c", 2), ("h", "b", 1)]
    table = spark.createDataFrame([("b", 5, None), ("a", 5, None), ("c", 1, 2)], "k string, v long, w long")
    largest = {"most": F.sum("v"), "rare": F.sum("w")}
    assert tuple(relational.argmax_keys(table, "k", largest).first()) == ("a", "c")
    assert tuple(relational.argmax_keys(table.where("false"), "k", largest).first()) == ("N/A", "N/A")


def test_describe_skew_and_correlation_match_pandas(spark):
    df, rows = random_frame(spark)
    pdf = df.toPandas()
    desc = {r["variable"]: r for r in stats.describe_numeric(df, ["v", "x"]).collect()}
    for c in ["v", "x"]:
        s = pdf[c].dropna()
        assert desc[c]["n"] == len(s)
        assert math.isclose(desc[c]["std"], s.std(), rel_tol=1e-9)
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert math.isclose(desc[c][name], s.quantile(q), rel_tol=1e-12)
    skew = stats.sample_skewness(df, "v").first()
    assert math.isclose(skew["skewness"], pdf["v"].skew(), rel_tol=1e-9)
    corr = {(r["var_a"], r["var_b"]): r["r"] for r in stats.correlation_matrix(df, ["v", "x"]).collect()}
    assert math.isclose(corr[("v", "x")], pdf[["v", "x"]].corr().loc["v", "x"], rel_tol=1e-9)
    assert corr[("v", "x")] == corr[("x", "v")] and corr[("v", "v")] == 1.0
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert {r["r"] for r in stats.correlation_matrix(const, ["a", "b"]).collect()
            if r["var_a"] != r["var_b"]} == {None}


def test_constant_skewness_is_zero(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (2.0,)], "v double")
    assert stats.sample_skewness(df, "v").first()["skewness"] == 0.0
    assert stats.sample_skewness(df.limit(2), "v").first()["skewness"] is None


def test_welch_p_value_matches_t_tables():
    t = pd.Series([2.228138851986274, 1.959963984540054, 0.0, 12.706204736174698])
    dof = pd.Series([10.0, 1e7, 5.0, 1.0])
    p = stats.student_t_two_sided_p(t, dof)
    assert np.allclose(p, [0.05, 0.05, 1.0, 0.05], atol=1e-6)


def test_histogram_and_kde(spark):
    df, rows = random_frame(spark)
    hist = stats.histogram(df, "v", 20).orderBy("bin_no").collect()
    values = [r[2] for r in rows]
    counts, edges = np.histogram(values, bins=20)
    assert [r["row_count"] for r in hist] == counts.tolist()
    assert np.allclose([r["bin_low"] for r in hist], edges[:-1])
    assert hist[-1]["bin_high"] == max(values)
    one = stats.histogram(spark.createDataFrame([(5.0,)], "v double"), "v", 4).collect()
    assert sum(r["row_count"] for r in one) == 1 and len(one) == 4
    curves = stats.kde_curves(df, "x", "g", 200).toPandas()
    for _, curve in curves.groupby("group"):
        curve = curve.sort_values("point_no")
        assert len(curve) == 200
        assert abs(np.trapezoid(curve["density"], curve["x"]) - 1.0) < 0.01


def test_box_stats_whiskers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("g", v) for v in values], "k string, v double")
    row = stats.box_stats(df, "v", "k").first()
    q1, q3 = np.percentile(values, [25, 75])
    assert (row["q1"], row["q3"]) == (q1, q3)
    assert row["upper_whisker"] == 4.0 and row["lower_whisker"] == 1.0 and row["outliers"] == 1
