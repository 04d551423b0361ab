"""Parsers, flags, bands and rounding on small literal inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuelens.functions import (
    coerce_count,
    avg_half_up, business_model, first_token, grade_band, menu_complexity, parse_cost,
    parse_rating, parse_rating_prefix, parse_rating_suffix, price_tier, rating_tier,
    round_half_even, scale_values, token_count, yes_flag)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values_of(spark, values, expr, dtype="string"):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(expr).collect()]


def test_rating_parsers(spark):
    texts = ["4.1/5", "4.1 /5", " 3.8/5 ", "NEW", "-", None, "4/5", "3./5", "inf/5", "NaN", "1_000", "+4.5/5"]
    assert values_of(spark, texts, parse_rating("v")) == [
        4.1, 4.1, 3.8, None, None, None, 4.0, 3.0, None, None, None, 4.5]
    assert values_of(spark, ["4.1/5", "4/5", "3.", "3./5", " 3.8/5", "-"], parse_rating_prefix("v")) == [
        4.1, None, 3.0, None, 3.0, None]
    assert values_of(spark, ["4.1/5", "4.1 /5", "3.9", "NEW"], parse_rating_suffix("v")) == [
        4.1, 4.1, 3.9, None]


def test_cost_parser(spark):
    assert values_of(spark, ["1,200", "1,200 ", " 800", "abc", None, "1e3", "2,50,000"],
                     parse_cost("v")) == [1200.0, 1200.0, 800.0, None, None, None, 250000.0]


def test_flags_and_tokens(spark):
    assert values_of(spark, ["Yes", " yes ", "no", None, "YES"], yes_flag("v")) == [1, 1, 0, 0, 1]
    assert values_of(spark, ["a, b", "a,", None, "", "a,,b"], token_count("v")) == [2, 2, 1, 1, 3]
    assert values_of(spark, ["a, b", "a,", None, " , ", "a,,b"],
                     token_count("v", drop_empty=True)) == [2, 1, 0, 0, 2]
    assert values_of(spark, ["Cafe, Bakery", " Bar ", None], first_token("v")) == ["Cafe", "Bar", None]


def test_bands_and_boundaries(spark):
    costs = [399.0, 400.0, 401.0, 800.0, 801.0, None]
    assert values_of(spark, costs, price_tier("v", "segment"), "double") == [
        "Budget (Under Rs 400)", "Budget (Under Rs 400)", "Mid-Range (Rs 401 to 800)",
        "Mid-Range (Rs 401 to 800)", "Premium (Above Rs 800)", "Premium (Above Rs 800)"]
    assert values_of(spark, costs, price_tier("v", "sql"), "double") == [
        "Budget Tier (< 400)", "Mid Tier (400-800)", "Mid Tier (400-800)", "Mid Tier (400-800)",
        "Premium Tier (> 800)", "Premium Tier (> 800)"]
    assert values_of(spark, costs[:5], price_tier("v", "dashboard"), "double") == [
        "Budget Friendly", "Budget Friendly", "Mid-Range", "Mid-Range", "Premium"]
    assert values_of(spark, [4.0, 3.99, 3.5, 3.49], rating_tier("v"), "double") == [
        "High Rated (4.0 to 5.0)", "Average (3.5 to 3.9)", "Average (3.5 to 3.9)",
        "Low Rated (Below 3.5)"]
    assert values_of(spark, [1, 2, 3, 4, 5], menu_complexity("v"), "int") == [
        "Focused (1-2)", "Focused (1-2)", "Standard (3-4)", "Standard (3-4)", "Extensive (5+)"]
    assert values_of(spark, [90, 89, 75, 60, 59, None], grade_band("v"), "int") == [
        "Grade A", "Grade B", "Grade B", "Grade C", "Needs Improvement", None]
    pairs = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0)], "o int, b int")
    assert [r[0] for r in pairs.select(business_model("o", "b")).collect()] == [
        "Hybrid Full-Service", "Delivery-First", "Premium Dine-in", "Traditional Offline"]


def test_rounding_rules(spark):
    values = [0.125, 8.345, 2.675, 0.135, 0.5]
    expected = [float(np.round(v, 2)) for v in values]
    assert values_of(spark, values, round_half_even("v", 2), "double") == expected
    assert values_of(spark, [85, 60, None], scale_values("v"), "int") == [89.25, 63.0, None]


@pytest.mark.parametrize("values,expected", [
    (["1.00", "1.01"], 1.01),                     # exact half goes away from zero
    (["3.00", "3.00", "3.01", "3.00"], 3.0),      # 3.0025 rounds down
    (["-1.00", "-1.01"], -1.01),
    (["4.1", "4.2", "4.2"], 4.17),
    ([None, None], None),
])
def test_avg_half_up_is_exact(spark, values, expected):
    df = one_column(spark, values).select(F.col("v").cast("decimal(24,6)").alias("v"))
    assert df.agg(avg_half_up("v")).first()[0] == expected


def test_counts_written_as_decimals(spark):
    texts = spark.createDataFrame([("775.0", 775.0), ("12.7", 12.7), ("-3.9", -3.9), (" 8 ", 0.0), ("x", None), ("1e3", float("nan")),
                                   ("9007199254740993", 1e15)], "text string, number double")
    found = texts.select(coerce_count("text"), coerce_count("number")).collect()
    assert [tuple(r) for r in found] == [(775, 775), (12, 12), (-3, -3), (8, 0), (0, 0), (0, 0), (9007199254740993, 10 ** 15)]
