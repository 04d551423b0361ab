"""Assessment scores, candidate imputation and sales aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import grade_band, line_revenue, round_half_even, scale_values
from venuelens.operators.relational import share_of_total, with_global_stats
from venuelens.operators.stats import population_summary


def score_summary(scores: DataFrame) -> DataFrame:
    return population_summary(scores, "score")


def grade_bands(scores: DataFrame) -> DataFrame:
    return scores.select("student_id", "score", grade_band("score").alias("grade"))


def grade_distribution(scores: DataFrame) -> DataFrame:
    graded = grade_bands(scores).where(F.col("grade").isNotNull())
    return (share_of_total(graded, ["grade"], "students", "share_pct",
                           lambda c: round_half_even(c, 2))
            .orderBy("grade"))


def scaled_scores(scores: DataFrame, factor: float = 1.05) -> DataFrame:
    return scores.select("student_id", "score",
                         scale_values("score", factor, 2).alias("scaled_score"))


def candidate_imputation(candidates: DataFrame) -> DataFrame:
    """Missing ages get the median age, missing scores the mean score."""
    filled = with_global_stats(candidates, F.median("age").alias("_age_fill"),
                               F.avg("assessment_score").alias("_score_fill"))
    return filled.select(
        "candidate_id",
        F.coalesce("age", "_age_fill").cast("double").alias("age"),
        F.coalesce("assessment_score", "_score_fill").cast("double").alias("assessment_score"),
        "category")


def distinct_sales(sales: DataFrame) -> DataFrame:
    """Sales records with re-deliveries (same record id, same values)
    counted once, and their revenue."""
    return (sales.dropDuplicates(["record_id"])
            .withColumn("revenue", line_revenue("units_sold", "unit_price")))


def region_summary(sales: DataFrame) -> DataFrame:
    return (distinct_sales(sales).where(F.col("region").isNotNull()).groupBy("region")
            .agg(F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("total_units"),
                 F.avg("unit_price").alias("average_price"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"))
            .orderBy("region"))


def category_revenue(sales: DataFrame) -> DataFrame:
    return (distinct_sales(sales).groupBy("product_category")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"))
            .orderBy("product_category"))


def high_revenue_records(sales: DataFrame, threshold: float = 3500.0) -> DataFrame:
    return (distinct_sales(sales).where(F.col("revenue") > threshold)
            .select("record_id", "region", "product_category", "revenue")
            .orderBy("record_id"))
