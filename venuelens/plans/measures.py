"""The seven business-intelligence measures.

Each measure is a reusable aggregate ``Column``; ``measures`` evaluates them
in one pass, optionally per group (``by``) and after a filter (``where``), as
a report's filter context would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.operators.relational import conditional_pct


def total_restaurants() -> Column:
    return F.count(F.lit(1)).alias("total_restaurants")


def average_cost_for_two() -> Column:
    return F.avg("clean_cost").alias("average_cost_for_two")


def total_review_votes() -> Column:
    return F.sum("votes").cast("long").alias("total_review_votes")


def mean_rating() -> Column:
    return F.avg("clean_rate").alias("mean_rating")


def delivery_penetration_pct() -> Column:
    """Percent of rows whose online-ordering answer lower-cased is ``yes``;
    0 for no rows."""
    return conditional_pct(F.lower(F.col("online_order")) == "yes").alias(
        "delivery_penetration_pct")


def reservation_adoption_pct() -> Column:
    return conditional_pct(F.lower(F.col("book_table")) == "yes").alias(
        "reservation_adoption_pct")


def high_traction_venues(threshold: int = 500) -> Column:
    """Rows with at least ``threshold`` votes."""
    return F.count_if(F.col("votes") >= threshold).cast("long").alias("high_traction_venues")


MEASURES = (total_restaurants, average_cost_for_two, total_review_votes, mean_rating,
            delivery_penetration_pct, reservation_adoption_pct, high_traction_venues)
MEASURE_NAMES = [m.__name__ for m in MEASURES]


def measures(df: DataFrame, by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    rows = df.where(where) if where is not None else df
    aggs = [m() for m in MEASURES]
    if by:
        return rows.groupBy(*by).agg(*aggs).orderBy(*by)
    return rows.agg(*aggs)
