"""The study reports over the exploratory, segmentation, market and strict
profiles.  Each takes the cleaned profile rows and returns one small table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import round_half_even, strip
from venuelens.functions.bands import PRICE_TIER_LABELS
from venuelens.operators.relational import (
    pivot_mean, share_of_total, top_k, value_counts)


def _votes_total(name: str = "total_votes"):
    return F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias(name)


# Exploratory profile --------------------------------------------------------

def service_kpis(eda: DataFrame) -> DataFrame:
    """Per raw online-ordering answer: named venues, mean and median cost,
    mean rating and total votes."""
    return (eda.where(F.col("online_order").isNotNull()).groupBy("online_order")
            .agg(F.count("name").alias("restaurant_count"),
                 F.avg("clean_cost").alias("avg_cost_for_two"),
                 F.median("clean_cost").alias("median_cost_for_two"),
                 F.avg("clean_rate").alias("avg_rating"),
                 _votes_total("total_engagement_votes"))
            .orderBy("online_order"))


def top_locations(eda: DataFrame, k: int = 10) -> DataFrame:
    return value_counts(eda, "location", "restaurant_count", k)


# Segmentation profile -------------------------------------------------------

def tier_summary(segment: DataFrame) -> DataFrame:
    return (segment.groupBy("price_tier")
            .agg(F.count("name").alias("outlet_count"),
                 F.avg("clean_rate").alias("avg_rating"),
                 F.avg("clean_cost").alias("avg_cost"),
                 _votes_total(),
                 round_half_even(F.avg("is_online_order") * 100, 2).alias("online_delivery_pct"))
            .orderBy("price_tier"))


def service_tier_pivot(segment: DataFrame) -> DataFrame:
    """Mean rating per service category (rows) and price tier (columns), to
    two places; a missing cell is null.  The tier list is fixed, so the
    pivot needs no extra job to find its columns."""
    return pivot_mean(segment, "listed_in_type", "price_tier", "clean_rate",
                      PRICE_TIER_LABELS["segment"], 2)


def tier_by_delivery(segment: DataFrame) -> DataFrame:
    return (segment.where(F.col("online_order").isNotNull())
            .groupBy("price_tier", "online_order")
            .agg(F.count(F.lit(1)).alias("outlet_count"))
            .orderBy("price_tier", "online_order"))


def busiest_locations(df: DataFrame, k: int, *measures) -> DataFrame:
    """The ``k`` localities with most rows (ties to the smaller name) and
    their measures, from one aggregate."""
    groups = df.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("_rows"), *measures)
    return top_k(groups, [F.desc("_rows"), F.asc("location")], k).drop("_rows")


def top_location_cost(segment: DataFrame, k: int = 10) -> DataFrame:
    return (busiest_locations(segment, k, F.avg("clean_cost").alias("avg_cost"))
            .orderBy(F.desc("avg_cost"), F.asc("location")))


# Market profile -------------------------------------------------------------

def delivery_penetration(market: DataFrame, k: int = 10) -> DataFrame:
    rate = round_half_even(F.avg("is_online_order") * 100, 1).alias("delivery_rate")
    return (busiest_locations(market, k, rate)
            .orderBy(F.desc("delivery_rate"), F.asc("location")))


def top_formats(market: DataFrame, k: int = 7) -> DataFrame:
    return value_counts(market, "primary_format", "format_count", k)


def business_model_mix(market: DataFrame) -> DataFrame:
    return (share_of_total(market, ["business_model"], "outlet_count", "share_pct",
                           lambda c: round_half_even(c, 1))
            .orderBy(F.desc("outlet_count"), F.asc("business_model")))


def density_vs_cost(market: DataFrame, k: int = 10) -> DataFrame:
    return (busiest_locations(market, k, F.count("name").alias("density"),
                              F.avg("clean_cost").alias("avg_cost"))
            .orderBy(F.desc("density"), F.asc("location")))


def top_cuisines(market: DataFrame, k: int = 10) -> DataFrame:
    """Mentions of each cuisine: every comma piece trimmed, empty pieces and
    repeats included."""
    pieces = (market.where(F.col("cuisines").isNotNull())
              .select(F.explode(F.transform(F.split("cuisines", ",", -1), strip)).alias("cuisine")))
    return value_counts(pieces, "cuisine", "mentions", k)


def top_brands(market: DataFrame, k: int = 8) -> DataFrame:
    return value_counts(market, "name", "outlets", k)


def ticket_by_model(market: DataFrame) -> DataFrame:
    return (market.groupBy("business_model").agg(F.avg("clean_cost").alias("avg_cost"))
            .orderBy(F.desc("avg_cost"), F.asc("business_model")))


# Strict profile -------------------------------------------------------------

def engagement_hubs(strict: DataFrame, k: int = 10) -> DataFrame:
    totals = (strict.where(F.col("location").isNotNull()).groupBy("location")
              .agg(F.sum("votes").alias("total_votes")))
    return top_k(totals, [F.desc("total_votes"), F.asc("location")], k)
