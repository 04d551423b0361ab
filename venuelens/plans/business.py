"""The twenty business queries over the raw listings table.

They run on raw rows: no deduplication or imputation, duplicates counted,
null group keys kept as their own group unless a query filters them.  Means
are exact decimal means rounded half away from zero (``avg_half_up``), and
every ordered cut ends in a tie-breaker so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions import (
    avg_half_up, parse_cost, parse_cost_decimal, parse_rating_prefix, parse_rating_suffix,
    price_tier)
from venuelens.operators.relational import running_total_desc, top_k, top_n_per_group



def _rate() -> Column:
    return F.col("rate")


def _cost() -> Column:
    return F.col("approx_cost_for_two")


def _votes() -> Column:
    return F.col("votes")


def is_rated() -> Column:
    """A usable SQL rating text: present, without ``NEW`` and without a dash."""
    return _rate().isNotNull() & ~_rate().contains("NEW") & ~_rate().contains("-")


def pct_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero, by exact integer
    arithmetic on non-negative counts; null when ``whole`` is 0."""
    scale = 10 ** digits
    num = part.cast("long") * (200 * scale) + whole.cast("long")
    den = whole.cast("long") * 2
    quotient = (num - num % den) / den
    return F.when(whole > 0, quotient / float(scale))


def _prefix_decimal() -> Column:
    return parse_rating_prefix("rate", "decimal(24,6)")


def total_records(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("total_raw_records"))


def unrated_outlets(raw: DataFrame) -> DataFrame:
    unrated = _rate().isNull() | _rate().contains("NEW") | _rate().contains("-")
    return raw.agg(F.count_if(unrated).alias("unrated_or_new_outlets"))


def _answer_share(raw: DataFrame, key: str) -> DataFrame:
    counts = raw.groupBy(key).agg(F.count(F.lit(1)).alias("outlet_count"))
    total = counts.agg(F.sum("outlet_count").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select(key, "outlet_count",
                    pct_half_up(F.col("outlet_count"), F.col("_total")).alias("percentage_share")))


def online_order_share(raw: DataFrame) -> DataFrame:
    return _answer_share(raw, "online_order")


def table_booking_share(raw: DataFrame) -> DataFrame:
    return _answer_share(raw, "book_table")


def outlets_by_location(raw: DataFrame) -> DataFrame:
    counts = (raw.where(F.col("location").isNotNull()).groupBy("location")
              .agg(F.count(F.lit(1)).alias("total_outlets")))
    return counts.orderBy(F.desc("total_outlets"), F.asc("location"))


def cost_by_rest_type(raw: DataFrame) -> DataFrame:
    groups = (raw.where(_cost().isNotNull()).groupBy("rest_type")
              .agg(F.count(F.lit(1)).alias("outlet_count"),
                   avg_half_up(parse_cost_decimal(_cost())).alias("avg_cost_for_two"))
              .where(F.col("outlet_count") > 50))
    return groups.orderBy(F.desc_nulls_last("avg_cost_for_two"), F.asc_nulls_last("rest_type"))


def rating_by_pricing_tier(raw: DataFrame) -> DataFrame:
    rows = raw.where(_cost().isNotNull() & is_rated())
    tiers = (rows.groupBy(price_tier(parse_cost(_cost()), "sql").alias("pricing_tier"))
             .agg(F.count(F.lit(1)).alias("total_outlets"),
                  avg_half_up(parse_rating_suffix("rate", "decimal(24,6)"))
                  .alias("avg_segment_rating")))
    return tiers.orderBy(F.desc_nulls_last("avg_segment_rating"), F.asc("pricing_tier"))


def cost_by_online_order(raw: DataFrame) -> DataFrame:
    return (raw.where(_cost().isNotNull()).groupBy("online_order")
            .agg(avg_half_up(parse_cost_decimal(_cost())).alias("avg_meal_cost"))
            .orderBy(F.desc_nulls_last("avg_meal_cost"), F.asc_nulls_last("online_order")))


def priciest_locations(raw: DataFrame, k: int = 10) -> DataFrame:
    groups = (raw.where(_cost().isNotNull()).groupBy("location")
              .agg(avg_half_up(parse_cost_decimal(_cost())).alias("avg_cost")))
    return top_k(groups, [F.desc_nulls_last("avg_cost"), F.asc_nulls_last("location")], k)


def cost_by_service_type(raw: DataFrame) -> DataFrame:
    groups = (raw.where(_cost().isNotNull())
              .groupBy(F.col("listed_in_type").alias("service_category"))
              .agg(F.count(F.lit(1)).alias("total_listings"),
                   avg_half_up(parse_cost_decimal(_cost())).alias("avg_cost")))
    return groups.orderBy(F.desc_nulls_last("avg_cost"), F.asc_nulls_last("service_category"))


def most_voted(raw: DataFrame, k: int = 10) -> DataFrame:
    rows = raw.where(_votes().isNotNull() & _rate().isNotNull() & ~_rate().contains("NEW"))
    return (top_k(rows, [F.desc("votes"), F.asc("listing_id")], k)
            .select("name", "location", "votes", "rate", "approx_cost_for_two"))


def market_leaders(raw: DataFrame) -> DataFrame:
    rating = parse_rating_prefix("rate")
    rows = raw.where(_rate().isNotNull() & ~_rate().contains("NEW") & (rating >= 4.5) & (_votes() > 500))
    return (rows.orderBy(F.desc("votes"), F.asc("listing_id"))
            .select("name", "location", "rate", "votes", "cuisines"))


def votes_by_location(raw: DataFrame, k: int = 10) -> DataFrame:
    groups = (raw.where(_votes().isNotNull()).groupBy("location")
              .agg(F.sum("votes").cast("long").alias("total_locality_votes"),
                   F.count("name").alias("total_restaurants")))
    return top_k(groups, [F.desc("total_locality_votes"), F.asc_nulls_last("location")], k)


def best_cuisine_combos(raw: DataFrame, k: int = 10) -> DataFrame:
    groups = (raw.where(is_rated() & F.col("cuisines").isNotNull()).groupBy("cuisines")
              .agg(F.count(F.lit(1)).alias("restaurant_count"),
                   avg_half_up(_prefix_decimal()).alias("avg_cuisine_rating"))
              .where(F.col("restaurant_count") > 30))
    return top_k(groups, [F.desc_nulls_last("avg_cuisine_rating"), F.asc("cuisines")], k)


def booking_impact(raw: DataFrame) -> DataFrame:
    return (raw.where(is_rated() & _votes().isNotNull()).groupBy("book_table")
            .agg(avg_half_up(_prefix_decimal()).alias("avg_rating"),
                 F.sum("votes").cast("long").alias("total_votes_received"))
            .orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_last("book_table")))


def churn_risk(raw: DataFrame, k: int = 15) -> DataFrame:
    rows = (raw.where(is_rated()).withColumn("clean_rating", parse_rating_prefix("rate"))
            .where(F.col("clean_rating") < 3.5))
    return (top_k(rows, [F.asc("clean_rating"), F.asc("listing_id")], k)
            .select("name", "location", "clean_rating", "cuisines"))


def top_voted_per_location(raw: DataFrame, n: int = 3) -> DataFrame:
    rows = raw.where(_votes().isNotNull() & F.col("location").isNotNull() & is_rated())
    ranked = top_n_per_group(rows, ["location"], [F.desc("votes"), F.asc("listing_id")], n,
                             "vote_rank")
    return (ranked.select("name", "location", F.col("votes").alias("total_votes"), "rate",
                          F.col("vote_rank").cast("int").alias("vote_rank"))
            .orderBy("location", "vote_rank"))


def running_votes(raw: DataFrame) -> DataFrame:
    totals = (raw.where(_votes().isNotNull() & F.col("location").isNotNull())
              .groupBy("location").agg(F.sum("votes").cast("long").alias("locality_votes")))
    return (running_total_desc(totals, "locality_votes", "running_total_votes")
            .select("location", "locality_votes", "running_total_votes")
            .orderBy(F.desc("locality_votes"), F.asc("location")))


def chain_dominance(raw: DataFrame, k: int = 10) -> DataFrame:
    groups = (raw.where(is_rated() & _votes().isNotNull())
              .groupBy(F.col("name").alias("brand_name"))
              .agg(F.count(F.lit(1)).alias("total_outlets"),
                   avg_half_up(_prefix_decimal()).alias("avg_brand_rating"),
                   F.sum("votes").cast("long").alias("cumulative_brand_votes"))
              .where(F.col("total_outlets") > 5))
    return top_k(groups, [F.desc("total_outlets"), F.asc_nulls_last("brand_name")], k)


def executive_summary(raw: DataFrame) -> DataFrame:
    rows = raw.where(is_rated() & _cost().isNotNull() & ~_cost().contains("-"))
    keys = [F.col("listed_in_type").alias("service_type"), "online_order", "book_table"]
    groups = (rows.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("total_outlets"),
                   avg_half_up(parse_cost_decimal(_cost())).alias("average_cost"),
                   avg_half_up(_prefix_decimal()).alias("average_rating")))
    return groups.orderBy(F.desc_nulls_last("average_rating"), F.asc_nulls_last("service_type"),
                          F.asc_nulls_last("online_order"), F.asc_nulls_last("book_table"))


# The twenty queries in the order of the analytics script.
BUSINESS_QUERIES = {
    "total_records": total_records,
    "unrated_outlets": unrated_outlets,
    "online_order_share": online_order_share,
    "table_booking_share": table_booking_share,
    "outlets_by_location": outlets_by_location,
    "cost_by_rest_type": cost_by_rest_type,
    "rating_by_pricing_tier": rating_by_pricing_tier,
    "cost_by_online_order": cost_by_online_order,
    "priciest_locations": priciest_locations,
    "cost_by_service_type": cost_by_service_type,
    "most_voted": most_voted,
    "market_leaders": market_leaders,
    "votes_by_location": votes_by_location,
    "best_cuisine_combos": best_cuisine_combos,
    "booking_impact": booking_impact,
    "churn_risk": churn_risk,
    "top_voted_per_location": top_voted_per_location,
    "running_votes": running_votes,
    "chain_dominance": chain_dominance,
    "executive_summary": executive_summary,
}
