"""Listings as a star schema for BI reports.

Stored below one folder: ``venue``, ``locality``, ``service`` and ``cuisine`` hold
each value once under a key; ``fact`` has a row per listing and
``listing_cuisine`` one per listing and cuisine.  Keys are numbers in order of
arrival.  A value keeps its key in every later load, so reports and extracts
that hold keys stay right.  One load at a time may run on a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions import cuisine_tokens, parse_cost, parse_rating, yes_flag
from venuelens.operators.relational import materialize, row_positions
from venuelens.sources.store import current_version, publish, read_current
from venuelens.sources.tables import empty_table

# Dimension and the listing column it describes.
DIMENSIONS = {"venue": "url", "locality": "location", "service": "listed_in_type"}
MEASURES = ["name", "votes", "rating", "cost", "is_online_order", "is_book_table"]


class MissingDimensionRow(ValueError):
    """A stored key that its dimension does not know."""


def grow_dimension(spark: SparkSession, base: str, values: DataFrame) -> DataFrame:
    """Give every new one of ``values`` (a column ``value``) the next free key and
    return the dimension; keys given before stay."""
    stored = current_version(spark, base)
    known = spark.read.parquet(stored) if stored else empty_table(spark, "key long, value string")
    fresh = row_positions(values.where("value is not null").distinct().join(known, "value", "left_anti"), ["value"])
    if stored and fresh.isEmpty():
        return known
    last = known.agg(F.coalesce(F.max("key"), F.lit(0)).alias("last"))
    added = fresh.crossJoin(F.broadcast(last)).select((F.col("last") + F.col("position")).alias("key"), "value")
    return spark.read.parquet(publish(known.unionByName(added), base))


def check_keys(rows: DataFrame, column: str, dimension: DataFrame) -> None:
    """Fail if ``column`` holds a key without a row in ``dimension``."""
    lost = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("key")).distinct().join(
        dimension, "key", "left_anti").limit(5).collect()
    if lost:
        raise MissingDimensionRow(f"{column} without a dimension row: {[r.key for r in lost]}")


def load_star_schema(listings: DataFrame, base: str) -> DataFrame:
    """Load listings into the star schema below ``base``; return it joined again."""
    spark = listings.sparkSession
    rows = materialize(listings.select(
        "listing_id", *DIMENSIONS.values(), "name", "votes", parse_rating("rate").alias("rating"),
        parse_cost("approx_cost_for_two").alias("cost"), yes_flag("online_order").alias("is_online_order"),
        yes_flag("book_table").alias("is_book_table"),
        F.array_distinct(cuisine_tokens("cuisines")).alias("cuisines")).dropDuplicates(["listing_id"]))
    fact = rows.drop("cuisines")
    for name, column in DIMENSIONS.items():
        keys = grow_dimension(spark, f"{base}/{name}", rows.select(F.col(column).alias("value")))
        fact = fact.join(keys.select(F.col("key").alias(f"{name}_key"), F.col("value").alias(column)), column, "left")
    publish(fact.select("listing_id", *[f"{name}_key" for name in DIMENSIONS], *MEASURES), f"{base}/fact")
    offers = rows.select("listing_id", F.explode("cuisines").alias("value"))
    cuisines = grow_dimension(spark, f"{base}/cuisine", offers.select("value"))
    publish(offers.join(cuisines, "value").select("listing_id", F.col("key").alias("cuisine_key")), f"{base}/listing_cuisine")
    return read_star_schema(spark, base)


def read_star_schema(spark: SparkSession, base: str) -> DataFrame:
    """The stored tables joined to one row per listing, after a check of all keys."""
    fact, bridge = read_current(spark, f"{base}/fact"), read_current(spark, f"{base}/listing_cuisine")
    cuisine = read_current(spark, f"{base}/cuisine")
    check_keys(bridge, "cuisine_key", cuisine)
    offers = bridge.join(cuisine, bridge.cuisine_key == cuisine.key).groupBy("listing_id").agg(
        F.array_sort(F.collect_list("value")).alias("cuisines"))
    for name, column in DIMENSIONS.items():
        dimension = read_current(spark, f"{base}/{name}")
        check_keys(fact, f"{name}_key", dimension)
        fact = fact.join(dimension.select(F.col("key").alias(f"{name}_key"), F.col("value").alias(column)),
                         f"{name}_key", "left")
    return fact.join(offers, "listing_id", "left").select(
        "listing_id", "url", "name", "location", "listed_in_type",
        F.coalesce("cuisines", F.array().cast("array<string>")).alias("cuisines"), "rating", "cost", "votes",
        "is_online_order", "is_book_table")
