"""Dated records of listings: their history, and each venue's snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions import parse_cost, parse_rating, yes_flag
from venuelens.sources.store import current_version, publish

ENTRY = ["url", "listed_in_type", "listed_in_city"]
WATCHED = ["rating", "votes", "cost", "is_online_order", "is_book_table"]
HISTORY_COLUMNS = ["listing_id", *ENTRY, "version_no", *WATCHED, "valid_from", "valid_to", "is_current"]


def dated_records(listings: DataFrame, dates: DataFrame) -> DataFrame:
    """Each record once, its fields typed, with the date of its delivery."""
    typed = listings.select(
        "listing_id", *ENTRY, parse_rating("rate").alias("rating"), "votes",
        parse_cost("approx_cost_for_two").alias("cost"), yes_flag("online_order").alias("is_online_order"),
        yes_flag("book_table").alias("is_book_table")).dropDuplicates(["listing_id"])
    return typed.join(dates.select("listing_id", "delivered_on"), "listing_id", "left")


def with_versions(records: DataFrame) -> DataFrame:
    """Records with the version they open, if any.

    An entry is a venue's page in one service category and zone.  Its last record
    of a day counts for that day, and opens a version unless all watched values
    equal those of the day before it in the entry's order."""
    entry = Window.partitionBy(*ENTRY)
    ordered = entry.orderBy("delivered_on")
    last = F.row_number().over(Window.partitionBy(*ENTRY, "delivered_on").orderBy(F.desc("listing_id"))) == 1
    values = F.struct(*WATCHED)
    marked = records.withColumn("counts", last).withColumn(
        "before", F.lag(values).over(Window.partitionBy(*ENTRY, "counts").orderBy("delivered_on")))
    opened = marked.withColumn("opens", F.col("counts") & ~values.eqNullSafe(F.col("before"))).drop("before", "counts")
    version = F.when(F.col("opens"), F.count_if("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    later = F.min(F.when(F.col("opens"), F.col("delivered_on"))).over(
        entry.orderBy(F.unix_date("delivered_on")).rangeBetween(1, Window.unboundedFollowing))
    return opened.withColumn("version_no", version.cast("int")).withColumn("valid_to", later)


def history_rows(records: DataFrame) -> DataFrame:
    """One row per version of each entry, the last one marked current."""
    return records.where("opens").select(
        "listing_id", *ENTRY, "version_no", *WATCHED, F.col("delivered_on").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current")).select(*HISTORY_COLUMNS)


def update_history(spark: SparkSession, base: str, records: DataFrame) -> DataFrame:
    """Merge dated records into the stored history below ``base``; return it.

    All records are kept with the version they open, in one table, so a late one
    can still split or join versions, and a run that stops half-way leaves the last
    table in place.  Records already known change nothing.  Those without url or
    date go to the quarantine table."""
    complete = F.col("url").isNotNull() & F.col("delivered_on").isNotNull()
    publish(records.where(~complete), f"{base}/quarantine")
    fresh, stored = records.where(complete), current_version(spark, f"{base}/records")
    if stored:
        known = spark.read.parquet(stored)
        fresh = fresh.join(known.select("listing_id"), "listing_id", "left_anti")
        if fresh.isEmpty():
            return history_rows(known)
        fresh = known.select(*fresh.columns).unionByName(fresh)
    return history_rows(spark.read.parquet(publish(with_versions(fresh), f"{base}/records")))


def listing_snapshots_by_venue(records: DataFrame) -> DataFrame:
    """One row per venue page with all its records in order of delivery, and how its
    rating changed between the first and the last dated one."""
    entry = F.struct("delivered_on", "listing_id", "listed_in_type", "listed_in_city", "rating", "votes")
    venues = records.where("url is not null").groupBy("url").agg(
        F.array_sort(F.collect_list(entry)).alias("entries"),
        F.count_distinct("listed_in_type").cast("int").alias("service_types"),
        F.count_distinct("listed_in_city").cast("int").alias("zones"))
    rated = F.filter("entries", lambda e: e["delivered_on"].isNotNull() & e["rating"].isNotNull())
    return venues.withColumn("rated", rated).select(
        "url", F.size("entries").alias("snapshot_count"), "service_types", "zones",
        F.get("rated", F.lit(0))["rating"].alias("first_rating"),
        F.try_element_at("rated", F.lit(-1))["rating"].alias("last_rating"),
        F.when(F.size("rated") > 1, F.try_element_at("rated", F.lit(-1))["rating"] - F.get("rated", F.lit(0))["rating"])
        .alias("rating_change"),
        F.transform("entries", lambda e: F.struct(*[e[c].alias(c) for c in (
            "listing_id", "delivered_on", "listed_in_type", "listed_in_city", "rating", "votes")])).alias("snapshots"))
