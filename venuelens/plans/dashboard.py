"""Dashboard views over the materialised dashboard profile.

The medians and the Bayesian prior are computed once over all cleaned rows
(``plans.cleaning.clean_dashboard``); each view then applies the facets and
one aggregate.  Views never re-clean the raw table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions import round_half_even, strip
from venuelens.sources.store import publish
from venuelens.operators.relational import (
    argmax_keys, conditional_pct, distinct_values, first_per_key, group_summary, page, project,
    row_positions, top_k, value_counts)


@dataclass(frozen=True)
class Facets:
    """The five dashboard filters.  An empty list or ``'All'`` disables one;
    a missing rating counts as 0 against ``min_rating``."""
    locations: Sequence[str] = ()
    tiers: Sequence[str] = ()
    online: str = "All"
    booking: str = "All"
    min_rating: float = 1.0


DEFAULT_FACETS = Facets()

# Relabelled columns of the listing grid, its export and the comparison.
GRID_LABELS = [
    ("name", "Restaurant"), ("location", "Locality"), ("clean_rate", "Rating"),
    ("votes", "Votes"), ("clean_cost", "Cost"), ("cuisines", "Cuisines"),
    ("online_order", "Delivery"), ("book_table", "Booking"),
]
PAGE_SIZE = 15


def facet_filter(df: DataFrame, facets: Facets = DEFAULT_FACETS) -> DataFrame:
    cond = F.coalesce(F.col("clean_rate"), F.lit(0.0)) >= facets.min_rating
    if facets.locations:
        cond = cond & F.col("location").isin(list(facets.locations))
    if facets.tiers:
        cond = cond & F.col("price_tier").isin(list(facets.tiers))
    if facets.online != "All":
        cond = cond & (F.col("online_order") == facets.online)
    if facets.booking != "All":
        cond = cond & (F.col("book_table") == facets.booking)
    return df.where(cond)


def grid_columns(df: DataFrame) -> DataFrame:
    return project(df, *zip(*GRID_LABELS))


def overview_kpis(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("active_venues"),
        F.avg("clean_rate").alias("mean_rating"),
        F.avg("clean_cost").alias("mean_cost"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("total_votes"),
        conditional_pct(F.col("online_order") == "Yes").alias("delivery_pct"))


def facet_cube(rows: DataFrame) -> DataFrame:
    """``overview_kpis`` of every facet selection that some listing passes; null stands
    for all values of a facet.

    Listings are summed once per combination of their own choices and the highest
    rating bound they pass.  Only these sums are repeated for the selections they
    belong to."""
    bounds = F.array(*[F.lit(tenths / 10) for tenths in range(10, 51)])
    answer = lambda c: F.when(F.col(c).isin("Yes", "No"), F.col(c))
    choices = {"location": F.when(F.col("location") != "Unknown", F.col("location")), "price_tier": F.col("price_tier"),
               "online_order": answer("online_order"), "book_table": answer("book_table")}
    own = rows.select(
        *[c.alias(name) for name, c in choices.items()], "clean_rate", "clean_cost", "votes",
        (F.col("online_order") == "Yes").alias("delivers"),
        F.size(F.filter(bounds, lambda b: b <= F.col("clean_rate"))).alias("passed")).where("passed > 0")
    sums = own.groupBy(*choices, "passed").agg(
        F.count(F.lit(1)).alias("active_venues"), F.sum("clean_rate").alias("ratings"), F.sum("clean_cost").alias("costs"),
        F.count("clean_cost").alias("priced"), F.sum("votes").alias("total_votes"), F.count_if("delivers").alias("delivering"))
    totals = ["active_venues", "ratings", "costs", "priced", "total_votes", "delivering"]
    for name in choices:  # each sum counts for its own value and for all values
        both = F.array_distinct(F.array(F.col(name), F.lit(None).cast("string")))
        sums = sums.withColumn(name, F.explode(both))
    sums = sums.groupBy(*choices, "passed").agg(*[F.sum(c).alias(c) for c in totals])
    tenths = F.explode(F.sequence(F.lit(10), F.col("passed") + 9))
    cube = sums.withColumn("tenths", tenths).groupBy(*choices, "tenths").agg(*[F.sum(c).alias(c) for c in totals])
    return cube.select(
        *choices, (F.col("tenths") / F.lit(10)).cast("decimal(2,1)").alias("min_rating"), "active_venues",
        (F.col("ratings") / F.col("active_venues")).alias("mean_rating"),
        F.try_divide("costs", "priced").alias("mean_cost"), F.col("total_votes").cast("long").alias("total_votes"),
        (F.col("delivering") * 100.0 / F.col("active_venues")).alias("delivery_pct"))


def overview_insights(rows: DataFrame) -> DataFrame:
    return argmax_keys(rows, "location", {"top_vote_location": F.sum("votes"),
                                          "highest_cost_location": F.avg("clean_cost")})


def locality_hubs(rows: DataFrame, min_venues: int = 5, k: int = 15) -> DataFrame:
    groups = group_summary(
        rows, ["location"],
        [F.count("name").alias("total_venues"),
         round_half_even(F.avg("clean_rate"), 2).alias("avg_rating"),
         round_half_even(F.avg("clean_cost"), 2).alias("avg_cost"),
         F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("total_votes")],
        having=F.col("total_venues") >= min_venues)
    return top_k(groups, [F.desc("total_venues"), F.asc("location")], k)


def cuisine_dynamics(rows: DataFrame, k: int = 15) -> DataFrame:
    """Cuisine mentions, splitting on comma-space; blanks dropped, repeats
    counted."""
    pieces = (rows.select(F.explode(F.transform(F.split("cuisines", ", ", -1), strip))
                          .alias("cuisine"))
              .where(F.col("cuisine") != ""))
    return value_counts(pieces, "cuisine", "venues", k)


def rating_reliability(rows: DataFrame, n: int = 800) -> DataFrame:
    complete = rows.where(F.col("clean_rate").isNotNull() & F.col("votes").isNotNull()
                          & F.col("name").isNotNull())
    return page(complete.select("listing_id", "clean_rate", "votes", "name"), n)


def pricing_economics(rows: DataFrame) -> DataFrame:
    tiers = rows.groupBy("price_tier").agg(
        F.count("name").alias("venues"), F.count(F.lit(1)).alias("_rows"),
        round_half_even(F.avg("clean_cost"), 2).alias("mean_cost"),
        round_half_even(F.avg("clean_rate"), 2).alias("mean_rating"))
    total = tiers.agg(F.sum("_rows").alias("_total"))
    return (tiers.crossJoin(F.broadcast(total))
            .select("price_tier", "venues",
                    round_half_even(F.col("_rows") * 100.0 / F.col("_total"), 2).alias("share_pct"),
                    "mean_cost", "mean_rating")
            .orderBy("price_tier"))


# Labels of the ranking table.
RANKING_LABELS = [
    ("name", "Establishment"), ("location", "Locality"), ("clean_rate", "Raw Rating"),
    ("votes", "Reviews"), ("weighted_score", "Bayesian Index"), ("clean_cost", "Cost (2 Pax)"),
    ("cuisines", "Cuisines"),
]


def bayesian_rankings(rows: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` listings with the highest Bayesian weighted score (ties to
    the smaller listing id), numbers rounded to two places after ranking."""
    scored = rows.where(F.col("weighted_score").isNotNull())
    top = top_k(scored, [F.desc("weighted_score"), F.asc("listing_id")], k)
    ranked = row_number_small(top, [F.desc("weighted_score"), F.asc("listing_id")], "rank_no")
    rounded = {"clean_rate", "weighted_score", "clean_cost"}
    return ranked.select(
        F.col("rank_no").cast("int").alias("rank_no"), "listing_id",
        *[(round_half_even(c, 2) if c in rounded else F.col(c)).alias(label)
          for c, label in RANKING_LABELS]).orderBy("rank_no")


def row_number_small(df: DataFrame, order, name: str) -> DataFrame:
    """Number the rows of an already-cut small table (a top-k result) in
    ``order``; the table is bounded by its cut, so one task numbers it."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def explore_listings(df: DataFrame, facets: Facets, page_size: int = PAGE_SIZE,
                     sort_by: str = "votes", descending: bool = True) -> DataFrame:
    """The whole faceted table in the grid's labels, numbered into pages.  Rows
    are sorted by ``sort_by`` (missing values last), then by listing id."""
    rows = facet_filter(df, facets)
    first = F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by)
    numbered = row_positions(rows, [first, F.asc("listing_id")], "position")
    return (numbered.select(
        "position", F.ceil(F.col("position") / page_size).cast("long").alias("page_no"),
        "listing_id", *[F.col(c).alias(label) for c, label in GRID_LABELS])
        .orderBy("position"))


def search_listings(df: DataFrame, contains: dict[str, str] | None = None,
                    between: dict[str, tuple[float | None, float | None]] | None = None,
                    sort: Sequence[tuple[str, bool]] = ()) -> DataFrame:
    """The rows that pass all of the caller's filters, numbered in the caller's order.

    Columns go by the grid's labels.  ``contains`` looks for a text, case ignored;
    ``between`` sets inclusive bounds, either of which may be None.  ``sort`` lists
    columns with whether they ascend; missing values come last, ties go to the
    smaller listing id.  A missing value passes no filter on its column."""
    columns = {label: F.col(c) for c, label in GRID_LABELS}
    rows = df
    for label, text in (contains or {}).items():
        rows = rows.where(F.lower(columns[label]).contains(text.lower()))
    for label, (low, high) in (between or {}).items():
        rows = rows.where(columns[label].isNotNull())
        for bound, passes in ((low, columns[label].__ge__), (high, columns[label].__le__)):
            rows = rows if bound is None else rows.where(passes(bound))
    order = [columns[label].asc_nulls_last() if up else columns[label].desc_nulls_last() for label, up in sort]
    return row_positions(rows, [*order, F.asc("listing_id")], "position").select(
        "position", "listing_id", *[F.col(c).alias(label) for c, label in GRID_LABELS])


def compare_restaurants(rows: DataFrame, names: DataFrame | Sequence[str]) -> DataFrame:
    """One representative row (smallest listing id) per chosen name.

    ``names`` is a list of names or a one-column ``DataFrame`` of them.
    """
    if isinstance(names, DataFrame):
        chosen = rows.join(F.broadcast(names.select(F.col(names.columns[0]).alias("name"))),
                           "name", "left_semi")
    else:
        chosen = rows.where(F.col("name").isin(list(names)))
    first = first_per_key(chosen.select("listing_id", *[c for c, _ in GRID_LABELS]),
                          ["name"], "listing_id")
    return first.select("listing_id", *[F.col(c).alias(label) for c, label in GRID_LABELS])


def most_listed_names(rows: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` names with most rows, ties to the smaller name."""
    return value_counts(rows, "name", "_n", k).select("name")


def export_filtered_listings(df: DataFrame, path: str, facets: Facets = DEFAULT_FACETS) -> str:
    """Write every faceted row as a headered UTF-8 CSV folder, published as a
    new version under ``path``; return the folder written.

    Values are written unchanged: white space is kept, fields with commas,
    quotes or line breaks are quoted.
    """
    rows = grid_columns(facet_filter(df, facets))
    return publish(rows, path, "csv", header=True, encoding="UTF-8", quote='"', escape='"',
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


EXPORT_SCHEMA = ("Restaurant string, Locality string, Rating double, Votes long, Cost double, "
                 "Cuisines string, Delivery string, Booking string")


def read_export(spark, path: str) -> DataFrame:
    """Read an export back with the options it was written with.

    Null is written as nothing and empty text as a pair of quotes.  A null
    marker that no text holds keeps the two apart."""
    return (spark.read.schema(EXPORT_SCHEMA)
            .option("header", True).option("encoding", "UTF-8").option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("nullValue", "\0")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def facet_domains(df: DataFrame) -> DataFrame:
    """The values each facet offers, numbered in binary text order."""
    return distinct_values(df, ["location", "price_tier"], "facet", exclude=["Unknown"])


def form_domains(df: DataFrame) -> DataFrame:
    """The choices of the vote-prediction form: every locality, format and
    service category present, numbered in binary text order."""
    return distinct_values(df, ["location", "rest_type", "listed_in_type"])


def rating_box_by_booking(rows: DataFrame) -> DataFrame:
    from venuelens.operators.stats import box_stats
    return box_stats(rows, "clean_rate", "book_table")


def top_localities(rows: DataFrame, k: int = 10) -> DataFrame:
    return top_k(rows.groupBy("location").agg(F.count(F.lit(1)).alias("venues")),
                 [F.desc("venues"), F.asc("location")], k)
