"""Venues against their neighbours: competitors, gaps in supply, price elasticity.

A venue is one listing page (``url``), however often it is listed.  Only
``resolve_venues`` looks further, for venues whose page changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions import cuisine_tokens
from venuelens.functions.text import strip
from venuelens.operators.graph import linked_groups
from venuelens.operators.relational import first_per_key, materialize
from venuelens.plans.cleaning import clean_dashboard, clean_strict


def _cuisines(column: str) -> F.Column:
    return F.array_sort(F.array_distinct(cuisine_tokens(column, ",", drop_empty=True)))


def _venues(raw: DataFrame) -> DataFrame:
    pages = raw.where("url is not null").select("listing_id", "url").dropDuplicates(["listing_id"])
    first = first_per_key(clean_dashboard(raw).join(pages, "listing_id"), ["url"], "listing_id")
    return first.select("url", "location", F.lower(strip("name")).alias("name"), "clean_cost",
                        _cuisines("cuisines").alias("cuisines"))


PART = 3


def _parts(menu: str) -> F.Column:
    """All sets of up to ``PART`` cuisines of a menu, and the menu itself, in its order."""
    after = lambda place: F.slice(menu, place, F.size(menu))
    pairs = F.flatten(F.transform(menu, lambda a, i: F.transform(after(i + 2), lambda b: F.array(a, b))))
    triples = F.flatten(F.flatten(F.transform(menu, lambda a, i: F.transform(after(i + 2), lambda b, j: F.transform(
        after(i + j + 3), lambda c: F.array(a, b, c))))))
    whole = F.when(F.size(menu) > PART, F.array(F.col(menu))).otherwise(F.slice(F.array(F.col(menu)), 1, 0))
    return F.concat(F.transform(menu, lambda a: F.array(a)), pairs, triples, whole)


def _least_similarity(menus: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """A similarity that ``k`` venues of any names but one reach, for every menu that
    has so many.  It follows from counts alone: all menus of up to m cuisines that
    hold a part of a menu share at least this part with it."""
    parts = menus.select("location", "menu", F.size("cuisines").alias("size"), F.explode(_parts("cuisines")).alias("part"))
    others = parts.join(names, "menu").groupBy("location", "part", "size", "name").agg(F.sum("count").alias("n")).groupBy(
        "location", "part", "size").agg((F.sum("n") - F.max("n")).alias("others"))
    smaller = Window.partitionBy("location", "part").orderBy("size")
    enough = others.withColumn("found", F.sum("others").over(smaller)).where(F.col("found") >= k).groupBy(
        "location", "part").agg(F.min("size").alias("within"))
    common = F.size("part")
    return parts.join(enough, ["location", "part"]).groupBy("menu").agg(
        F.max(common / (F.col("size") + F.col("within") - common)).alias("least"))


def _menu_pairs(menus: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """For every menu of a locality (a set of cuisines) the menus to look at, with
    their similarity: all that hold one of the ``k`` most similar venues, whatever
    name is left out, and few others.

    A menu that is similar enough shares so many cuisines that both have a part of
    that size.  They meet at the first such part, so each pair comes up once."""
    seekers = menus.join(_least_similarity(menus, names, k), "menu", "left").withColumn("least", F.coalesce("least", F.lit(0.0)))
    shared = F.least(F.greatest(F.ceil(F.size("cuisines") * F.col("least") - 1e-9), F.lit(1)), F.lit(PART))
    seekers = seekers.withColumn("shared", shared).select("*", F.explode(F.filter(
        _parts("cuisines"), lambda p: F.size(p) == F.col("shared"))).alias("part"))
    index = menus.select("location", F.col("menu").alias("near"), F.col("cuisines").alias("offer"),
                         F.explode(_parts("cuisines")).alias("part"))
    common = F.array_intersect("cuisines", "offer")
    similarity = F.size(common) / (F.size("cuisines") + F.size("offer") - F.size(common))
    # Parts outgrow what the menus take on disk, so neither side may be gathered in one process.
    return seekers.join(index.hint("merge"), ["location", "part"]).where(
        (F.slice(common, 1, F.size("part")) == F.col("part")) & (similarity >= F.col("least"))).select(
        "menu", "near", similarity.alias("similarity"))


def closest_competitors(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar venues of every venue in its locality, by common
    cuisines, then cost, then page.

    Venues with the same cuisines and cost share a shelf, and have the same
    competitors but for those of their own name.  So shelves are compared, not
    venues, and each shelf passes on at most ``2 * k`` venues, ``k`` of a name: any
    venue finds ``k`` of other names among them.  The same holds for all shelves of one
    cost that are equally similar to a menu.  The work of a crowded locality is
    spread over its cuisines, menus and costs."""
    venues = materialize(_venues(raw).where(F.size("cuisines") > 0))
    menus = materialize(venues.select("location", "cuisines").distinct().withColumn("menu", F.monotonically_increasing_id()))
    venues = materialize(venues.join(menus, ["location", "cuisines"]).select("menu", "clean_cost", "name", "url"))

    def enough(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
        """The first ``2 * k`` rows of each key, at most ``k`` of a name."""
        of_name = rows.withColumn("nth", F.row_number().over(Window.partitionBy(*keys, "name").orderBy(*order))).where(
            F.col("nth") <= k)
        return of_name.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("nth") <= 2 * k).drop("nth")

    shelves = enough(venues, ["menu", "clean_cost"], ["url"]).select(
        F.col("menu").alias("near"), F.col("clean_cost").alias("cost"), "name", "url")
    names = venues.groupBy("menu", "name").count()
    offers = materialize(enough(_menu_pairs(menus, names, k).join(shelves, "near").drop("near"),
                                ["menu", "similarity", "cost"], ["url"]))
    place = ["menu", "clean_cost"]
    choices = venues.select(*place).distinct().join(offers, "menu").withColumn(
        "cost_difference", F.abs(F.col("clean_cost") - F.col("cost")))
    best = enough(choices, place, [F.desc("similarity"), "cost_difference", "url"]).select(
        *place, F.struct("name", "similarity", "cost_difference", F.col("url").alias("competitor_url")).alias("c"))
    own = venues.join(best, place).where(F.col("name") != F.col("c.name"))
    position = F.row_number().over(Window.partitionBy("url").orderBy(
        F.desc("c.similarity"), "c.cost_difference", "c.competitor_url"))
    return own.withColumn("position", position).where(F.col("position") <= k).select(
        "url", "position", "c.competitor_url", "c.similarity", "c.cost_difference")


def cuisine_gaps_by_location(raw: DataFrame) -> DataFrame:
    """Venues per cuisine in every locality against what the whole market would lead
    one to expect; combinations that no venue offers are rows too."""
    offers = raw.where("url is not null and location is not null").select(
        "url", "location", F.explode(cuisine_tokens("cuisines", ",", drop_empty=True)).alias("cuisine")).distinct()
    offers = materialize(offers)
    localities = offers.groupBy("location").agg(F.count_distinct("url").alias("location_venues"))
    share = F.count_distinct("url") / F.col("all_venues")
    totals = offers.agg(F.count_distinct("url").alias("all_venues"))
    cuisines = offers.crossJoin(F.broadcast(totals)).groupBy("cuisine", "all_venues").agg(share.alias("overall_share"))
    found = offers.groupBy("location", "cuisine").agg(F.count(F.lit(1)).alias("venues"))
    # The grid is the result: one row per locality and cuisine.
    return localities.crossJoin(cuisines).join(found, ["location", "cuisine"], "left").select(
        "location", "cuisine", F.coalesce("venues", F.lit(0)).alias("venues"), "location_venues", "overall_share",
        (F.col("location_venues") * F.col("overall_share")).alias("expected_venues")).withColumn(
        "supply_index", F.col("venues") / F.col("expected_venues"))


def price_elasticity_by_cuisine(raw: DataFrame) -> DataFrame:
    """Slope of log votes on log cost per cuisine, from sums that tasks merge."""
    rows = clean_strict(raw).where("clean_cost > 0 and votes >= 0").dropDuplicates(["listing_id"])
    x, y = F.log("clean_cost"), F.log1p("votes")
    varied = F.min("clean_cost") < F.max("clean_cost")
    return rows.select("clean_cost", "votes", F.explode(_cuisines("cuisines")).alias("cuisine")).groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("clean_cost").alias("mean_cost"),
        F.when(varied, F.regr_slope(y, x)).alias("elasticity"),
        F.when(varied & (F.min("votes") < F.max("votes")), F.regr_r2(y, x)).alias("r_squared"))


def resolve_venues(raw: DataFrame) -> DataFrame:
    """One venue id for all records of a venue: records with the same page, or the same
    name and also the same address or a phone number in common, and all that are
    connected through them."""
    bare = lambda c: F.lower(F.regexp_replace(c, r"(?U)\s+", ""))
    filled = lambda c: F.when(c != "", c)
    page = F.when(bare("url") != "", F.col("url"))
    numbers = F.transform(F.split("phone", r"[\r\n]+"), lambda n: F.regexp_replace(n, "[^0-9]", ""))
    records = materialize(raw.select(
        "listing_id", page.alias("page"), filled(bare("name")).alias("name"), filled(bare("address")).alias("address"),
        F.array_distinct(F.filter(numbers, lambda n: n != "")).alias("numbers")).dropDuplicates(["listing_id"]))
    tag = lambda kind, *parts: F.struct(F.lit(kind).alias("kind"), *[p.alias(f"p{k}") for k, p in enumerate(parts)])
    none = F.lit("")
    tags = F.concat(
        F.array(F.when(F.col("page").isNotNull(), tag("page", F.col("page"), none)),
                F.when(F.col("name").isNotNull() & F.col("address").isNotNull(), tag("address", F.col("name"), F.col("address")))),
        F.when(F.col("name").isNotNull() & F.col("numbers").isNotNull(), F.transform(
            "numbers", lambda n: tag("phone", F.col("name"), n))).otherwise(F.array()))
    tagged = records.select(F.col("listing_id").alias("id"), F.explode_outer(F.array_compact(tags)).alias("tag"))
    venue_of = linked_groups(tagged).select(F.col("id").alias("listing_id"), F.col("group_id").alias("venue_id"))
    found = materialize(records.select("listing_id", "page").join(venue_of, "listing_id"))
    sizes = found.groupBy("venue_id").agg(F.count(F.lit(1)).alias("venue_listings"), F.count_distinct("page").alias("venue_pages"))
    return found.join(sizes, "venue_id").select("listing_id", "venue_id", "venue_listings", "venue_pages")
