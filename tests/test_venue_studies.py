"""Histories, reviews and neighbour studies against plain Python over the same rows."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from venuelens import jobs
from venuelens.ml import backtest
from venuelens.plans import history, reviews, venues
from venuelens.sources.tables import read_table

GAP = " \t\r\n"
NUMBER = regex.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def once(spark, tables, name="listings"):
    return {r[0] if name == "listing_dates" else r.listing_id: r for r in read_table(spark, tables, name).collect()}


def number(text):
    text = (text or "").strip()
    return float(text) if NUMBER.fullmatch(text) else None


def typed(row) -> dict:
    yes = lambda v: int((v or "").strip().lower() == "yes")
    return {"rating": number((row.rate or "").split("/")[0]), "votes": row.votes,
            "cost": number((row.approx_cost_for_two or "").replace(",", "")),
            "is_online_order": yes(row.online_order), "is_book_table": yes(row.book_table)}


def cuisines(text) -> list[str]:
    return [c for c in dict.fromkeys(c.strip() for c in (text or "").split(",")) if c]


# --- reviews -------------------------------------------------------------

def read_list(text: str) -> list[tuple] | None:
    """One character at a time; None for a text that is no list of reviews."""
    at = 0

    def gap():
        nonlocal at
        while at < len(text) and text[at] in GAP:
            at += 1

    def take(wanted: str):
        nonlocal at
        if not text.startswith(wanted, at):
            raise ValueError
        at += len(wanted)

    def quoted() -> str:
        nonlocal at
        mark, out = text[at:at + 1], []
        if mark not in ("'", '"'):
            raise ValueError
        at += 1
        while True:
            sign = text[at:at + 1]
            at += 1
            if not sign:
                raise ValueError
            if sign == mark:
                return "".join(out)
            if sign == "\\":
                sign = {"n": "\n", "r": "\r", "t": "\t"}.get(text[at:at + 1], text[at:at + 1])
                at += 1
            out.append(sign)

    try:
        pairs = []
        take("[")
        gap()
        while not text.startswith("]", at):
            if pairs:
                take(",")
                gap()
            take("(")
            gap()
            if text.startswith("None", at):
                at += 4
                stars = None
            else:
                stars = quoted()
            gap()
            take(",")
            gap()
            pairs.append((stars, quoted()))
            gap()
            take(")")
            gap()
        take("]")
        return pairs if at == len(text) else None
    except ValueError:
        return None


def read_reviews(rows) -> list[tuple]:
    out = []
    for row in rows:
        for place, (said, text) in enumerate(read_list(row.reviews_list or "[]") or [], 1):
            stars = said[6:] if said and said.startswith("Rated ") and NUMBER.fullmatch(said[6:]) else None
            out.append((row.listing_id, row.url, place, stars and float(stars), text.removeprefix("RATED").strip(GAP)))
    return out


# Made-up review lists with escapes, mixed quotes and faults.
LISTS = [
    "[]", "[ ]", None, "", "[('Rated 4.0', 'RATED\\n  Good, (really)')]", "[(None, \"it's\\tfine\"),\n('Rated 5', '')]",
    r"[('Rated 3.5', 'back\\nslash \' \x \\')]", "[('Rated 4.0 ', 'no number'), ('4.0', ' RATED kept ')]",
    "[('Rated 4.0', 'a'),]", "[('Rated 4.0' 'a')]", "[('a', 'b']", "[('a', None)]", "[('a', 'b\\')]", "[(\"a', 'b')]",
    " []", "[('a', 'b')] ", "[('a', 'b') ('a', 'b')]", "[" + ", ".join(["('Rated 1.0', 'RATED\\n x')"] * 20_000) + "]",
    "[('Rated 2.0', '" + "\\'y" * 50_000 + "')]", "[('Rated -.5', 'é 漢字\r\n')]", "[('Rated 2\n', 'line')]",
]


def test_review_lists_with_escapes_and_faults(spark):
    rows = spark.createDataFrame([(k, "u", t) for k, t in enumerate(LISTS)], "listing_id long, url string, reviews_list string")
    assert_same_rows(reviews.parse_reviews(rows.union(rows)).collect(), read_reviews(rows.collect()))
    bad = {k for k, t in enumerate(LISTS) if t is not None and read_list(t) is None}
    assert {r.listing_id for r in reviews.malformed_reviews(rows).collect()} == bad and len(bad) > 8
    plan = reviews.parse_reviews(rows)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_reviews_and_their_words(spark, tables):
    expected = read_reviews(once(spark, tables).values())
    assert_same_rows(jobs.parse_reviews(spark, tables).collect(), expected)
    rated = {(url, stars, text) for _, url, _, stars, text in expected if stars is not None}
    stars_of = defaultdict(list)
    for _, stars, text in rated:
        for word in {w.lower() for w in regex.findall(r"\p{L}+", text)}:
            stars_of[word].append(stars)
    mean = math.fsum(s for _, s, _ in rated) / len(rated)
    assert_same_rows(jobs.review_word_ratings(spark, tables).collect(), [
        (w, len(s), math.fsum(s) / len(s), math.fsum(s) / len(s) - mean) for w, s in stars_of.items()])


# --- history -------------------------------------------------------------

def expected_history(spark, tables) -> list[tuple]:
    dates = {k: r.delivered_on for k, r in once(spark, tables, "listing_dates").items()}
    days = defaultdict(dict)
    for key, row in sorted(once(spark, tables).items()):
        if row.url is not None and dates.get(key):
            days[row.url, row.listed_in_type, row.listed_in_city][dates[key]] = row
    out = []
    for entry, by_day in days.items():
        versions = []
        for day in sorted(by_day):
            values = tuple(typed(by_day[day]).values())
            if not versions or versions[-1][2] != values:
                versions.append((day, by_day[day].listing_id, values))
        for k, (day, key, values) in enumerate(versions):
            until = versions[k + 1][0] if k + 1 < len(versions) else None
            out.append((key, *entry, k + 1, *values, day, until, until is None))
    return out


def test_history_versions_and_reruns(spark, tables):
    expected = expected_history(spark, tables)
    for _ in range(2):
        assert_same_rows(jobs.listing_history(spark, tables).collect(), expected)


def test_history_takes_records_in_any_order(spark, tables, tmp_path):
    records = history.dated_records(read_table(spark, tables, "listings"), read_table(spark, tables, "listing_dates"))
    for part in ("listing_id % 3 = 1", "listing_id % 3 <> 0", "true", "listing_id % 2 = 0"):
        merged = history.update_history(spark, str(tmp_path / "store"), records.where(part))
    assert_same_rows(merged.collect(), expected_history(spark, tables))


def test_snapshots_hold_every_record(spark, tables):
    dates = {k: r.delivered_on for k, r in once(spark, tables, "listing_dates").items()}
    pages = defaultdict(list)
    for key, row in once(spark, tables).items():
        if row.url is not None:
            pages[row.url].append((dates.get(key), key, row.listed_in_type, row.listed_in_city, typed(row)["rating"], row.votes))
    expected = []
    for url, entries in pages.items():
        entries.sort(key=lambda e: (e[0] is not None, e[0] or 0, e[1]))
        rated = [e[4] for e in entries if e[0] and e[4] is not None]
        first, last = (rated[0], rated[-1]) if rated else (None, None)
        expected.append((url, len(entries), len({e[2] for e in entries} - {None}), len({e[3] for e in entries} - {None}),
                         first, last, last - first if len(rated) > 1 else None,
                         [(k, d, *rest) for d, k, *rest in entries]))
    assert_same_rows(jobs.listing_snapshots_by_venue(spark, tables).collect(), expected)


# --- neighbours ----------------------------------------------------------

def expected_competitors(rows, k: int = 5) -> list[tuple]:
    """``rows``: url, location, name, cost, cuisines of each venue."""
    out = []
    for url, place, name, cost, offers in rows:
        found = []
        for other, there, called, price, menu in rows:
            common = len(set(offers) & set(menu))
            if there == place and called.strip().lower() != name.strip().lower() and common:
                found.append((-common / len(set(offers) | set(menu)), abs(cost - price), other.encode(), other))
        out += [(url, n, o, -s, d) for n, (s, d, _, o) in enumerate(sorted(found)[:k], 1)]
    return out


def test_closest_competitors(spark, tables):
    raw, first = once(spark, tables), {}
    for row in sorted(set(jobs.clean_dashboard(spark, tables).collect()), key=lambda r: r.listing_id):
        if (url := raw[row.listing_id].url) is not None:
            first.setdefault(url, (url, row.location, row.name, row.clean_cost, cuisines(row.cuisines)))
    assert_same_rows(jobs.closest_competitors(spark, tables).collect(), expected_competitors(list(first.values())))


def test_competitors_in_one_crowded_locality(spark):
    """Made-up venues: one locality, a chain that owns a third of it, many ties."""
    rows = [(k, f"u{k * 7919 % 900}", "Chain" if k % 3 == 0 else f"Name {k % 40}", "Centre",
             ", ".join(c for c, n in (("Thai", 2), ("Café", 3), ("Grill", 5), ("Goan", 7)) if k % n == 0) or "Thai",
             str(100 * (k % 4 + 1))) for k in range(900)]
    listings = spark.createDataFrame(rows, "listing_id long, url string, name string, location string, cuisines string, "
                                           "approx_cost_for_two string")
    plain = [(u, place, name, float(cost), cuisines(menu)) for _, u, name, place, menu, cost in rows]
    assert_same_rows(venues.closest_competitors(listings).collect(), expected_competitors(plain))


def test_few_menus_are_compared_where_many_venues_are_alike(spark, monkeypatch):
    """Made-up venues: every menu of three out of twelve cuisines, each under its own name."""
    menus = list(itertools.combinations([f"Cuisine {c}" for c in "ABCDEFGHIJKL"], 3))
    rows = [(k, f"u{k}", f"Name {k}", "Centre", ", ".join(m), str(100 * (k % 4 + 1))) for k, m in enumerate(menus)]
    listings = spark.createDataFrame(rows, "listing_id long, url string, name string, location string, cuisines string, "
                                           "approx_cost_for_two string")
    compared, pairs_of = [], venues._menu_pairs

    def seen(*args):
        compared.append(pairs_of(*args))
        return compared[-1]

    monkeypatch.setattr(venues, "_menu_pairs", seen)
    plain = [(u, place, name, float(cost), cuisines(menu)) for _, u, name, place, menu, cost in rows]
    assert_same_rows(venues.closest_competitors(listings).collect(), expected_competitors(plain))
    assert compared[0].count() < 30 * len(rows)


def test_cuisine_gaps_cover_the_grid(spark, tables):
    offers = {(r.location, c, r.url) for r in once(spark, tables).values() if r.url and r.location for c in cuisines(r.cuisines)}
    everywhere = {u for _, _, u in offers}
    expected = []
    for place in {p for p, _, _ in offers}:
        here = {u for p, _, u in offers if p == place}
        for cuisine in {c for _, c, _ in offers}:
            n = len({u for p, c, u in offers if (p, c) == (place, cuisine)})
            share = len({u for _, c, u in offers if c == cuisine}) / len(everywhere)
            expected.append((place, cuisine, n, len(here), share, len(here) * share, n / (len(here) * share)))
    assert_same_rows(jobs.cuisine_gaps_by_location(spark, tables).collect(), expected)


def test_price_elasticity(spark, tables):
    by_cuisine = defaultdict(list)
    for row in {r.listing_id: r for r in jobs.clean_strict(spark, tables).collect()}.values():
        if row.clean_cost and row.clean_cost > 0 and row.votes >= 0:
            for cuisine in cuisines(row.cuisines):
                by_cuisine[cuisine].append((row.clean_cost, row.votes))
    expected = []
    for cuisine, rows in by_cuisine.items():
        x, y = [math.log(c) for c, _ in rows], [math.log1p(v) for _, v in rows]
        mx, my = math.fsum(x) / len(x), math.fsum(y) / len(y)
        sxx, syy = math.fsum((a - mx) ** 2 for a in x), math.fsum((b - my) ** 2 for b in y)
        sxy, flat = math.fsum((a - mx) * (b - my) for a, b in zip(x, y)), len(set(x)) == 1
        expected.append((cuisine, len(rows), math.fsum(c for c, _ in rows) / len(rows), None if flat else sxy / sxx,
                         None if flat or len(set(y)) == 1 else sxy ** 2 / sxx / syy))
    assert_same_rows(jobs.price_elasticity_by_cuisine(spark, tables).collect(), expected, rel=1e-6, abs_tol=1e-7)


def test_search_filters_and_sorts(spark, tables):
    rows = [r for r in jobs.clean_dashboard(spark, tables).collect()
            if "biryani" in r.cuisines.lower() and r.clean_rate is not None and r.clean_rate >= 3.5 and r.clean_cost <= 800]
    rows.sort(key=lambda r: (r.clean_cost, -r.clean_rate, -r.votes, r.listing_id))
    found = jobs.search_listings(spark, tables).collect()
    assert [(r.position, r.listing_id) for r in sorted(found)] == [(k, r.listing_id) for k, r in enumerate(rows, 1)]


# --- backtest ------------------------------------------------------------

def test_backtest_learns_from_earlier_rows_only(spark):
    tables = data_dir("sf0.01")
    listings, dates = (read_table(spark, tables, t) for t in ("listings", "listing_dates"))
    train, test = backtest.training_and_test(listings, dates)
    cut = train.agg(F.max("delivered_on")).first()[0]
    assert test.agg(F.min("delivered_on")).first()[0] > cut
    later = dates.where(F.col("delivered_on") > cut).select("listing_id").withColumn("later", F.lit(True))
    changed = listings.join(later, "listing_id", "left").withColumn(
        "rate", F.when(F.col("later"), "1.0/5").otherwise(F.col("rate"))).withColumn(
        "approx_cost_for_two", F.when(F.col("later"), "9,999").otherwise(F.col("approx_cost_for_two"))).drop("later")
    medians = ("rating_median", "cost_median")
    assert train.select(*medians).distinct().collect() == backtest.training_and_test(
        changed, dates)[1].select(*medians).distinct().collect()

    rows = backtest.backtest_vote_model(listings, dates, trees=5, depth=6).collect()
    total = lambda name: sum(r.test_rows * r[name] ** 2 for r in rows)
    assert total("rmse") < total("baseline_rmse") and len({r.train_rows for r in rows}) == 1
    assert all(r.rmse >= abs(r.mean_actual - r.mean_predicted) - 1e-9 for r in rows)
    assert backtest.backtest_vote_model(listings, dates.where("false")).count() == 0
