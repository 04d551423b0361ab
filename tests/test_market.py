"""Market studies, facet figures, review search and the star schema against plain
Python over the same rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
import regex

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_venue_studies import cuisines, number, once, typed
from venuelens import jobs
from venuelens.operators.graph import linked_groups
from venuelens.plans import dashboard, reviews, star
from venuelens.sources.store import read_current
from venuelens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def mean(values):
    values = [v for v in values if v is not None]
    return math.fsum(values) / len(values) if values else None


def joined(pairs) -> dict:
    """Least member of each connected group, by repeated relabelling."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


# --- periods -------------------------------------------------------------

def expected_market(listings: dict, dates: dict) -> list[tuple]:
    records = sorted((dates[k], k, r) for k, r in listings.items() if r.url is not None and dates.get(k))
    first = {}
    for day, _, row in records:
        first.setdefault(row.url, day)
    out = []
    for as_of in sorted({day for day, _, _ in records}):
        current = {row.url: row for day, _, row in records if day <= as_of}
        places = defaultdict(list)
        for row in current.values():
            places[row.location].append((typed(row), first[row.url] == as_of))
        out += [(as_of, place, len(rows), sum(new for _, new in rows), sum(t["is_online_order"] for t, _ in rows),
                 mean(t["rating"] for t, _ in rows), mean(t["cost"] for t, _ in rows), sum(t["votes"] or 0 for t, _ in rows))
                for place, rows in places.items() if place is not None]
    return out


def test_market_over_time(spark, tables):
    dates = {k: r.delivered_on for k, r in once(spark, tables, "listing_dates").items()}
    assert_same_rows(jobs.market_over_time(spark, tables).collect(), expected_market(once(spark, tables), dates))


def test_rating_drift(spark, tables):
    rows = [(regex.search(r"\d{8}", r.file_name)[0], r.location, number((r.rate or "").split("/")[0]))
            for r in jobs.ingest_listing_files(spark, tables).collect()]
    day = lambda text: np.datetime64(f"{text[:4]}-{text[4:6]}-{text[6:]}")
    first, last = min(day(r[0]) for r in rows), max(day(r[0]) for r in rows)
    halves = defaultdict(lambda: ([], []))
    for name_date, place, rating in rows:
        if place is not None and rating is not None:
            halves[place][int(day(name_date) - first >= last - day(name_date))].append(rating)
    expected = [(place, len(a), len(b), mean(a), mean(b), mean(b) - mean(a) if a and b else None)
                for place, (a, b) in halves.items()]
    assert_same_rows(jobs.rating_drift_by_location(spark, tables).collect(), expected)


# --- scenarios -----------------------------------------------------------

def test_scenario_comparables(spark, tables):
    best = {}
    for key, row in sorted(once(spark, tables).items()):
        t = typed(row)
        if row.url is not None and None not in (t["rating"], t["cost"], row.votes):
            if row.url not in best or row.votes > best[row.url][1].votes:
                best[row.url] = (t, row)
    exact, expected = lambda x: Decimal(repr(x)), []
    for s in read_table(spark, tables, "scoring_scenarios").collect():
        votes = [row.votes for t, row in best.values()
                 if row.location == s.location and t["is_book_table"] == (s.book_table == "Yes")
                 and abs(exact(t["cost"]) - exact(s.clean_cost)) <= exact(s.clean_cost) / 5
                 and abs(exact(t["rating"]) - exact(s.clean_rate)) <= Decimal("0.3")]
        expected.append((s.scenario_id, len(votes), *(np.percentile(votes, [25, 50, 75]).tolist() if votes else [None] * 3)))
    assert_same_rows(jobs.scenario_comparables(spark, tables).collect(), expected)


# --- facets --------------------------------------------------------------

def test_facet_cube(spark, tables):
    groups = defaultdict(list)
    for r in jobs.clean_dashboard(spark, tables).collect():
        own = [{None, r.location} - {"Unknown"}, {None, r.price_tier},
               {None, r.online_order} & {None, "Yes", "No"}, {None, r.book_table} & {None, "Yes", "No"}]
        for selection in product(*own):
            groups[selection].append(r)
    expected = []
    for selection, rows in groups.items():
        for tenths in range(10, 51):
            passing = [r for r in rows if r.clean_rate is not None and r.clean_rate >= tenths / 10]
            if passing:
                expected.append((*selection, tenths / 10, len(passing), mean(r.clean_rate for r in passing),
                                 mean(r.clean_cost for r in passing), sum(r.votes for r in passing),
                                 100 * sum(r.online_order == "Yes" for r in passing) / len(passing)))
    cube = jobs.dashboard_facet_cube(spark, tables)
    assert_same_rows(cube.collect(), expected)
    everything = cube.where("coalesce(location, price_tier, online_order, book_table) is null and min_rating = 1.0")
    assert_same_rows([r[5:] for r in everything.collect()], jobs.overview_kpis(spark, tables).collect())


@pytest.mark.parametrize("facets", [
    {"locations": ["A"]}, {"locations": ["A", "B"], "booking": "No"}, {"booking": "Yes"}, {"tiers": ["Premium"], "online": "No"}])
def test_facets_keep_what_they_name(spark, facets):
    rows = [(p, t, o, b, r) for p, t, o, b in product("ABC", ("Premium", "Budget"), ("Yes", "No"), ("Yes", "No"))
            for r in (None, 0.5, 4.0)]
    listings = spark.createDataFrame(rows, "location string, price_tier string, online_order string, "
                                           "book_table string, clean_rate double")
    wanted = [r for r in rows if (r[4] or 0) >= 1 and r[0] in facets.get("locations", "ABC")
              and r[1] in facets.get("tiers", ("Premium", "Budget"))
              and r[2] in facets.get("online", "YesNo") and r[3] in facets.get("booking", "YesNo")]
    assert_same_rows(dashboard.facet_filter(listings, dashboard.Facets(**facets)).collect(), wanted)


# --- venues --------------------------------------------------------------

def test_linked_groups(spark):
    """Random links, and chains much longer than the number of rounds."""
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1400), 400)
    members = [(i, f"c{k + d}") for k, i in enumerate(chain) for d in (0, 1)]
    members += [(rng.randrange(600), f"r{rng.randrange(500)}") for _ in range(700)] + [(5000, None), (5001, None)]
    at = defaultdict(list)
    for i, tag in members:
        at[tag or i].append(i)
    expected = joined((ids[0], i) for ids in at.values() for i in ids)
    found = linked_groups(spark.createDataFrame(members, "id long, tag string"))
    assert_same_rows(found.collect(), expected.items())
    assert linked_groups(spark.createDataFrame([], "id long, tag string")).count() == 0


def test_resolve_venues(spark, tables):
    bare = lambda text: "".join((text or "").lower().split())
    raw, at = once(spark, tables), defaultdict(list)
    for key, row in raw.items():
        at[key].append(key)
        if bare(row.url):
            at["page", row.url].append(key)
        if bare(row.name) and bare(row.address):
            at["address", bare(row.name), bare(row.address)].append(key)
        for line in regex.split(r"[\r\n]+", row.phone or ""):
            if bare(row.name) and (digits := regex.sub("[^0-9]", "", line)):
                at["phone", bare(row.name), digits].append(key)
    venue = joined((ids[0], k) for ids in at.values() for k in ids)
    sizes, pages = Counter(venue.values()), defaultdict(set)
    for key, v in venue.items():
        pages[v] |= {raw[key].url} if bare(raw[key].url) else set()
    assert_same_rows(jobs.resolve_venues(spark, tables).collect(),
                     [(k, v, sizes[v], len(pages[v])) for k, v in venue.items()])


# --- star schema ---------------------------------------------------------

def test_star_schema_keeps_listings_and_keys(spark, tables, tmp_path):
    listings, base = read_table(spark, tables, "listings"), str(tmp_path / "star")
    names = [*star.DIMENSIONS, "cuisine"]
    keys = lambda: {(n, r.value): r.key for n in names for r in read_current(spark, f"{base}/{n}").collect()}
    star.load_star_schema(listings.where("listing_id % 3 = 0"), base)
    before = keys()
    found = star.load_star_schema(listings, base).collect()
    after = keys()
    assert before.items() <= after.items() and len({(n, k) for (n, _), k in after.items()}) == len(after)
    expected = []
    for key, row in once(spark, tables).items():
        t = typed(row)
        expected.append((key, row.url, row.name, row.location, row.listed_in_type, sorted(set(cuisines(row.cuisines))),
                         t["rating"], t["cost"], row.votes, t["is_online_order"], t["is_book_table"]))
    assert_same_rows(found, expected)


def test_a_key_without_dimension_row_fails(spark):
    rows = spark.createDataFrame([(1,), (7,), (None,)], "venue_key long")
    with pytest.raises(star.MissingDimensionRow, match="7"):
        star.check_keys(rows, "venue_key", spark.createDataFrame([(1, "a")], "key long, value string"))


# --- review search -------------------------------------------------------

def test_search_reviews(spark, tables):
    words = lambda text: [w.lower() for w in regex.findall(r"\p{L}+", text)]
    firsts = {}
    for r in jobs.parse_reviews(spark, tables).collect():
        same = (r.url, r.stars, r.review_text)
        firsts[same] = min(firsts.get(same, (r.listing_id, r.review_no)), (r.listing_id, r.review_no))
    texts = {place: (stars, text, words(text)) for (_, stars, text), place in firsts.items()}
    length, expected = mean(len(w) for _, _, w in texts.values()), []
    holding = Counter(word for _, _, w in texts.values() for word in set(w))
    for question in jobs.REVIEW_QUESTIONS:
        found = []
        for place, (stars, text, said) in texts.items():
            if asked := set(words(question)) & set(said):
                score = sum(math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5)) * 2.2 * said.count(w)
                            / (said.count(w) + 0.3 + 0.9 * len(said) / length) for w in asked)
                found.append((-round(score, 6), *place, stars, text))
        expected += [(question, n, k, no, -s, stars, text) for n, (s, k, no, stars, text) in enumerate(sorted(
            found, key=lambda f: f[:3])[:10], 1)]
    assert_same_rows(jobs.search_reviews(spark, tables).collect(), expected)


def test_search_without_reviews_or_matches(spark):
    rows = spark.createDataFrame([(1, None, 1, 5.0, "fine food")], "listing_id long, url string, review_no int, "
                                                                     "stars double, review_text string")
    assert reviews.search_reviews(rows, ["parking", "", "?"]).count() == 0
    assert reviews.search_reviews(rows.where("false"), ["food"]).count() == 0
    assert [r.listing_id for r in reviews.search_reviews(rows, ["FOOD!", "parking"]).collect()] == [1]
