"""Guest reviews: from the text that every listing carries to single reviews, and
to the words that mark good and bad ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.text import PLAIN_NUMBER
from venuelens.operators.relational import materialize, top_n_per_group

# The text is a list of pairs, ``[('Rated 4.0', 'RATED\n  Good food'), (None, "...")]``.
# Possessive repeats never go back, so long texts take neither stack nor time for it.
_GAP = r"[ \t\r\n]*+"
_QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_PAIR = rf"\({_GAP}(None|{_QUOTED}){_GAP},{_GAP}({_QUOTED}){_GAP}\)"
_LIST = rf"(?s)\A\[{_GAP}(?:{_PAIR}{_GAP}(?:,{_GAP}{_PAIR}{_GAP})*+)?+\]\z"
_STARS = rf"\ARated ({PLAIN_NUMBER.strip('^$')})\z"


def _unquoted(quoted: Column) -> Column:
    """The text between the quotes, escapes resolved."""
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    after = lambda piece: F.substring(piece, 2, 1)
    named = F.create_map(*[F.lit(x) for x in ("n", "\n", "r", "\r", "t", "\t")])
    plain = F.array_join(F.transform(
        F.regexp_extract_all(inner, F.lit(r"(?s)\\.|[^\\]+"), F.lit(0)),
        lambda piece: F.when(piece.startswith("\\"), F.coalesce(named[after(piece)], after(piece))).otherwise(piece)), "")
    return F.when(inner.contains("\\"), plain).otherwise(inner)


def is_review_list(text: str | Column) -> Column:
    """Whether a text is a well-formed list of reviews; null for null."""
    return (F.col(text) if isinstance(text, str) else text).rlike(_LIST)


def malformed_reviews(listings: DataFrame) -> DataFrame:
    """``listing_id`` and text of the review lists that cannot be read."""
    return listings.where(~is_review_list("reviews_list")).select("listing_id", "reviews_list").dropDuplicates(["listing_id"])


def parse_reviews(listings: DataFrame) -> DataFrame:
    """One row per review of every listing with a well-formed list.

    ``review_no`` is the place in the list from 1, ``stars`` the number after
    ``Rated`` and ``review_text`` the text without its ``RATED`` mark."""
    once = listings.select("listing_id", "url", "reviews_list").where(
        is_review_list("reviews_list")).dropDuplicates(["listing_id"])
    pairs = once.select("listing_id", "url", F.posexplode(
        F.regexp_extract_all("reviews_list", F.lit(f"(?s){_PAIR}"), F.lit(0))).alias("place", "pair"))
    part = lambda k: _unquoted(F.regexp_extract("pair", rf"(?s)\A{_PAIR}\z", k))
    # The bare word None has no quotes; what is left of it is no rating either.
    said = F.regexp_replace(part(2), r"\ARATED", "")
    return pairs.select(
        "listing_id", "url", (F.col("place") + 1).alias("review_no"),
        F.regexp_extract(part(1), _STARS, 1).try_cast("double").alias("stars"),
        F.regexp_replace(said, r"\A[ \t\r\n]++|[ \t\r\n]++\z", "").alias("review_text"))


def words_of(text: str) -> Column:
    """Runs of letters, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower)


def review_word_ratings(reviews: DataFrame) -> DataFrame:
    """Per word the reviews that use it, their mean stars and how far these lie from
    the mean of all rated reviews.

    Venues repeat their reviews in every listing, so equal ones of a venue count
    once.  Words are counted within each task before they move, so the commonest
    word costs one row a task."""
    rated = reviews.where("stars is not null").select("url", "stars", "review_text").distinct()
    per_word = rated.select("stars", F.explode(F.array_distinct(words_of("review_text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
    overall = rated.agg(F.avg("stars").alias("overall"))
    return per_word.crossJoin(F.broadcast(overall)).select(
        "word", "reviews", "mean_stars", (F.col("mean_stars") - F.col("overall")).alias("stars_gap"))


# Okapi BM25: how soon repeats of a word stop to count, and how much length does.
REPEATS, LENGTH = 1.2, 0.75


def search_reviews(reviews: DataFrame, questions: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` reviews that match each question best, by BM25 over all reviews.

    Venues repeat their reviews in every listing, so equal ones of a venue count
    once.  Only reviews with a word of some question keep their text for the ranking,
    and each task passes on at most ``k`` of them per question."""
    spark = reviews.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string").select(
        "question", F.array_distinct(words_of("question")).alias("asked"))
    every = asked.agg(F.array_distinct(F.flatten(F.collect_list("asked"))).alias("any_asked"))
    once = reviews.groupBy("url", "stars", "review_text").agg(F.min(F.struct("listing_id", "review_no")).alias("first"))
    worded = once.withColumn("words", words_of("review_text")).crossJoin(F.broadcast(every))
    hits = F.filter("words", lambda w: F.array_contains("any_asked", w))
    read = materialize(worded.select("first.*", "stars", "review_text", F.size("words").alias("length"), hits.alias("hits")).withColumn(
        "review_text", F.when(F.size("hits") > 0, F.col("review_text"))))

    # One row: the number of reviews, their mean length, and per asked word the reviews with it.
    holding = read.select(F.explode(F.array_distinct("hits")).alias("word")).groupBy("word").count().agg(
        F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("holding"))
    totals = read.agg(F.count(F.lit(1)).alias("reviews"), F.avg("length").alias("mean_length")).crossJoin(holding)

    def weight(word: Column) -> Column:
        uses = F.size(F.filter("hits", lambda w: w == word))
        n = F.try_element_at("holding", word)
        rare = F.log(1 + (F.col("reviews") - n + 0.5) / (n + 0.5))
        relative = 1 - LENGTH + LENGTH * F.col("length") / F.col("mean_length")
        return F.when(uses > 0, rare * (REPEATS + 1) * uses / (uses + REPEATS * relative)).otherwise(0.0)

    score = F.round(F.aggregate("asked", F.lit(0.0), lambda total, word: total + weight(word)), 6)
    matches = read.where(F.size("hits") > 0).crossJoin(F.broadcast(asked)).where(
        F.arrays_overlap("hits", "asked")).crossJoin(F.broadcast(totals)).withColumn("score", score)
    best = top_n_per_group(matches, ["question"], [F.desc("score"), "listing_id", "review_no"], k, "position")
    return best.select("question", "position", "listing_id", "review_no", "score", "stars", "review_text")
