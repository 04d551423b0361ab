"""The six cleaning profiles of raw listings.

Each profile is a chain of column expressions plus, where it imputes, one
aggregate of its statistics broadcast back as a single row.  Step order
matters: it decides which rows feed each median, so the profiles are kept
separate rather than merged.

* ``eda``       - dedup the ten analysis columns, parse rating and cost, fill
                  both with medians, drop incomplete rows, flag services.
* ``segment``   - ``eda`` rows with a service category, plus tiers.
* ``market``    - ``segment`` rows plus menu complexity, operating model and
                  primary format.
* ``dashboard`` - named, located rows with defaults, median cost and the
                  Bayesian weighted score.
* ``strict``    - fully rated, priced and voted rows parsed exactly.
* ``training``  - voted rows, median-filled and trimmed, with the log label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import (
    business_model, coerce_count, cost_per_cuisine, first_token, menu_complexity,
    parse_cost, parse_rating, parse_rating_suffix, presence_flag, price_tier,
    rating_tier, strip, token_count, yes_flag)
from venuelens.operators.relational import (
    dedup_rows, drop_missing, fill_defaults, impute, with_global_stats)
from venuelens.sources.schema import ANALYSIS_COLUMNS, conform_listings

PROFILES = ("eda", "segment", "market", "dashboard", "strict", "training")

# Fallbacks of the dashboard profile for missing values.
DASHBOARD_DEFAULTS = {
    "online_order": "No",
    "book_table": "No",
    "rest_type": "Quick Bites",
    "listed_in_type": "Delivery",
    "cuisines": "North Indian",
}
DASHBOARD_COST_FALLBACK = 400.0   # median cost when no cost parses
DASHBOARD_PRIOR_MEAN = 3.5        # prior rating when no rating parses
DASHBOARD_PRIOR_VOTES = 50.0      # prior votes for an empty table
PRIOR_VOTES_QUANTILE = 0.60

# Fallbacks of the training profile for missing categories.
TRAINING_DEFAULTS = {
    "location": "Other",
    "rest_type": "Other",
    "listed_in_type": "Other",
    "online_order": "No",
    "book_table": "No",
}

EDA_COLUMNS = ["listing_id", *ANALYSIS_COLUMNS, "clean_rate", "clean_cost",
               "is_online_order", "is_book_table"]


def dedup_listings(raw: DataFrame) -> DataFrame:
    """Collapse rows equal on the ten analysis columns, keeping the smallest
    listing_id."""
    return dedup_rows(raw, ANALYSIS_COLUMNS, "listing_id")


def _exploratory(raw: DataFrame, required: list[str]) -> DataFrame:
    """Shared steps of eda, segment and market: medians over all deduplicated
    rows, taken before the incomplete rows are dropped.

    Rows and medians come from one scan and one deduplication.  Spark shares
    them only while both sides need the same rows and columns.  ``present`` sees
    to both: it is never null, so it drops nothing, but it needs the id on both
    sides and holds the test for missing values back until the medians are there."""
    parsed = (dedup_listings(raw)
              .withColumn("clean_rate", parse_rating("rate"))
              .withColumn("clean_cost", parse_cost("approx_cost_for_two")))
    filled = impute(parsed, {"clean_rate": "median", "clean_cost": "median"},
                    extra=[F.count("listing_id").alias("ids")])
    filled = drop_missing(filled.withColumn("present", F.coalesce("listing_id", "ids")),
                          [*required, "present"])
    return filled.select(
        *[c for c in EDA_COLUMNS if c not in ("is_online_order", "is_book_table")],
        yes_flag("online_order").alias("is_online_order"),
        yes_flag("book_table").alias("is_book_table"))


# Columns whose absence drops a row, after the medians are taken.
EDA_REQUIRED = ["rest_type", "cuisines", "location"]
SEGMENT_REQUIRED = [*EDA_REQUIRED, "listed_in_type"]
DASHBOARD_REQUIRED = ["name", "location"]


def clean_eda(raw: DataFrame) -> DataFrame:
    return _exploratory(raw, EDA_REQUIRED)


def clean_segment(raw: DataFrame) -> DataFrame:
    rows = _exploratory(raw, SEGMENT_REQUIRED)
    return (rows.withColumn("cuisine_count", token_count("cuisines"))
            .withColumn("price_tier", price_tier("clean_cost", "segment"))
            .withColumn("rating_tier", rating_tier("clean_rate")))


def clean_market(raw: DataFrame) -> DataFrame:
    rows = _exploratory(raw, SEGMENT_REQUIRED)
    return (rows.withColumn("cuisine_count", token_count("cuisines"))
            .withColumn("menu_complexity", menu_complexity("cuisine_count"))
            .withColumn("business_model", business_model("is_online_order", "is_book_table"))
            .withColumn("primary_format", first_token("rest_type")))


DASHBOARD_COLUMNS = [
    "listing_id", "name", "online_order", "book_table", "rate", "votes", "location",
    "rest_type", "cuisines", "listed_in_type", "clean_rate", "clean_cost", "price_tier",
    "weighted_score", "cuisine_count", "has_dish_liked", "cost_per_cuisine",
]


def bayesian_score(votes, rating, prior_mean, prior_votes):
    """``v/(v+m)*R + m/(v+m)*C``; a missing rating scores the prior mean;
    ``v + m = 0`` gives null."""
    v, r, c, m = (F.col(x) if isinstance(x, str) else x
                  for x in (votes, rating, prior_mean, prior_votes))
    v = v.cast("double")
    weight = F.try_divide(v, v + m)
    prior_weight = F.try_divide(m, v + m)
    return F.when(r.isNull(), c).otherwise(weight * r + prior_weight * c)


def dashboard_parsed(raw: DataFrame) -> DataFrame:
    """Named and located rows with defaults and parsed numbers, before any
    statistic of the whole table is needed.

    Absent source columns are synthesised as nulls first, so a partial table
    still cleans: no rating, cost 400, votes 0, no liked dishes.
    """
    kept = conform_listings(raw).where(F.col("name").isNotNull() & F.col("location").isNotNull())
    return kept.select(
        "listing_id", "name",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in DASHBOARD_DEFAULTS.items()
          if c in ("online_order", "book_table")],
        "rate", coerce_count("votes").alias("votes"), "location",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in DASHBOARD_DEFAULTS.items()
          if c in ("rest_type", "cuisines", "listed_in_type")],
        parse_rating("rate").alias("clean_rate"),
        parse_cost("approx_cost_for_two").alias("clean_cost"),
        presence_flag("dish_liked").alias("has_dish_liked"))


def dashboard_with_priors(raw: DataFrame) -> DataFrame:
    """The dashboard rows with the cost median and the Bayesian prior columns
    (``cost_median``, ``prior_mean``, ``prior_votes``) still attached."""
    parsed = dashboard_parsed(raw)
    stats = with_global_stats(
        parsed,
        F.coalesce(F.median("clean_cost"), F.lit(DASHBOARD_COST_FALLBACK)).alias("cost_median"),
        F.coalesce(F.avg("clean_rate"), F.lit(DASHBOARD_PRIOR_MEAN)).alias("prior_mean"),
        F.coalesce(F.percentile(F.col("votes").cast("double"), PRIOR_VOTES_QUANTILE),
                   F.lit(DASHBOARD_PRIOR_VOTES)).alias("prior_votes"))
    return (stats
            .withColumn("clean_cost", F.coalesce("clean_cost", "cost_median"))
            .withColumn("price_tier", price_tier("clean_cost", "dashboard"))
            .withColumn("weighted_score",
                        bayesian_score("votes", "clean_rate", "prior_mean", "prior_votes"))
            .withColumn("cuisine_count", token_count("cuisines"))
            .withColumn("cost_per_cuisine", cost_per_cuisine("clean_cost", "cuisine_count")))


def clean_dashboard(raw: DataFrame) -> DataFrame:
    return dashboard_with_priors(raw).select(*DASHBOARD_COLUMNS)


STRICT_COLUMNS = [
    "listing_id", "name", "online_order", "book_table", "location", "rest_type", "cuisines",
    "listed_in_type", "clean_rate", "clean_cost", "votes", "cuisine_count", "has_dish_liked",
    "cost_per_cuisine",
]


def strict_predicate():
    """A usable rating, cost and vote count, as the modelling study requires:
    rate present, not exactly NEW and without a dash; cost present without a
    dash; votes present."""
    rate, cost = F.col("rate"), F.col("approx_cost_for_two")
    return (rate.isNotNull() & (rate != "NEW") & ~rate.contains("-")
            & cost.isNotNull() & ~cost.contains("-") & F.col("votes").isNotNull())


def strict_filter(raw: DataFrame) -> DataFrame:
    return raw.where(strict_predicate())


def clean_strict(raw: DataFrame) -> DataFrame:
    rows = strict_filter(raw)
    return (rows.select(
        "listing_id", "name", "online_order", "book_table", "location", "rest_type",
        "cuisines", "listed_in_type",
        parse_rating_suffix("rate").alias("clean_rate"),
        parse_cost("approx_cost_for_two").alias("clean_cost"),
        F.col("votes").cast("double").alias("votes"),
        token_count("cuisines").alias("cuisine_count"),
        presence_flag("dish_liked").alias("has_dish_liked"))
        .withColumn("cost_per_cuisine", cost_per_cuisine("clean_cost", "cuisine_count"))
        .select(*STRICT_COLUMNS))


TRAINING_COLUMNS = [
    "listing_id", "online_order", "book_table", "location", "rest_type", "listed_in_type",
    "clean_cost", "clean_rate", "cuisine_count", "has_dish_liked", "cost_per_cuisine",
    "votes", "label",
]


def training_parsed(raw: DataFrame, strip_commas: bool = True) -> DataFrame:
    """Voted rows with defaults and parsed numbers, before gaps are filled.

    ``strip_commas=False`` parses cost without removing thousands separators,
    so such values are filled with the median instead.
    """
    cost_text = F.col("approx_cost_for_two")
    cost = (parse_cost(cost_text) if strip_commas
            else F.regexp_replace(cost_text, r"^\s+|\s+$", "").try_cast("double"))
    if not strip_commas:
        cost = F.when(strip(cost_text).rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), cost)
    voted = fill_defaults(drop_missing(raw, ["votes"]), TRAINING_DEFAULTS, strip_text=True)
    return voted.select(
        "listing_id", *TRAINING_DEFAULTS,
        parse_rating("rate").alias("clean_rate"), cost.alias("clean_cost"),
        token_count("cuisines", drop_empty=True).alias("cuisine_count"),
        presence_flag("dish_liked").alias("has_dish_liked"), "votes")


_TRAINING_MEDIANS = {"rating_median": "clean_rate", "cost_median": "clean_cost"}


def training_medians(parsed: DataFrame) -> DataFrame:
    """One row with the medians that fill missing ratings and costs."""
    return parsed.agg(*[F.median(c).alias(name) for name, c in _TRAINING_MEDIANS.items()])


def fill_training(rows: DataFrame) -> DataFrame:
    """Fill ratings and costs from the medians beside them; derive the rest."""
    return (rows
            .withColumn("clean_rate", F.coalesce("clean_rate", "rating_median"))
            .withColumn("clean_cost", F.coalesce("clean_cost", "cost_median"))
            .withColumn("cost_per_cuisine", cost_per_cuisine("clean_cost", "cuisine_count"))
            .withColumn("label", F.log1p(F.col("votes").cast("double"))))


def training_with_medians(raw: DataFrame, strip_commas: bool = True) -> DataFrame:
    """Training rows with ``rating_median`` and ``cost_median`` attached."""
    return fill_training(with_global_stats(
        training_parsed(raw, strip_commas),
        *[F.median(c).alias(name) for name, c in _TRAINING_MEDIANS.items()]))


def clean_training(raw: DataFrame, strip_commas: bool = True) -> DataFrame:
    return training_with_medians(raw, strip_commas).select(*TRAINING_COLUMNS)


def clean_listings(raw: DataFrame, profile: str) -> DataFrame:
    """Dispatch to one of the six profiles by name."""
    return {
        "eda": clean_eda, "segment": clean_segment, "market": clean_market,
        "dashboard": clean_dashboard, "strict": clean_strict, "training": clean_training,
    }[profile](raw)
