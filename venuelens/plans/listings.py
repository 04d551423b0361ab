"""Row-level listing outputs: typed field parsing, Bayesian scores and the
cleaning audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import (
    coerce_count, cuisine_tokens, first_token, parse_cost, parse_rating, parse_rating_prefix,
    round_half_even, yes_flag)
from venuelens.plans import cleaning


def parse_listing_fields(raw: DataFrame) -> DataFrame:
    """Every raw listing conformed to typed fields, one row per input row."""
    return raw.select(
        "listing_id",
        parse_rating("rate").alias("rating"),
        parse_rating_prefix("rate").alias("rating_prefix"),
        parse_cost("approx_cost_for_two").alias("cost"),
        coerce_count("votes").alias("vote_count"),
        yes_flag("online_order").alias("is_online_order"),
        yes_flag("book_table").alias("is_book_table"),
        cuisine_tokens("cuisines", ",", drop_empty=True).alias("cuisine_list"),
        first_token("rest_type").alias("primary_format"))


def bayesian_scores(raw: DataFrame) -> DataFrame:
    scored = cleaning.dashboard_with_priors(raw)
    return scored.select("listing_id", "clean_rate", "votes", "prior_mean", "prior_votes",
                         "weighted_score")


def _all_present(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per profile: rows and columns in, duplicates removed, medians used,
    rows kept and percent retained, plus the two output checks.

    A profile's kept rows and fill medians depend only on its filters, so the
    whole audit is two aggregate passes - one over the raw rows and one over
    the deduplicated rows - with conditional counts and medians, instead of
    running the six profiles.
    """
    rating, cost = parse_rating("rate"), parse_cost("approx_cost_for_two")
    dashboard_kept = _all_present(cleaning.DASHBOARD_REQUIRED)
    voted = F.col("votes").isNotNull()
    raw_stats = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(dashboard_kept).alias("dashboard_rows"),
        F.coalesce(F.median(F.when(dashboard_kept, cost)),
                   F.lit(cleaning.DASHBOARD_COST_FALLBACK)).alias("dashboard_cost"),
        F.count_if(cleaning.strict_predicate()).alias("strict_rows"),
        F.count_if(voted).alias("training_rows"),
        F.median(F.when(voted, rating)).alias("training_rating"),
        F.median(F.when(voted, cost)).alias("training_cost"))
    dedup_stats = cleaning.dedup_listings(raw).agg(
        F.count(F.lit(1)).alias("dedup_rows"),
        F.count_if(_all_present(cleaning.EDA_REQUIRED)).alias("eda_rows"),
        F.count_if(_all_present(cleaning.SEGMENT_REQUIRED)).alias("segment_rows"),
        F.median(rating).alias("eda_rating"), F.median(cost).alias("eda_cost"))
    both = raw_stats.crossJoin(dedup_stats)
    removed = F.col("raw_rows") - F.col("dedup_rows")
    none = F.lit(None).cast("double")
    zero = F.lit(0).cast("long")
    profiles = [
        ("eda", removed, F.col("eda_rating"), F.col("eda_cost"), "eda_rows"),
        ("segment", removed, F.col("eda_rating"), F.col("eda_cost"), "segment_rows"),
        ("market", removed, F.col("eda_rating"), F.col("eda_cost"), "segment_rows"),
        ("dashboard", zero, none, F.col("dashboard_cost"), "dashboard_rows"),
        ("strict", zero, none, none, "strict_rows"),
        ("training", zero, F.col("training_rating"), F.col("training_cost"), "training_rows"),
    ]
    rows = F.array(*[F.struct(
        F.lit(name).alias("profile"), removed_rows.cast("long").alias("duplicates_removed"),
        rating_median.cast("double").alias("rating_median"),
        cost_median.cast("double").alias("cost_median"),
        F.col(final).cast("long").alias("final_rows")) for name, removed_rows, rating_median,
        cost_median, final in profiles])
    # Every profile's output carries the votes column.
    return (both.select("raw_rows", F.inline(rows))
            .select("profile", "raw_rows", F.lit(len(raw.columns)).cast("int").alias("raw_columns"),
                    "duplicates_removed", "rating_median", "cost_median", "final_rows",
                    round_half_even(F.try_divide(F.col("final_rows") * 100.0, F.col("raw_rows")), 2)
                    .alias("percent_retained"),
                    (F.col("final_rows") > 0).alias("non_empty"),
                    F.lit(True).alias("has_target")))
