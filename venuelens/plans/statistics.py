"""Statistics of the cleaned listing profiles: descriptions, skewness,
correlations, the booking t-test, histograms, box plots, densities and the
plot sample."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions import parse_cost, parse_rating, round_half_even
from venuelens.operators import stats
from venuelens.operators.relational import sample_n
from venuelens.plans.cleaning import dedup_listings
from venuelens.plans.dashboard import DEFAULT_FACETS, facet_filter

SQRT_2PI = math.sqrt(2.0 * math.pi)

SEGMENT_CORRELATION_COLUMNS = ["clean_rate", "clean_cost", "votes", "is_online_order",
                               "is_book_table", "cuisine_count"]
MODEL_CORRELATION_COLUMNS = ["clean_cost", "clean_rate", "cuisine_count", "cost_per_cuisine",
                             "votes"]


def describe_strict(strict: DataFrame) -> DataFrame:
    return stats.describe_numeric(strict, ["clean_rate", "clean_cost", "votes"])


def votes_skewness(strict: DataFrame) -> DataFrame:
    return stats.sample_skewness(strict, "votes")


def correlation_matrix_segment(segment: DataFrame) -> DataFrame:
    return stats.correlation_matrix(segment, SEGMENT_CORRELATION_COLUMNS,
                                    rounding=lambda c: round_half_even(c, 2))


def model_feature_correlations(strict: DataFrame) -> DataFrame:
    """Correlations over the model rows: strict rows with every model
    feature present (duplicates kept), votes included."""
    from venuelens.ml.features import CATEGORICAL, NUMERIC
    rows = strict.dropna(subset=[*CATEGORICAL, *NUMERIC, "has_dish_liked", "votes"])
    return stats.correlation_matrix(rows, MODEL_CORRELATION_COLUMNS)


def booking_rating_welch_test(strict: DataFrame) -> DataFrame:
    rated = strict.where(F.col("clean_rate").isNotNull())
    tested = stats.welch_t_test(rated, "clean_rate", "book_table", "Yes", "No")
    return tested.select(
        F.col("n_1").alias("n_yes"), F.col("mean_1").alias("mean_yes"),
        F.col("var_1").alias("var_yes"), F.col("n_2").alias("n_no"),
        F.col("mean_2").alias("mean_no"), F.col("var_2").alias("var_no"),
        "t", "dof", "p_value")


def rating_histogram(dashboard: DataFrame, bins: int = 20) -> DataFrame:
    rows = facet_filter(dashboard, DEFAULT_FACETS)
    return (stats.histogram(rows, "clean_rate", bins)
            .select("bin_no", "bin_low", "bin_high", "row_count").orderBy("bin_no"))


def box_plot_stats(eda: DataFrame, segment: DataFrame, market: DataFrame,
                   dashboard: DataFrame) -> DataFrame:
    panels = [
        ("cost_by_online_order", eda, "clean_cost", "online_order"),
        ("rating_by_service", segment, "clean_rate", "listed_in_type"),
        ("rating_by_complexity", market, "clean_rate", "menu_complexity"),
        ("rating_by_booking", facet_filter(dashboard, DEFAULT_FACETS), "clean_rate", "book_table"),
    ]
    out = None
    for name, rows, value, by in panels:
        part = stats.box_stats(rows, value, by).select(F.lit(name).alias("panel"), "*")
        out = part if out is None else out.unionByName(part)
    return out.orderBy("panel", "group_value")


def box_panel(rows: DataFrame, panel: str, value: str, by: str) -> DataFrame:
    return stats.box_stats(rows, value, by).select(F.lit(panel).alias("panel"), "*")


def exploratory_medians(raw: DataFrame) -> DataFrame:
    """The rating and cost medians the exploratory profiles fill with."""
    parsed = dedup_listings(raw).select(parse_rating("rate").alias("r"),
                                        parse_cost("approx_cost_for_two").alias("c"))
    return parsed.agg(F.median("r").alias("rating_median"), F.median("c").alias("cost_median"))


def rating_density_by_online_order(eda: DataFrame, medians: DataFrame, points: int = 200) -> DataFrame:
    curves = stats.kde_curves(eda, "clean_rate", "online_order", points)
    return (curves.crossJoin(F.broadcast(medians.select(F.col("rating_median").alias("median_marker"))))
            .select(F.col("group").alias("online_order"), F.col("point_no").cast("int"),
                    "x", "density", "median_marker")
            .orderBy("online_order", "point_no"))


def cost_distribution(strict: DataFrame, bins: int = 40) -> DataFrame:
    """Forty-bin cost histogram with the kernel density, scaled to counts,
    evaluated at every bin centre."""
    hist = stats.histogram(strict, "clean_cost", bins)
    values = stats.weighted_values(strict, "clean_cost")
    centre = (F.col("bin_low") + F.col("bin_high")) / 2
    z = (centre - F.col("_v")) / F.col("_h")
    smooth = (hist.select("bin_no", "bin_low", "bin_high", "w")
              .crossJoin(F.broadcast(stats.bandwidths(values).select("_h")))
              .crossJoin(values)
              .groupBy("bin_no", "w", "_h")
              .agg(F.sum(F.col("_w") * F.exp(-0.5 * z * z)).alias("_k"))
              .select("bin_no", (F.col("w") * F.col("_k") / (F.col("_h") * SQRT_2PI))
                      .alias("kde_count")))
    return (hist.select("bin_no", "bin_low", "bin_high", "row_count")
            .join(smooth, "bin_no", "left").orderBy("bin_no"))


def sample_plot_points(eda: DataFrame, n: int = 2500, seed: int = 42) -> DataFrame:
    return sample_n(eda, n, seed, "listing_id").select("listing_id", "clean_rate", "votes",
                                                       "clean_cost")


def residual_histogram(residuals: DataFrame, bins: int = 50) -> DataFrame:
    return (stats.histogram(residuals, "residual", bins)
            .select("bin_no", "bin_low", "bin_high", "row_count").orderBy("bin_no"))


def approx_cost_quantiles_by_location(dashboard: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles of cost per locality from a mergeable quantile sketch; the
    rank error is at most ``1/accuracy`` of the group size."""
    q = F.percentile_approx("clean_cost", [0.25, 0.5, 0.75], accuracy)
    return (dashboard.groupBy("location")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("location", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))
            .orderBy("location"))


def approx_distinct_names_by_location(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct venue names per locality from HyperLogLog++ sketches."""
    return (raw.groupBy("location")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.approx_count_distinct("name", rsd).alias("distinct_names"))
            .orderBy(F.asc_nulls_last("location")))


def approx_bayesian_prior(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact prior mean and a sketched 60th percentile of votes, from the
    dashboard's parsed rows."""
    return parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.avg("clean_rate"), F.lit(3.5)).alias("prior_mean"),
        F.percentile_approx(F.col("votes").cast("double"), 0.6, accuracy).alias("prior_votes"))
