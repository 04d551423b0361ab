"""Statistical operators that return tables.

Whole-table statistics are single aggregates (partial per task, one merge);
per-group statistics are grouped aggregates.  Exact quantiles use Spark's
``percentile``, which keeps one counter per distinct value, so memory follows
the number of distinct values, not rows.  Approximate variants use
``percentile_approx`` for high-cardinality columns.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.types import DoubleType

from venuelens.operators.relational import materialize

# The p-value helper runs in Python workers; ship its code with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def population_summary(df: DataFrame, c: str) -> DataFrame:
    """n, mean, median, population variance and deviation, quartiles, IQR
    over the non-null values of ``c``; all null for no values."""
    v = F.col(c).cast("double")
    stats = df.agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.median(v).alias("median"),
        F.var_pop(v).alias("variance"), F.stddev_pop(v).alias("std_dev"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    return stats.select(
        "n", "mean", "median", "variance", "std_dev",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q75"),
        (F.col("_q")[1] - F.col("_q")[0]).alias("iqr"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: n, mean, sample deviation, min, quartiles, max.

    All columns are summarised in one aggregate pass and the single result
    row is reshaped into long form.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("variable"), F.count(v).alias("n"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
            F.max(v).alias("max")))
    wide = df.agg(F.array(*aggs).alias("_rows"))
    return (wide.select(F.inline("_rows"))
            .select("variable", "n", "mean", "std", "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"), "max"))


def sample_skewness(df: DataFrame, c: str) -> DataFrame:
    """Bias-adjusted sample skewness ``g1 * sqrt(n(n-1)) / (n-2)``.

    Null for fewer than three values, 0 when all values are equal.
    """
    v = F.col(c).cast("double")
    stats = df.agg(F.count(v).alias("n"), F.skewness(v).alias("_g1"),
                   F.stddev_pop(v).alias("_sd"))
    n = F.col("n").cast("double")
    adjusted = F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
            .when(F.col("_sd") == 0, F.lit(0.0))
            .otherwise(adjusted))
    return stats.select("n", skew.alias("skewness"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], digits: int | None = None,
                       rounding=None) -> DataFrame:
    """Pairwise-complete Pearson correlations in long form (var_a, var_b, r).

    Every pair is computed in one aggregate pass from the regression sums,
    which only use rows where both values are present.  ``r`` is null with
    fewer than two such rows or a constant variable.  Each unordered pair is
    computed once and mirrored, so r(a, b) = r(b, a) exactly.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for a, b in pairs:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
        n = F.regr_count(y, x)
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        if rounding is not None:
            r = rounding(r)
        aggs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), r.alias("r")))
        if a != b:
            aggs.append(F.struct(F.lit(b).alias("var_a"), F.lit(a).alias("var_b"), r.alias("r")))
    return df.agg(F.array(*aggs).alias("_rows")).select(F.inline("_rows"))


def _betainc_regularized(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    out = np.full(x.shape, np.nan)
    for i in range(x.size):
        ai, bi, xi = float(a[i]), float(b[i]), float(x[i])
        if not (np.isfinite(ai) and np.isfinite(bi) and np.isfinite(xi)):
            continue
        if xi <= 0.0:
            out[i] = 0.0
            continue
        if xi >= 1.0:
            out[i] = 1.0
            continue
        flip = xi > (ai + 1.0) / (ai + bi + 2.0)
        if flip:
            ai, bi, xi = bi, ai, 1.0 - xi
        log_front = (math.lgamma(ai + bi) - math.lgamma(ai) - math.lgamma(bi)
                     + ai * math.log(xi) + bi * math.log1p(-xi))
        tiny = 1e-300
        f, c, d = 1.0, 1.0, 1.0 - (ai + bi) * xi / (ai + 1.0)
        d = 1.0 / (d if abs(d) > tiny else tiny)
        f = d
        for m in range(1, 500):
            num = m * (bi - m) * xi / ((ai + 2 * m - 1) * (ai + 2 * m))
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            f *= d * c
            num = -(ai + m) * (ai + bi + m) * xi / ((ai + 2 * m) * (ai + 2 * m + 1))
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            delta = d * c
            f *= delta
            if abs(delta - 1.0) < 1e-15:
                break
        value = math.exp(log_front) * f / ai
        out[i] = 1.0 - value if flip else value
    return out


def student_t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided tail probability of Student's t: ``I_x(dof/2, 1/2)`` at
    ``x = dof / (dof + t^2)``."""
    t = t.astype("float64").to_numpy()
    dof = dof.astype("float64").to_numpy()
    x = dof / (dof + t * t)
    return pd.Series(_betainc_regularized(dof / 2.0, np.full(dof.shape, 0.5), x))


@F.pandas_udf(DoubleType())
def _t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    return student_t_two_sided_p(t, dof)


def welch_t_test(df: DataFrame, value: str, group: str, first, second) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value`` between two groups.

    Counts, means and sample variances of both groups come from one
    aggregate pass; the p-value is evaluated on that single row only.
    """
    v = F.col(value).cast("double")
    in1, in2 = F.col(group) == first, F.col(group) == second
    stats = df.agg(
        F.count(F.when(in1, v)).alias("n_1"), F.avg(F.when(in1, v)).alias("mean_1"),
        F.var_samp(F.when(in1, v)).alias("var_1"),
        F.count(F.when(in2, v)).alias("n_2"), F.avg(F.when(in2, v)).alias("mean_2"),
        F.var_samp(F.when(in2, v)).alias("var_2"))
    a = F.col("var_1") / F.col("n_1")
    b = F.col("var_2") / F.col("n_2")
    ok = (F.col("n_1") >= 2) & (F.col("n_2") >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("mean_1") - F.col("mean_2")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (F.col("n_1") - 1) + b * b / (F.col("n_2") - 1)))
    tested = stats.withColumn("t", t).withColumn("dof", dof)
    return tested.withColumn("p_value", F.when(F.col("t").isNotNull(),
                                               _t_p_value(F.col("t"), F.col("dof"))))


def weighted_values(df: DataFrame, value: str, by: Column | None = None) -> DataFrame:
    """Rows reduced to group ``_g``, value ``_v`` and their number ``_w``; null
    groups and values are left out.  Charts that need several statistics of the
    same rows take them from this table, so the rows are read once."""
    rows = df.select((F.lit("all") if by is None else by).alias("_g"),
                     F.col(value).cast("double").alias("_v"))
    return (rows.where(F.col("_g").isNotNull() & F.col("_v").isNotNull())
            .groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_w")))


def bandwidths(values: DataFrame) -> DataFrame:
    """Per group of weighted values: ``_n``, ``_min``, ``_max`` and the kernel
    bandwidth ``_h`` by Scott's rule, ``s * n^(-1/5)`` with the sample deviation.
    Groups with fewer than two values or no spread are left out.

    Deviations are taken from the group's mean, so large values with a small
    spread lose no precision."""
    v, w = F.col("_v"), F.col("_w")
    means = values.groupBy("_g").agg(
        F.sum(w).alias("_n"), (F.sum(v * w) / F.sum(w)).alias("_mean"),
        F.min(v).alias("_min"), F.max(v).alias("_max"))
    away = v - F.col("_mean")
    spread = (values.join(means, "_g").groupBy("_g", "_n", "_min", "_max")
              .agg(F.sum(w * away * away).alias("_squares"))
              .where((F.col("_n") >= 2) & (F.col("_min") < F.col("_max"))))
    deviation = F.sqrt(F.col("_squares") / (F.col("_n") - 1))
    return spread.select("_g", "_n", "_min", "_max",
                         (deviation * F.pow(F.col("_n").cast("double"), -0.2)).alias("_h"))


def histogram(df: DataFrame, c: str, bins: int) -> DataFrame:
    """Equal-width histogram of the non-null values of ``c``, all bins kept.

    lo and hi are the minimum and maximum (widened by 0.5 each way when
    equal); bin k covers [lo + (k-1)w, lo + kw), the last bin also holds hi.
    Returns bin_no, bin_low, bin_high, row_count plus the columns of the
    one-row statistics (n, lo, hi and w).  No values give no rows.
    """
    values = weighted_values(df, c)
    raw = values.agg(F.sum("_w").alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    same = F.col("_min") == F.col("_max")
    stats = (raw.where(F.col("n") > 0)
             .withColumn("lo", F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")))
             .withColumn("hi", F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")))
             .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
             .drop("_min", "_max"))
    k0 = F.least(F.floor((F.col("_v") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))),
                 F.lit(bins - 1))

    def edge(k):
        return F.col("lo") + k * F.col("w")

    k1 = (F.when(F.col("_v") < edge(k0), k0 - 1)
          .when((F.col("_v") >= edge(k0 + 1)) & (k0 != bins - 1), k0 + 1)
          .otherwise(k0))
    counts = (values.crossJoin(F.broadcast(stats.select("lo", "hi", "w")))
              .groupBy((k1 + 1).cast("int").alias("bin_no"))
              .agg(F.sum("_w").alias("row_count")))
    grid = (stats.withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .withColumn("bin_low", F.col("lo") + (F.col("bin_no") - 1) * F.col("w"))
            .withColumn("bin_high", F.when(F.col("bin_no") == bins, F.col("hi"))
                        .otherwise(F.col("lo") + F.col("bin_no") * F.col("w"))))
    return (grid.join(counts, "bin_no", "left")
            .withColumn("row_count", F.coalesce(F.col("row_count"), F.lit(0).cast("long"))))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier counts of ``value`` per ``by``.

    Rows are reduced to weighted values once.  These give the quartiles, and
    with them the whiskers and outliers.  Null groups and values are left out.
    """
    rows = materialize(weighted_values(df, value, F.col(by).cast("string"))).withColumnRenamed("_g", "group_value")
    quart = (rows.groupBy("group_value")
             .agg(F.sum("_w").alias("n"),
                  F.percentile("_v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_w")).alias("_q"))
             .select("group_value", "n", F.col("_q")[0].alias("q1"),
                     F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
             .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (rows.join(quart, "group_value")
                .groupBy("group_value")
                .agg(F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("lower_whisker"),
                     F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("upper_whisker"),
                     F.sum(F.when((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence), F.col("_w"))
                           .otherwise(0)).cast("long").alias("outliers")))
    return quart.join(whiskers, "group_value").select(
        "group_value", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        "outliers")


SQRT_2PI = math.sqrt(2.0 * math.pi)


def kde_curves(df: DataFrame, value: str, by: str | None = None, points: int = 200,
               cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    The grid runs from ``min - cut*h`` to ``max + cut*h`` with both ends.
    Values are first reduced to (group, value, weight), so the kernel sum
    grows with the number of distinct values, not with rows.  Groups with
    fewer than two values or no spread give no rows.
    Returns group, point_no, x, density.
    """
    weights = materialize(weighted_values(df, value, F.col(by) if by else None))
    stats = bandwidths(weights)
    lo = F.col("_min") - cut * F.col("_h")
    hi = F.col("_max") + cut * F.col("_h")
    grid = (stats.withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(points))))
            .withColumn("x", lo + (F.col("point_no") - 1) * (hi - lo) / (points - 1)))
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    kernel = F.col("_w") * F.exp(-0.5 * z * z)
    dens = (grid.join(weights, "_g")
            .groupBy("_g", "point_no", "x", "_n", "_h")
            .agg(F.sum(kernel).alias("_k"))
            .withColumn("density", F.col("_k") / (F.col("_n") * F.col("_h") * SQRT_2PI)))
    return dens.select(F.col("_g").alias("group"), "point_no", "x", "density")
