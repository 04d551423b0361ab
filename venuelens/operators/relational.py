"""Relational operators: dedup, fills, global statistics, shares, top-k,
per-group top-n, running totals, paging, sampling and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_rows(df: DataFrame, cols: Sequence[str], id_col: str = "listing_id") -> DataFrame:
    """One row per distinct combination of ``cols`` (nulls equal), carrying
    the smallest ``id_col``.

    A hash aggregate: map-side partial aggregation collapses repeats before
    the shuffle, so a key repeated a million times moves as one row per task.
    """
    return (df.groupBy(*cols).agg(F.min(id_col).alias(id_col))
            .select(id_col, *cols))


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` value for every key."""
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def with_global_stats(df: DataFrame, *aggs: Column) -> DataFrame:
    """Attach whole-table scalars to every row.

    The statistics are one aggregated row, so broadcasting it is bounded by
    construction; the input is aggregated partially on every partition.
    """
    return df.crossJoin(F.broadcast(df.agg(*aggs)))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """Sort by ``order``; with ``k``, keep the first ``k`` rows (a top-k
    plan: each task keeps its own k best before one merge)."""
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def value_counts(df: DataFrame, key: str, count_name: str = "count", k: int | None = None,
                 keep_null: bool = False) -> DataFrame:
    """Rows per key, most frequent first, ties to the smaller key."""
    base = df if keep_null else df.where(F.col(key).isNotNull())
    counts = base.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.desc(count_name), F.asc_nulls_last(key)], k)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and return a frame that
    reads it back, so a plan that uses it twice does not compute it twice.
    Spark does not reuse a shared sub-plan whose branches were pruned or
    filtered differently, so this is explicit."""
    from venuelens.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def content_tag(df: DataFrame) -> str:
    """A short name for the rows of ``df``, whatever their order: their
    number and the sum of their hashes."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("h")).first()
    return f"{row['n']}_{int(row['h']) % (1 << 64):016x}"


def share_of_total(df: DataFrame, keys: Sequence[str], count_name: str, pct_name: str,
                   rounding=None) -> DataFrame:
    """Rows per group and their percent of all rows.

    The total is the sum of the grouped counts, so the input is read once.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("_total"))
    pct = F.try_divide(F.col(count_name) * 100.0, F.col("_total"))
    if rounding is not None:
        pct = rounding(pct)
    return counts.crossJoin(F.broadcast(total)).select(*keys, count_name, pct.alias(pct_name))


def conditional_pct(predicate: Column) -> Column:
    """Aggregate: percent of rows meeting ``predicate``; 0 for no rows."""
    hits = F.sum(F.when(predicate, 1).otherwise(0))
    return F.coalesce(F.try_divide(hits * 100.0, F.count(F.lit(1))), F.lit(0.0))


def argmax_keys(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """One row with a column per entry of ``values``: the key for which that
    aggregate is largest (smaller key on ties), or ``'N/A'`` for an empty input.

    All aggregates come from one grouping of the rows."""
    groups = df.groupBy(key).agg(*[v.alias(f"_{name}") for name, v in values.items()])

    def best(name: str) -> Column:
        value = F.col(f"_{name}")
        first = F.min(F.struct(value.isNull().alias("none"), (-value).alias("least"),
                               F.col(key).isNull().alias("nameless"), F.col(key).alias("key")))
        return F.coalesce(first["key"], F.lit("N/A")).alias(name)

    return groups.agg(*[best(name) for name in values])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank_no") -> DataFrame:
    """Number rows within each group by ``order`` and keep the first ``n``.

    Spark plans this with a group limit before the shuffle, so even a group
    holding a third of all rows sends only ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def running_total_desc(df: DataFrame, value: str, name: str, buckets: int = 64) -> DataFrame:
    """Running sum of ``value`` over rows ordered from the largest value down,
    with tied values sharing one total (a RANGE frame).

    Computed as a distributed prefix sum.  Approximate quantiles of the value
    cut the rows into at most ``buckets`` value ranges (ties always share a
    range); each range is summed by its own task, and the per-range totals -
    at most ``buckets`` rows - are accumulated and broadcast back.  The
    bucketing is a deterministic function of the data, so recomputing a lost
    partition gives the same assignment.  The input - usually one row per
    group - is materialised once because the plan reads it four times.
    """
    df = materialize(df)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(value), probs, 10000).alias("_bounds"))
    ranged = (df.crossJoin(F.broadcast(bounds))
              .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b > F.col(value))))
              .drop("_bounds"))
    local = Window.partitionBy("_bucket").orderBy(F.desc(value)).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy("_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bucket_total").over(before),
                                                  F.lit(0)).alias("_offset"))
    return (ranged.withColumn("_local", F.sum(value).over(local))
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))


def page(df: DataFrame, n: int, offset: int = 0, order: Sequence = ("listing_id",)) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` in ``order``."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(n)


def seeded_hash_unit(id_col: str, seed: int) -> Column:
    """A uniform number in [0, 1) from a seed and an id: the first 32 bits of
    ``md5('<seed>:<id>')``.  It depends only on the two values, never on
    partitioning or row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 4294967296.0


def sample_n(df: DataFrame, n: int, seed: int = 42, id_col: str = "listing_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement: the rows with
    the smallest seeded hash of their id (a top-k, never a full sort)."""
    return (df.withColumn("_u", seeded_hash_unit(id_col, seed))
            .orderBy("_u", id_col).limit(n).drop("_u"))


def hash_split(df: DataFrame, test_share: float = 0.2, seed: int = 42,
               id_col: str = "listing_id", name: str = "split") -> DataFrame:
    """Label every row ``'train'`` or ``'test'`` from a seeded hash of its id;
    copies of one id always fall on the same side."""
    return df.withColumn(name, F.when(seeded_hash_unit(id_col, seed) < test_share, "test")
                         .otherwise("train"))


def row_positions(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` without a single-task window.

    The rows are sorted with a range-partitioned sort (sampled on all order
    keys, so heavy ties on the first key still spread over tasks), tagged
    with their partition and in-partition index, and written once to the
    checkpoint folder so the tags are fixed.  The per-partition row counts -
    one row per partition - are accumulated into offsets and broadcast back.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                            .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_idx") + 1)
            .drop("_part", "_idx", "_offset"))


def project(df: DataFrame, cols: Sequence[str], labels: Sequence[str] | None = None) -> DataFrame:
    """Select ``cols``, optionally relabelled."""
    labels = labels or cols
    return df.select(*[F.col(c).alias(label) for c, label in zip(cols, labels)])


def fill_defaults(df: DataFrame, defaults: dict, strip_text: bool = False) -> DataFrame:
    """Fill nulls with constants; a column the frame lacks is created with its
    constant.  With ``strip_text`` the filled text is trimmed."""
    out = df
    for c, value in defaults.items():
        filled = F.coalesce(F.col(c), F.lit(value)) if c in df.columns else F.lit(value)
        if strip_text and isinstance(value, str):
            filled = F.regexp_replace(filled, r"^\s+|\s+$", "")
        out = out.withColumn(c, filled)
    return out


def impute(df: DataFrame, methods: dict[str, str], fallback: dict | None = None,
           extra: Sequence[Column] = ()) -> DataFrame:
    """Fill nulls of each column with its whole-column ``'median'`` (exact,
    interpolated) or ``'mean'``; ``fallback`` gives the fill for a column
    with no values.  All statistics come from one aggregate; ``extra`` ones
    are attached to the rows."""
    fallback = fallback or {}
    stats = []
    for c, method in methods.items():
        stat = F.median(c) if method == "median" else F.avg(c)
        if c in fallback:
            stat = F.coalesce(stat, F.lit(fallback[c]))
        stats.append(stat.alias(f"_fill_{c}"))
    filled = with_global_stats(df, *stats, *extra)
    for c in methods:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"_fill_{c}")))
    return filled.drop(*[f"_fill_{c}" for c in methods])


def group_summary(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                  having: Column | None = None, keep_null_keys: bool = True) -> DataFrame:
    """Named aggregates per group, with an optional filter on the groups.
    ``keep_null_keys=False`` leaves out rows whose key is null, as a
    data-frame group-by does."""
    rows = df
    if not keep_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    out = rows.groupBy(*keys).agg(*aggs)
    return out.where(having) if having is not None else out


def pivot_mean(df: DataFrame, index: str, column: str, value: str, values: Sequence[str],
               digits: int | None = 2) -> DataFrame:
    """Mean of ``value`` per ``index`` row and ``column`` cell, for the given
    column ``values`` (listing them saves the job that would find them).
    Missing cells are null; rows with a null index are left out."""
    mean = F.avg(value)
    if digits is not None:
        mean = F.rint(mean * (10.0 ** digits)) / (10.0 ** digits)
    return (df.where(F.col(index).isNotNull()).groupBy(index).pivot(column, list(values))
            .agg(mean).orderBy(index))


def distinct_values(df: DataFrame, cols: Sequence[str], field: str = "field",
                    exclude: Sequence[str] = ()) -> DataFrame:
    """The distinct non-null values of each text column, minus ``exclude``:
    column name (as ``field``), ``value`` and its ``sort_order`` in binary text
    order.  All columns are read in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias(field), F.col(c).alias("value")) for c in cols])
    values = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    if exclude:
        values = values.where(~F.col("value").isin(list(exclude)))
    order = Window.partitionBy(field).orderBy("value")
    return (values.distinct().withColumn("sort_order", F.row_number().over(order).cast("int"))
            .orderBy(field, "sort_order"))
