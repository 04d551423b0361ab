"""Mixing sources to target weights by repeating and thinning documents.

The mix holds ``SHARE`` times the words of the input.  Sources, in code-point
order with the null source last, weigh 5, 2, 1, 5, 2, 1 and so on.  A source's
target is its weighted share but at most ``MOST`` times its own words; what a
capped source cannot take is shared again among the others by weight.  That
equals one common level: target = min(MOST * size, level * weight), which a
sorted running sum over one row per source finds directly.

Each document is emitted floor(rate) times, plus once more when a hash of its
id falls below the rate's fraction, so reruns give the same mix.

Everything is DataFrame code.  Words are summed per source before any shuffle,
so a source that holds most rows costs one row per task.

Defined results: null text counts no words; sources without words have target
and rate 0, and their documents are not emitted; rows that share a doc_id are
all emitted equally often; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.common import stored, word_count

SHARE = 1.5
MOST = 2.0
WEIGHTS = (5.0, 2.0, 1.0)
SEED = 17


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` from rows of
    ``source`` and ``size``; one row per source in and through the windows."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    place = F.row_number().over(by_name)
    ranked = totals.select("source", "source_size", place.alias("place"),
                           F.element_at(weights, ((place - 1) % len(WEIGHTS) + 1).cast("int")).alias("weight"))
    # Sources fill up in order of the level at which they reach their cap.
    full_at = F.col("source_size") * MOST / F.col("weight")
    rising = Window.orderBy("full_at", "place")
    upto = rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(whole) * SHARE
    capped = (F.sum("source_size").over(upto) - F.col("source_size")) * MOST
    levels = ranked.withColumn("full_at", full_at).withColumn(
        "level", (wanted - capped) / F.sum("weight").over(onward))
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(whole)
    target = F.least(F.col("source_size") * MOST, F.coalesce(first["level"] * F.col("weight"), F.lit(float("inf"))))
    return levels.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def copies(doc_id: Column, rate: Column, seed: int = SEED) -> Column:
    """How often the mix takes a document: 0, 1, 2 and so on."""
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: documents repeated or left out; columns as they came."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    # Stored, the table's size is known, so that Spark can tell whether to broadcast it.
    rates = stored(source_targets(sizes), "targets").select(F.struct("source", "rate").alias("mix"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    times = copies(F.col("doc.doc_id"), F.col("mix.rate"))
    return rows.join(rates, F.col("doc.source").eqNullSafe(F.col("mix.source"))).select(
        "doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its words, its source's words and target, and the words that
    the written mix takes from it, repeats counted; 0 where it takes none."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sizes), "targets").withColumnRenamed("source", "name")
    taken = stored(mixed(docs.select("doc_id", "source", "text")), "mix").groupBy("doc_id").agg(
        F.sum(word_count(F.col("text"))).alias("taken"))
    # Rows that share an id share what the mix takes from them.
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
    return rows.join(taken.withColumnRenamed("doc_id", "taken_id"), F.col("doc_id").eqNullSafe(F.col("taken_id")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
