"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the XXH64 hashes (seed 42)
of its word shingles.  Fingerprints that differ in at most ``MAX_BITS`` bits
are linked, and linked documents form groups.

Candidate pairs come from a ring of ``SEGMENTS`` bit segments.  If two
fingerprints differ in at most t bits over m segments, some segment starts a
chain whose first k segments differ in at most k*t/m bits, for every k.  With
t = 4 and m = 5 that means: one segment equal, at most 1 difference in two, 2
in three and 3 in four.  The first two conditions are looked up as join keys of
about 26 bits (one side lists the single-bit changes of the second segment); the
others filter the matches before the full comparison.

Each fingerprint gives up to 70 keys, which its size on disk doesn't show.  The joins
therefore merge sorted sides: no table is gathered in one process, however small it
looks.

Copies collapse to one row per fingerprint first.  In a bucket of many close
fingerprints, everything is first tied to two representatives; pairs are then
compared only between groups that this left apart, so a crowd of near copies
gives a row per member instead of a row per pair.

Defined results: null, empty and blank texts have fingerprint 0, which links
like any other; texts with fewer words than a shingle hash as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import stored
from venuelens.llm.components import connected_components

SHINGLE = 4
SEED = 42
MAX_BITS = 4
WIDTHS = (13, 13, 13, 13, 12)
SEGMENTS = len(WIDTHS)
_ROWS = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit fingerprint of a whole text."""
    import xxhash

    # bytes.lower() and bytes.split() know ASCII letters and white space only.
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    if len(starts) < shingle:
        starts, ends = [0], [len(joined)]
    else:
        ends = ends[shingle - 1:]
    digest = xxhash.xxh64_digest
    ones, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, _ROWS):
        part = b"".join([digest(joined[a:b], SEED)
                         for a, b in zip(starts[at:at + _ROWS], ends[at:at + _ROWS])])
        bits = np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint_of(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def _masks(segments: int) -> list[int]:
    """For every first segment, the bits of a chain of ``segments``, signed."""
    edges = np.cumsum([0, *WIDTHS]).tolist()
    out = []
    for first in range(SEGMENTS):
        mask = 0
        for k in range(first, first + segments):
            k %= SEGMENTS
            mask |= ((1 << WIDTHS[k]) - 1) << (64 - edges[k + 1])
        out.append(mask - (1 << 64) if mask >> 63 else mask)
    return out


def _chain_keys(changed: bool) -> Column:
    """Array of join keys: for every first segment, its bits and the next
    segment's; with ``changed`` also every single-bit change of the latter."""
    edges = np.cumsum([0, *WIDTHS]).tolist()

    def bits(k: int) -> Column:
        low = F.shiftrightunsigned("print", 64 - edges[k + 1])
        return low.bitwiseAND(F.lit((1 << WIDTHS[k]) - 1))

    keys = []
    for first in range(SEGMENTS):
        then = (first + 1) % SEGMENTS
        key = F.lit(first << 26).cast("long").bitwiseOR(F.shiftleft(bits(first), 13)).bitwiseOR(bits(then))
        keys.append(key)
        if changed:
            keys += [key.bitwiseXOR(F.lit(1 << bit).cast("long")) for bit in range(WIDTHS[then])]
    return F.array(*keys)


def _close(key: Column, a: Column, b: Column) -> Column:
    """Chain budgets of three and four segments, then the full distance."""
    first = (F.shiftrightunsigned(key, 26) + 1).cast("int")
    apart = a.bitwiseXOR(b)
    ok = F.lit(True)
    for segments in (3, 4):
        mask = F.element_at(F.array(*[F.lit(m).cast("long") for m in _masks(segments)]), first)
        ok = ok & (F.bit_count(apart.bitwiseAND(mask)) <= segments * MAX_BITS // SEGMENTS)
    return ok & (F.bit_count(apart) <= MAX_BITS)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Groups of distinct fingerprints: ``print`` and ``node`` (a distinct long
    per fingerprint) and ``size`` in; ``(node, root)`` of linked nodes out."""
    index = prints.select(F.explode(_chain_keys(False)).alias("key"), "print", "node", "size")
    probe = prints.select(F.explode(_chain_keys(True)).alias("key"), "print", "node")

    own = F.struct("print", "node")
    centres = index.groupBy("key").agg(
        F.min_by(own, "node").alias("least"),
        F.max_by(own, F.struct("size", "node")).alias("most"))
    centres = centres.select("key", F.explode(F.array_distinct(F.array("least", "most"))).alias("c"))
    stars = probe.join(centres.hint("merge"), "key").where(
        (F.col("node") != F.col("c.node")) & _close(F.col("key"), F.col("print"), F.col("c.print")))
    first = connected_components(stars.select(F.col("node").alias("a"), F.col("c.node").alias("b")))

    grouped = stored(prints.join(first.hint("merge"), "node", "left").select(
        "print", "node", F.coalesce("root", "node").alias("root")), "groups")
    left = grouped.select(F.explode(_chain_keys(True)).alias("key"),
                          F.col("print").alias("p"), F.col("root").alias("a"))
    right = grouped.select(F.explode(_chain_keys(False)).alias("key"),
                           F.col("print").alias("q"), F.col("root").alias("b"))
    across = left.join(right.hint("merge"), "key").where(
        (F.col("a") != F.col("b")) & _close(F.col("key"), F.col("p"), F.col("q")))
    second = connected_components(across.select("a", "b"))
    roots = second.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return grouped.join(roots.hint("merge"), "root", "left").select(
        "print", "node", F.coalesce("top", "root").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` (least doc_id of the group)."""
    marked = stored(docs.select("doc_id", fingerprint_of(F.col("text"), shingle).alias("print")), "prints")
    distinct = stored(marked.groupBy("print").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("size")), "distinct")
    groups = link_fingerprints(distinct).select("print", F.col("root").alias("component_id"))
    return marked.join(groups.hint("merge"), "print")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint as 16 hex digits and group of every document."""
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the least id of every near-duplicate group; columns
    as they came.  Rows that repeat a doc_id stay or go together, and rows
    without one stay."""
    dropped = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
