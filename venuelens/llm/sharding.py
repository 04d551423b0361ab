"""Resharding that moves the fewest bytes.

Documents lie in old shards and are to fill new shards up to given capacities.
Leaving bytes where they are costs nothing and moving them costs one per byte.
In that network all moves can pass one common node, so a minimum-cost flow
takes the free paths first (every old shard keeps what its capacity allows) and
sends the rest to whatever room is left.

Bytes flow in blocks: rows of an old shard whose id hashes alike.  Only the
block sizes reach the driver, at most ``BLOCKS`` rows or one per old shard.
Blocks are placed largest first, so the smallest ones even out the shards.
Shards that neither lose nor gain a block keep their files; the others are
rewritten, in files of about ``FILE_BYTES``, each by one task.

Defined results: null and empty texts weigh ``OVERHEAD`` bytes; rows that share
a doc_id stay together; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import text_bytes, work_path

OVERHEAD = 8
BLOCKS = 1 << 13
FILE_BYTES = 256 << 20


def flow(old: dict[int, int], room: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes sent from old to new shards: a minimum-cost flow for the cost 0
    within a shard and 1 a byte between shards."""
    sent = {(k, k): min(size, room[k]) for k, size in old.items() if k in room and min(size, room[k]) > 0}
    free = [[k, size - sent.get((k, k), 0)] for k, size in sorted(room.items())]
    for k, size in sorted(old.items()):
        rest = size - sent.get((k, k), 0)
        while rest > 0:
            while free and free[-1][1] <= 0:
                free.pop()
            if not free:
                raise ValueError("the new shards have less room than the old ones hold")
            part = min(rest, free[-1][1])
            sent[k, free[-1][0]] = sent.get((k, free[-1][0]), 0) + part
            free[-1][1] -= part
            rest -= part
    return sent


def place_blocks(blocks: Iterable[tuple[int, int, int]], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """New shard of every block ``(old shard, block, bytes)``.

    The flow says how many bytes each old shard keeps; its blocks stay, largest
    first, while they fit into that.  Every other block goes where most room is."""
    blocks = sorted(blocks, key=lambda b: (-b[2], b[0], b[1]))
    held: dict[int, int] = {}
    for old, _, size in blocks:
        held[old] = held.get(old, 0) + size
    keeps = {a: size for (a, b), size in flow(held, capacities).items() if a == b}
    room, placed, moving = dict(capacities), {}, []
    for old, block, size in blocks:
        if size <= keeps.get(old, 0):
            keeps[old] -= size
            room[old] -= size
            placed[old, block] = old
        else:
            moving.append((old, block, size))
    heap = [(-free, shard) for shard, free in room.items()]
    heapq.heapify(heap)
    for old, block, size in moving:
        free, shard = heap[0]
        placed[old, block] = shard
        heapq.heapreplace(heap, (free + size, shard))
    return placed


def equal_capacities(total: int, shards: int) -> dict[int, int]:
    return {k: total // shards + (k < total % shards) for k in range(shards)}


def reshard(docs: DataFrame, shards: int, old_shard: str = "old_shard") -> DataFrame:
    """``docs`` in ``shards`` shards of near equal bytes, read back from the
    rewritten files, with ``shard`` and a gapless ``slot`` in each shard.

    ``old_shard`` holds the shard number of each row before.  ``docs`` needs
    the columns ``doc_id`` and ``text``."""
    spark = docs.sparkSession
    olds = docs.select(F.col(old_shard)).distinct().count()
    parts = max(1, BLOCKS // max(olds, 1))
    size = text_bytes(F.col("text")) + OVERHEAD
    block = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    marked = docs.withColumn("block", block)
    found = marked.groupBy(F.col(old_shard).alias("old"), "block").agg(
        F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    capacities = equal_capacities(sum(r.bytes for r in found), shards)
    placed = place_blocks([(r.old, r.block, r.bytes) for r in found], capacities)

    # Lay the blocks of each shard out in files; one task writes one file.
    plan, file, filled, last = [], -1, 0, None
    for r in sorted(found, key=lambda r: (placed[r.old, r.block], r.old, r.block)):
        shard = placed[r.old, r.block]
        if shard != last or filled >= FILE_BYTES:
            slot = 0 if shard != last else slot
            file, filled, last, first = file + 1, 0, shard, slot
        plan.append((r.old, r.block, shard, file, first))
        filled += r.bytes
        slot += r.rows
    layout = spark.createDataFrame(plan, "old int, block int, shard int, file int, first long")
    changed = {s for (old, _), s in placed.items() if s != old}
    changed |= {old for (old, _), s in placed.items() if s != old}

    rows = marked.withColumnRenamed(old_shard, "old").join(F.broadcast(layout), ["old", "block"])
    ordered = rows.repartitionById(file + 1, "file").sortWithinPartitions("shard", "doc_id", "text") if plan else rows
    # A task holds one file from its first row on, so its row index is the
    # place in the file.
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    laid = ordered.withColumn("slot", F.col("first") + index).drop("old", "block", "first", "file")
    path = work_path(spark, "shards")
    is_changed = F.col("shard").isin(sorted(changed))
    laid.where(is_changed).write.partitionBy("shard").parquet(path)
    written = spark.read.schema(laid.schema).parquet(path)
    if changed >= set(placed.values()):
        return written
    return written.unionByName(laid.where(~is_changed))


def by_file(docs: DataFrame) -> DataFrame:
    """``docs`` as read from files, each file (in order of its path) being an
    old shard."""
    located = docs.select("*", F.col("_metadata.file_path").alias("path"))
    paths = sorted(row.path for row in located.select("path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(paths)), "old_shard int, path string")
    return located.join(F.broadcast(numbers), "path").drop("path")


def shard_report(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where resharding puts each document, read from the new files.  Sizes
    of the shards are near equal (law ``bytes``)."""
    placed = reshard(by_file(docs.select("doc_id", "text")), shards)
    return placed.select(
        "doc_id", (text_bytes(F.col("text")) + OVERHEAD).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))
