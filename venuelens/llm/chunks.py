"""Exact deduplication by recipes of content-defined chunks.

Texts are cut where a rolling hash of the last ``REACH`` bytes has ``CUT_BITS``
zero bits, so equal passages are cut alike wherever they stand.  A text's recipe
is the ordered list of its chunks' identifiers, and texts are equal when their
recipes are.  Only recipes move when documents are compared.

Identifiers are verified: chunk contents are shuffled once, distinct ones only,
and counted per digest.  Should different contents ever share a digest, their
chunks are told apart by content before recipes are compared.

Defined results: null counts as empty text, whose recipe is empty; the document
with the largest doc_id of each group stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import stored

REACH = 32
CUT_BITS = 11
SHORTEST = 512
LONGEST = 1 << 16
BLOCK = 1 << 18
CROWDS = 256
_GEAR = np.random.default_rng(3).integers(0, 1 << 32, 256, dtype=np.uint32)


def _marks(data: bytes) -> Iterator[int]:
    """Places after which the rolling hash allows a cut.  Blocks that overlap by the
    hash's reach keep the memory for a very long text near its own size."""
    for at in range(0, len(data), BLOCK):
        start = max(0, at - REACH + 1)
        total = _GEAR[np.frombuffer(data[start:at + BLOCK], np.uint8)]
        reach = 1
        while reach < REACH:  # doubles how many bytes each hash covers
            wider = total.copy()
            wider[reach:] += total[:-reach] << np.uint32(reach) if reach < len(total) else np.uint32(0)
            total, reach = wider, 2 * reach
        yield from (np.flatnonzero(total[at - start:] >> np.uint32(32 - CUT_BITS) == 0) + at + 1).tolist()


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of a text, the text's end included."""
    if not data:
        return []
    ends, last = [], 0
    for end in _marks(data):
        while end - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if end - last >= SHORTEST:
            last = end
            ends.append(last)
    while len(data) - last > LONGEST:
        last += LONGEST
        ends.append(last)
    return ends if last == len(data) else [*ends, len(data)]


def chunks_of(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8")
    ends = cut_points(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def digest(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct chunks of each batch, with their digests."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            found = list({c for t in batch.column("text").slice(at, 1000).to_pylist() for c in chunks_of(t)})
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(digest, found), pa.binary()), pa.array(found, pa.binary())],
                names=["digest", "chunk"])


def shared_digests(contents: DataFrame) -> list[bytes]:
    """Digests that stand for more than one content.  With 128 bits there are
    none in practice; two contents that meet by chance or malice are found."""
    distinct = contents.distinct().groupBy("digest").count()
    return [bytes(r.digest) for r in distinct.where("count > 1").select("digest").toLocalIterator()]


def _recipes(shared: list[bytes]):
    """Recipes as joined digests; a shared digest is followed by its content."""
    apart = frozenset(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            recipes = [b"".join(d + len(c).to_bytes(8, "big") + c if (d := digest(c)) in apart else d
                                for c in chunks_of(t)) for t in texts]
            sums = [hashlib.sha256((t or "").encode("utf-8")).hexdigest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(recipes, pa.binary()), pa.array(sums, pa.string())],
                names=["doc_id", "recipe", "text_sha256"])

    return run


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document the one that stays of its group, the group's size and the
    text's SHA-256.

    A null text equals an empty one, a repeated row counts as one more copy, and an
    empty table gives no rows.  Texts that fill more than one part in ``CROWDS`` of the
    table are fewer than ``CROWDS``, and their recipes together are shorter than two
    texts of mean length.  So their groups go to all tasks and their copies stay where
    they are.  All others meet their group in a shuffle."""
    texts = docs.select("doc_id", "text")
    shared = shared_digests(texts.select("text").mapInArrow(_contents, "digest binary, chunk binary"))
    recipes = stored(texts.mapInArrow(_recipes(shared),
                                      "doc_id long, recipe binary, text_sha256 string"), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Only recipes that repeat need to find their group again.
    repeated = stored(groups.where("group_size > 1"), "groups")
    crowd = F.col("group_size") > recipes.count() / CROWDS
    near = recipes.join(F.broadcast(repeated.where(crowd)), "recipe", "left")
    apart = near.where("group_size is null").select(*recipes.columns).join(repeated.where(~crowd), "recipe", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return near.where("group_size is not null").select(*apart.columns).union(apart).select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
