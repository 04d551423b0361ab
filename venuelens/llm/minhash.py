"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

A document is the set of its word shingles.  Documents whose sets have at least
``LEAST`` of all their shingles in common are linked, and linked documents form
groups.

Equal sets collapse to one first.  Sets that agree in one of ``BANDS`` bands of
``ROWS`` minhashes are candidates; at a similarity of 0.8 a pair is missed with a
probability of 3 in 100 million.  Candidates compare signatures of one bit per
minhash in batches of 64: after each batch the pair is dropped if, given the bits
that agreed so far, it is similar with a probability of less than ``MISS``.
Each set also has ``PARITY`` bits of which every shingle flips one: two sets differ
in at least as many shingles as bits, which spares most near misses the last step.
Whatever is left is confirmed on the full sets.

A bucket's sets are first compared with one of them only, in rounds, each time with
another.  Pairs are then looked for just between groups that this left apart, so a
crowd of near copies costs a few rows per member and not one per pair.

Defined results: texts shorter than a shingle count as one shingle, the whole
sequence; texts without words have an empty set and are linked with nothing; rows
without an id follow the others of their group and are never the one that stays;
an empty table has no groups.  Long texts are read whole, a few megabytes at a
time.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import stored, text_slices
from venuelens.llm.components import connected_components

SHINGLE = 5
LEAST = 0.8
ROWS = 5
BANDS = 44
HASHES = 256
PARITY = 1024
MISS = 1e-6
_CHUNK = 512

_random = np.random.default_rng(11)
_FLIP = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_FACTOR = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    import xxhash

    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()], np.uint64)
    flat = hashes[coded.indices.to_numpy()]
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())[flat != 0]
    flat = flat[flat != 0]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    runs = np.zeros(max(0, len(flat) - size + 1), np.uint64)
    for k in range(size):
        runs = _scrambled(runs + flat[k:k + len(runs)])
    sets = []
    for first, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if end - first >= size:
            sets.append(np.unique(runs[first:end - size + 1]))
        else:
            whole = np.zeros(min(1, end - first), np.uint64)
            for word in flat[first:end]:
                whole = _scrambled(whole + word)
            sets.append(whole)
    return sets


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """Least value of the set under each of ``HASHES`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    return np.min([((short[at:at + _CHUNK] ^ _FLIP) * _FACTOR).min(axis=0)
                   for at in range(0, len(short), _CHUNK)], axis=0)


_MARKED = "doc_id long, n_shingles long, content binary, bands array<long>, bits array<long>, parity array<long>"


def _mark(size: int):
    """Task that gives each document its set's size, identity, bands and bits."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in text_slices(whole, "text")):
            found = {"n_shingles": [], "content": [], "bands": [], "bits": [], "parity": []}
            for shingles in shingle_sets(batch.column("text"), size):
                content = bands = bits = parity = None
                if len(shingles):
                    least = minhashes(shingles)
                    rows = least[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
                    content = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    bands = _scrambled(((rows + np.uint64(1)) * _MIX).sum(axis=1)).view(np.int64)
                    bits = np.packbits(least * np.uint32(0x9E3779B1) >> np.uint32(31)).view(np.int64)
                    flips = np.bincount((shingles % np.uint64(PARITY)).astype(np.int64), minlength=PARITY) % 2
                    parity = np.packbits(flips.astype(np.uint8)).view(np.int64)
                for name, value in zip(found, (len(shingles), content, bands, bits, parity)):
                    found[name].append(value)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **found}, schema=_ARROW)

    return run


_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()),
                    ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))])


def bit_budgets(least: float, miss: float = MISS) -> list[int]:
    """How many bits may differ after 64, 128 and so on for a pair to stay.

    Sets of similarity s agree in a bit with probability (1 + s) / 2.  Before any
    bit is seen, every similarity counts as equally likely."""
    agree = np.linspace(0.5, 1, 20_001)[:-1] + 1.25e-5
    similar = agree >= (1 + least) / 2
    budgets = []
    for seen in range(64, HASHES + 1, 64):
        apart = 0
        while apart < seen:
            chance = (seen - apart - 1) * np.log(agree) + (apart + 1) * np.log1p(-agree)
            chance = np.exp(chance - chance.max())
            if chance[similar].sum() < miss * chance.sum():
                break
            apart += 1
        budgets.append(apart)
    return budgets


def _flipped(a: Column, b: Column) -> Column:
    """Number of parity bits in which two sets differ.  A loop over the words keeps
    the join's compiled code small, which matters more than its own speed."""
    return F.aggregate(F.zip_with(a["parity"], b["parity"], lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, bits: total + bits)


def _likely(a: Column, b: Column, least: float) -> Column:
    """Whether two marked sets may still be similar, judged batch by batch."""
    ok = (a["n_shingles"] >= least * b["n_shingles"]) & (b["n_shingles"] >= least * a["n_shingles"])
    apart = F.lit(0)
    for batch, budget in enumerate(bit_budgets(least)):
        apart = apart + F.bit_count(a["bits"][batch].bitwiseXOR(b["bits"][batch]))
        ok = ok & (apart <= budget)
    most = (a["n_shingles"] + b["n_shingles"]) * ((1 - least) / (1 + least)) + 1e-6
    return ok & (_flipped(a, b) <= most)


def _confirm(size: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 64) for b in batches for at in range(0, b.num_rows, 64)):
            sides = [shingle_sets(batch.column(c), size) for c in ("text_a", "text_b")]
            common = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)]
            alike = [100 * c >= round(100 * least) * (len(a) + len(b) - c) for a, b, c in zip(*sides, common)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(alike))

    return run


def _links(pairs: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """The pairs of nodes whose full sets are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(size, least), "a long, b long")


def _merged(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after linking nodes of different ones."""
    roots = grouped.select("node", "root")
    ends = links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
    tops = connected_components(ends.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).toDF("root", "top")
    return stored(grouped.join(tops, "root", "left").select(
        "node", "set", F.coalesce("top", "root").alias("root")), "groups")


def _groups(members: DataFrame, grouped: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """``grouped`` (``node``, ``set``, ``root``) with linked nodes under one root;
    ``members`` lists the nodes of every ``band``."""
    found = turn = 0
    while True:
        rows = members.join(grouped, "node")
        apart = rows.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        rows = stored(rows.join(apart.select("band"), "band"), "open")
        if turn and found <= members.count() / 1000:
            break  # rounds hardly link anything any more
        row = F.struct("node", "set", "root")
        centres = rows.groupBy("band").agg(F.min_by(row, F.xxhash64("node", F.lit(turn))).alias("c"))
        near = rows.join(centres, "band").where(
            (F.col("root") != F.col("c.root")) & _likely(F.col("set"), F.col("c.set"), least))
        nearest = near.groupBy(F.col("node").alias("a"), "c.root").agg(
            F.min_by("c.node", F.struct(_flipped(F.col("set"), F.col("c.set")), "c.node")).alias("b"))
        links = stored(_links(stored(nearest.select("a", "b"), "nearest"), texts, size, least), "links")
        found, turn = links.count(), turn + 1
        grouped = _merged(grouped, links)
    left, right = (rows.select("band", F.col("root").alias(f"root_{s}"), F.struct("node", "set").alias(s)) for s in "ab")
    across = left.join(right, "band").where(
        (F.col("root_a") < F.col("root_b")) & _likely(F.col("a.set"), F.col("b.set"), least))
    pairs = stored(across.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(), "across")
    return _merged(grouped, _links(pairs, texts, size, least))


def near_duplicates(docs: DataFrame, size: int = SHINGLE, least: float = LEAST) -> DataFrame:
    """Per document the size of its shingle set, the least doc_id of its group and
    whether it is the one that stays."""
    marked = stored(docs.select("doc_id", "text").mapInArrow(_mark(size), _MARKED), "marked")
    sets = stored(marked.where("content is not null and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "bits", "parity")]), "sets")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(sets.select("node"), "node")
    index = sets.select("node", F.explode("bands").alias("band"))
    shared = index.groupBy("band").count().where("count > 1").select("band")
    grouped = sets.select("node", F.struct("n_shingles", "bits", "parity").alias("set"), F.col("node").alias("root"))
    grouped = _groups(stored(index.join(shared, "band"), "members"), grouped, texts, size, least)

    groups = sets.select("content", "node").join(grouped, "node").select("content", F.col("root").alias("component"))
    component = F.coalesce("component", "doc_id")
    return marked.join(groups, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
