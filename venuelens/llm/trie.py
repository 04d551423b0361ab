"""Prefix trie of conversations: what they share, and what sharing it saves.

Every distinct sequence of opening turns is a node.  Conversations become paths of
turn digests, sorted so that equal openings stand together, and are cut into
shards.  A shard's trie is a string of balanced parentheses: a node opens, holds
its children and closes.  ``Parentheses`` finds where a node closes through the
least and greatest excess of blocks; everything about its subtree is then a
difference of two running sums.

Only nodes on a shard's first and last path can go on in the next shard.  These
spines, two paths a shard, meet in one small trie that adds up their parts.

Defined results: null roles and texts count as empty; a conversation without turns
ends at the root; conversations without an id are left out; rows that repeat an id
are separate members; an empty table has no nodes.  A text of any length counts
through its digest and number of words.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import stored, word_count

SHARD = 1 << 15
BLOCK = 64
_NONE = np.iinfo(np.int64).max

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
         + ", ".join(f"{c} long" for c in _COUNTS) + ", ends_sha256 string")
_PARTS = ("members", "least", "children", "leaves", "saved")
_SPINE = "path array<binary>, words array<long>, " + ", ".join(f"{p} array<long>" for p in _PARTS)
_ENDS = "key binary, first long, ids string"


class Parentheses:
    """Balanced parentheses (1 opens, 0 closes) with a tree over blocks that holds
    the range of the excess in each."""

    def __init__(self, bits: np.ndarray):
        excess = np.cumsum(2 * bits.astype(np.int64) - 1)
        self.blocks = 1 << max(0, (-(-len(excess) // BLOCK) - 1).bit_length())
        self.excess = np.pad(excess, (0, self.blocks * BLOCK - len(excess)), constant_values=-1).reshape(-1, BLOCK)
        self.low, self.high = (np.concatenate([np.zeros(self.blocks, np.int64), ends])
                               for ends in (self.excess.min(axis=1), self.excess.max(axis=1)))
        for k in range(self.blocks - 1, 0, -1):
            self.low[k] = min(self.low[2 * k], self.low[2 * k + 1])
            self.high[k] = max(self.high[2 * k], self.high[2 * k + 1])

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at these places close."""
        return np.concatenate([self._find(opens[at:at + (1 << 14)]) for at in range(0, len(opens), 1 << 14)])

    def _find(self, opens: np.ndarray) -> np.ndarray:
        block, place = np.divmod(opens, BLOCK)
        target = self.excess[block, place] - 1
        hit = (self.excess[block] == target[:, None]) & (np.arange(BLOCK) > place[:, None])
        away = np.flatnonzero(~hit.any(axis=1))
        if len(away):
            wanted, node = target[away], block[away] + self.blocks

            def holds(k: np.ndarray) -> np.ndarray:
                return (self.low[k] <= wanted) & (wanted <= self.high[k])

            # Up to the first neighbour on the right that reaches the excess, then down.
            while (up := (node % 2 == 1) | ~holds(node | 1)).any():
                node = np.where(up, node // 2, node)
            node = node + 1
            while (down := node < self.blocks).any():
                left = np.where(down, 2 * node, node)
                node = np.where(down & ~holds(left), left + 1, left)
            block[away] = node - self.blocks
            hit[away] = self.excess[block[away]] == wanted[:, None]
        return block * BLOCK + hit.argmax(axis=1)


class Trie:
    """Nodes of sorted paths, in the order in which they open."""

    def __init__(self):
        self.path: list[bytes] = []
        self.open, self.bits, self.parents, self.depths, self.words = [0], [1], [0], [0], [0]
        self.parts = {p: [0] for p in _PARTS} | {"least": [_NONE]}

    def add(self, path: list[bytes], words: list[int]) -> list[int]:
        """Nodes on a path, the root first."""
        same = next((d for d, (a, b) in enumerate(zip(self.path, path)) if a != b), min(len(self.path), len(path)))
        self.bits += [0] * (len(self.path) - same)
        del self.open[same + 1:]
        for depth in range(same, len(path)):
            self.bits.append(1)
            self.parents.append(self.open[-1])
            self.depths.append(depth + 1)
            self.words.append(words[depth])
            self.open.append(len(self.parents) - 1)
            for part, values in self.parts.items():
                values.append(_NONE if part == "least" else 0)
        self.path = path
        return list(self.open)

    def totals(self) -> dict[str, np.ndarray]:
        """Least member and counts of every node, its whole subtree included."""
        bits = np.array(self.bits + [0] * len(self.open), np.int8)
        opens, nodes = np.flatnonzero(bits), np.arange(len(self.parents))
        ends = nodes + (Parentheses(bits).find_close(opens) - opens + 1) // 2

        def within(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[ends] - sums[nodes]

        part = {name: np.array(values, np.int64) for name, values in self.parts.items()}
        children = part["children"] + np.bincount(self.parents[1:], minlength=len(nodes))
        members = within(part["members"])
        leaf = (bits[opens + 1] == 0) & (part["children"] == 0)
        own = (members - 1) * np.array(self.words, np.int64)
        least = np.minimum.reduceat(np.append(part["least"], _NONE), np.stack([nodes, ends], 1).ravel())[::2]
        return {"conv_id": least, "n_convs": members, "n_children": children,
                "n_leaves": within(part["leaves"] + leaf), "saved_tokens": within(part["saved"] + own)}


def _keys(path: list[bytes]) -> list[bytes]:
    """A name for every node on a path, the same in all shards."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for turn in [b"", *path]:
        state.update(turn)
        keys.append(state.digest())
    return keys


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


_ROW = pa.schema([
    ("node", pa.struct([("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()),
                        ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS],
                        ("ends_sha256", pa.string())])),
    ("spine", pa.struct([("path", pa.list_(pa.binary())), ("words", pa.list_(pa.int64())),
                         *[(p, pa.list_(pa.int64())) for p in _PARTS]])),
    ("ends", pa.struct([("key", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))])


def _shard(rows: list[tuple[int, list[bytes], list[int]]]) -> Iterator[dict]:
    """Finished nodes of a shard, its spines, and the members that end on them."""
    trie, ends, spines = Trie(), {}, []
    for place, (conv_id, path, words) in enumerate(rows):
        nodes = trie.add(path, words)
        ends.setdefault(nodes[-1], []).append(conv_id)
        if place in (0, len(rows) - 1):
            spines.append((path, words, nodes))
    for node, ids in ends.items():
        trie.parts["members"][node], trie.parts["least"][node] = len(ids), min(ids)
    totals = {name: values.tolist() for name, values in trie.totals().items()}
    keys = {node: key for path, _, nodes in spines for node, key in zip(nodes, _keys(path))}

    parts = {node: {p: trie.parts[p][node] for p in _PARTS} for node in keys}
    for node, parent in enumerate(trie.parents):
        if node in keys:
            continue
        found = {name: values[node] for name, values in totals.items()}
        if parent in keys:
            on = parts[parent]
            on["members"] += found["n_convs"]
            on["least"] = min(on["least"], found["conv_id"])
            on["children"] += 1
            on["leaves"] += found["n_leaves"]
            on["saved"] += found["saved_tokens"]
        yield {"node": {"parent_key": keys.get(parent), "depth": trie.depths[node], "ends_sha256": _digest(ends.get(node, [])),
                        "parent_conv_id": None if parent in keys else totals["conv_id"][parent], **found}}
    empty = dict.fromkeys(_PARTS, 0) | {"least": _NONE}
    for path, words, nodes in spines:
        # What both paths share counts once.
        held = [parts.pop(node, empty) for node in nodes]
        yield {"spine": {"path": path, "words": words, **{p: [h[p] for h in held] for p in _PARTS}}}
    for node, key in keys.items():
        if node in ends:
            yield {"ends": {"key": key, "first": ends[node][0], "ids": ",".join(map(str, ends[node]))}}


def _tables(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == 5000:
            yield pa.RecordBatch.from_pylist(batch, schema=schema)
            batch = []
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema=schema)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        held = []
        for batch in batches:
            held += zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words")))
            while len(held) >= SHARD:
                yield from _shard(held[:SHARD])
                held = held[SHARD:]
        if held:
            yield from _shard(held)

    return _tables(rows(), _ROW)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes on the spines of all shards, which come in order."""
    trie, keys = Trie(), {}
    for spine in (row for batch in batches for row in batch.to_pylist()):
        nodes = trie.add(spine["path"], spine["words"])
        keys |= zip(nodes, _keys(spine["path"]))
        for part, values in trie.parts.items():
            for node, value in zip(nodes, spine[part]):
                values[node] = min(values[node], value) if part == "least" else values[node] + value
    if keys:
        totals = {name: values.tolist() for name, values in trie.totals().items()}
        yield from _tables(({"key": keys[node], "depth": trie.depths[node],
                             "parent_conv_id": totals["conv_id"][parent] if node else None,
                             **{name: values[node] for name, values in totals.items()}}
                            for node, parent in enumerate(trie.parents)), pa.schema(_ROW.field("node").type))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the joined ids of each key; its parts come in order."""
    def rows() -> Iterator[dict]:
        key = state = None
        for part in (row for batch in batches for row in batch.to_pylist()):
            if part["key"] != key:
                if state:
                    yield {"end_key": key, "digest": state.hexdigest()}
                key, state = part["key"], hashlib.sha256(part["ids"].encode())
            else:
                state.update(b"," + part["ids"].encode())
        if state:
            yield {"end_key": key, "digest": state.hexdigest()}

    return _tables(rows(), pa.schema([("end_key", pa.binary()), ("digest", pa.string())]))


def _turn(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    named = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.substring(F.sha2(named, 256), 1, 32))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (``conv_id`` and
    ``turns``, an array of ``role`` and ``text``).

    ``conv_id`` is the least member and, with ``depth``, names the node.
    ``saved_tokens`` are the words that need not be read again when members share
    the subtree's turns.  ``ends_sha256`` is the digest of the comma-joined ids of
    the members that end there."""
    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    paths = conversations.where("conv_id is not null").select(
        "conv_id", F.transform(turns, _turn).alias("path"),
        F.transform(turns, lambda t: word_count(t["text"])).alias("words"))
    parts = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        _shards, f"node struct<{_NODE}>, spine struct<{_SPINE}>, ends struct<{_ENDS}>"), "tries")

    # Two paths a shard: small enough for one task at any size of the table.
    spines = parts.where("spine is not null").select("spine.*").repartition(1).sortWithinPartitions("path")
    ends = parts.where("ends is not null").select("ends.*").repartition("key").sortWithinPartitions("key", "first")
    merged = stored(spines.mapInArrow(_merge, _NODE).join(
        ends.mapInArrow(_ends, "end_key binary, digest string"), F.col("key") == F.col("end_key"), "left").withColumn(
        "ends_sha256", F.coalesce("digest", F.lit(_digest([])))).drop("end_key", "digest"), "spines")

    upper = merged.select(F.col("key").alias("upper_key"), F.col("conv_id").alias("upper"))
    finished = parts.where("node is not null").select("node.*").join(
        upper, F.col("parent_key") == F.col("upper_key"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "upper"))
    names = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    return finished.select(*names).unionByName(merged.select(*names))
