"""Find benchmark items inside documents, paraphrased ones included.

1. Documents become lists of hashed words, kept on shared storage.
2. A randomised singular value decomposition of the TF-IDF matrix of all
   passages gives a latent space.  Each passage is added, with a random sign, to
   one of ``RANK`` sums; the left singular vectors of that sketch stand for the
   matrix's own.  The leading eighth of the vectors is left out: it tells the
   language of a passage, not its content.  Tasks send sketches of a fixed size, so the driver receives
   ``BUCKETS`` rows at any scale.
3. Windows of every document are compared with the items by cosine in that space.
   An item of n words is sought in windows of the next power of two, half
   overlapping; those at ``COSINE`` or above are read word by word.
4. An item counts as held where the longest common subsequence has ``SURE`` of
   its words, or ``LIKELY`` of them together with the answer (the item's last
   sentence), in a stretch of up to ``STRETCH`` times its length.
5. Foreign or repeated words around a match lower the cosine of its window.  But
   a stretch that counts must hold some of any large enough choice of the item's
   words.  So stretches with enough of the item's rarest words are read as well, and
   no match is lost, whatever surrounds it.
6. The cosine reported tells how close the words found at that place are to the
   item as a whole.

Items are a stated query set: they are compared with all rows in blocks of
``ITEMS``.  Defined results: items under ``SHORTEST`` words are reported
where all their words follow each other; null and empty texts and items without
words hold nothing and are held by none; repeated rows are reported once per
document and item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import releasing, stored

SLOTS = 1 << 16
BUCKETS = 1 << 14
RANK = 64
PASSAGE = 64
SHORTEST = 8
SURE = 0.75
LIKELY = 0.6
ANSWER = 0.9
STRETCH = 2
COSINE = 0.5
BLOCK = 8
_SPAN = 1 << 18
ITEMS = 4096


# Scripts without spaces: signs that are words by themselves, and letters that are not.
_SIGNS = (r"\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff"
          r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\x{20000}-\x{3ffff}")
_LETTERS = r"\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff"
_OTHERS = rf"[\p{{L}}\p{{N}}&&[^{_SIGNS}{_LETTERS}]]++"


def hashed_words(text: Column) -> Column:
    """Lower-case words of letters and digits as numbers.

    Chinese and Japanese signs are words of their own; in Thai, Lao, Khmer and
    Burmese, pairs of neighbouring letters are."""
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")
    cut = F.regexp_extract_all(text, F.lit(
        rf"(?=([{_SIGNS}]|[{_LETTERS}]{{2}}|{_OTHERS}))(?:[{_SIGNS}{_LETTERS}]|{_OTHERS})"), F.lit(1))
    words = F.when(text.rlike(rf"[\u0e01-\x{{3ffff}}&&[{_SIGNS}{_LETTERS}]]"), cut).otherwise(spaced)
    return F.transform(words, lambda w: F.hash(w))


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All words of a batch in a row, and where each document starts and ends."""
    column = batch.column("words")
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(TaskContext.get().partitionId())
    sums, seen, passages = np.zeros(BUCKETS * RANK), np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        words, offsets = _lists(batch)
        counts = np.diff(offsets)
        firsts = np.cumsum(-(-counts // PASSAGE)) - -(-counts // PASSAGE)
        place = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
        passage = np.repeat(firsts, counts) + place // PASSAGE
        total = int(passage[-1]) + 1 if len(passage) else 0
        column, sign = random.integers(0, RANK, total), random.choice([-1.0, 1.0], total)
        for at in range(0, len(words), 1 << 20):
            pairs = np.sort(passage[at:at + (1 << 20)] * BUCKETS + words[at:at + (1 << 20)] % BUCKETS)
            pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
            row, bucket = pairs // BUCKETS, pairs % BUCKETS
            seen += np.bincount(bucket, minlength=BUCKETS)
            sums += np.bincount(bucket * RANK + column[row], weights=sign[row], minlength=BUCKETS * RANK)
        passages += total
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS + 1), pa.int32()), pa.array(np.append(seen, passages)),
         *[pa.array(np.append(c, 0.0)) for c in sums.reshape(BUCKETS, RANK).T]],
        names=["bucket", "seen", *[f"s{k}" for k in range(RANK)]])


def latent_space(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Latent coordinates of one occurrence of each bucket (a row per bucket),
    and the number of passages that hold the bucket."""
    columns = [f"s{k}" for k in range(RANK)]
    parts = words.mapInArrow(releasing(_sketch), "bucket int, seen long, " + ", ".join(f"{c} double" for c in columns))
    sums = parts.groupBy("bucket").agg(F.sum("seen").alias("seen"), *[F.sum(c).alias(c) for c in columns])
    table = sums.toPandas().set_index("bucket").reindex(range(BUCKETS + 1), fill_value=0)
    passages, seen = max(int(table["seen"].iloc[-1]), 1), table["seen"].to_numpy()[:-1]
    weight = np.log1p(passages / (1 + seen))
    left, sizes, _ = np.linalg.svd(weight[:, None] * table[columns].to_numpy()[:-1], full_matrices=False)
    rank = int((sizes > 1e-6 * sizes[0]).sum()) if sizes[0] > 0 else 0
    used = slice(rank // 8, rank)
    return (weight[:, None] * left[:, used] * (passages ** 0.5 / sizes[used])).astype(np.float32), seen


@dataclass(frozen=True)
class Item:
    item_id: object
    words: tuple[int, ...]
    answer: tuple[int, ...]

    @property
    def short(self) -> bool:
        return len(self.words) < SHORTEST

    @property
    def hits(self) -> int:
        """How many of its ``rare`` words any match holds."""
        return 1 if self.short else ceil(LIKELY * len(self.words) - 1e-9) // 2

    def rare(self, seen: np.ndarray) -> set[int]:
        """The words at its rarest places.  A match leaves out at most
        ``1 - LIKELY`` of all places, so it holds ``hits`` of these.  Short items are
        matched whole, so one word will do."""
        left_out = 0 if self.short else len(self.words) - ceil(LIKELY * len(self.words) - 1e-9)
        return set(sorted(self.words, key=lambda w: seen[w % BUCKETS])[:left_out + self.hits])


def benchmark_items(benchmark: DataFrame) -> list[Item]:
    rows = benchmark.select("item_id", hashed_words(F.col("text")).alias("words"),
                            hashed_words(F.try_element_at(F.filter(
                                F.split("text", r"[.?!。？！\n]+"), lambda s: s.rlike(r"[\p{L}\p{N}]")),
                                F.lit(-1))).alias("answer")).distinct().collect()
    return [Item(r.item_id, tuple(r.words), tuple(r.answer)) for r in rows if r.words]


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has a bit for every
    place at which the item holds a word."""
    full = (1 << length) - 1
    rest = full
    for word in words:
        if mask := masks.get(word):
            hit = rest & mask
            rest = ((rest + hit) | (rest - hit)) & full
    return length - rest.bit_count()


def _masks(words: tuple[int, ...]) -> dict[int, int]:
    out: dict[int, int] = {}
    for place, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << place
    return out


def _cosine(a: np.ndarray, b: np.ndarray) -> float:
    return float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-6))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


class _Windows:
    """Where windows of texts are close to items in the latent space."""

    def __init__(self, items: list[Item], space: np.ndarray):
        self.space = np.append(space, np.zeros_like(space[:1]), axis=0)  # the last row fills short blocks
        self.scales: dict[int, list[int]] = {}
        for k, item in enumerate(items):
            if not item.short:
                self.scales.setdefault(max(2 * BLOCK, 1 << (len(item.words) - 1).bit_length()), []).append(k)
        self.vectors = _unit(np.stack([space[np.array(i.words) % BUCKETS].sum(axis=0) for i in items]))

    def _blocks(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sums over blocks of up to ``BLOCK`` words; the last bucket belongs to none."""
        sizes, total = np.diff(starts, append=len(buckets) - 1), self.space[buckets[starts]]
        for nth in range(1, BLOCK):
            total += self.space[buckets[np.where(nth < sizes, starts + nth, -1)]]
        return total

    def find(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Document, item, and where the window starts and ends.  Texts are read in
        spans, which bounds memory; what a cut parts is left to the rare words."""
        for at in range(0, len(words) if self.scales else 0, _SPAN):
            part = words[at:at + _SPAN]
            inner = offsets[(offsets > at) & (offsets < at + len(part))] - at
            edges = np.unique(np.concatenate([[0], inner, [len(part)]]))
            blocks = -(-np.diff(edges) // BLOCK)
            ends = np.cumsum(blocks)
            place = np.arange(ends[-1]) - np.repeat(ends - blocks, blocks)
            starts = np.repeat(edges[:-1], blocks) + BLOCK * place
            sums = np.zeros((len(starts) + 1, self.space.shape[1]))
            np.cumsum(self._blocks(np.append(part % BUCKETS, BUCKETS), starts), axis=0, dtype=float, out=sums[1:])
            last, starts = np.repeat(ends, blocks), np.append(starts, len(part))
            for width, mine in self.scales.items():
                first = np.flatnonzero(place % (width // BLOCK // 2) == 0)
                end = np.minimum(first + width // BLOCK, last[first])
                close = _unit((sums[end] - sums[first]).astype(np.float32)) @ self.vectors[mine].T
                for w, q in zip(*(x.tolist() for x in np.nonzero(close >= COSINE))):
                    start = at + int(starts[first[w]])
                    yield int(np.searchsorted(offsets, start, "right")) - 1, mine[q], start, at + int(starts[end[w]])


class _Places:
    """Where texts hold enough of the items' rare words."""

    def __init__(self, items: list[Item], seen: np.ndarray):
        pairs = np.array(sorted({(w, k) for k, i in enumerate(items) for w in i.rare(seen)}), np.int64)
        self.items = pairs[:, 1]
        self.words, self.firsts, self.counts = np.unique(pairs[:, 0], return_index=True, return_counts=True)
        self.known = np.zeros(SLOTS, bool)
        self.known[self.words % SLOTS] = True
        self.hits = np.array([i.hits for i in items])
        self.reach = np.array([STRETCH * len(i.words) for i in items])
        self.short = np.array([len(i.words) if i.short else 0 for i in items])
        self.whole = np.array([(i.words if i.short else ()) + (0,) * (SHORTEST - self.short[k])
                               for k, i in enumerate(items)], np.int64)
        self.before = np.array([i.words.index(min(i.rare(seen))) if i.short else 0 for i in items])

    def find(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Document, item, and the first and last of the rare words."""
        place = np.flatnonzero(self.known[words % SLOTS])
        row = np.minimum(np.searchsorted(self.words, words[place]), len(self.words) - 1)
        same = self.words[row] == words[place]
        place, row = place[same], row[same]
        counts = self.counts[row]
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = self.items[np.repeat(self.firsts[row], counts) + nth] * (len(words) + 1) + np.repeat(place, counts)
        keys.sort()
        item, place = np.divmod(keys, len(words) + 1)
        last = np.arange(len(keys)) + self.hits[item] - 1
        first = np.flatnonzero(last < len(keys))
        last = last[first]
        near = (item[last] == item[first]) & (place[last] - place[first] < self.reach[item[first]])
        first, last = first[near], last[near]
        doc = np.searchsorted(offsets, place[first], "right") - 1
        item, first, last = item[first], place[first], place[last]
        size, start = self.short[item], first - self.before[item]
        good = (last < offsets[doc + 1]) & ((size == 0) | (start >= offsets[doc]) & (start + size <= offsets[doc + 1]))
        for nth in range(SHORTEST - 1):
            check = np.flatnonzero(good & (nth < size))
            good[check] = words[start[check] + nth] == self.whole[item[check], nth]
        return zip(*(x[good].tolist() for x in (doc, item, first, last)))


def _search(items: list[Item], space: np.ndarray, seen: np.ndarray):
    """Task that finds the items in its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, places = _Windows(items, space), _Places(items, seen)
        masks = [(_masks(i.words), _masks(i.answer)) for i in items]
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            words, offsets = _lists(batch)
            found, done = {}, (-1, -1, 0)
            for doc, k, start, end in windows.find(words, offsets):
                if (doc, k) in found and found[doc, k]["common"] == 1:
                    continue
                reach = STRETCH * len(items[k].words)
                low = max(offsets[doc], start - max(0, reach - (end - start)) // 2)
                near = words[low:min(offsets[doc + 1], low + reach)]
                held = [p for p, w in enumerate(near.tolist()) if w in masks[k][0]]
                if held:
                    rarest = low + min(held, key=lambda p: seen[near[p] % BUCKETS])
                    _check(items[k], masks[k], (doc, k), near.tolist(), rarest, words, offsets, space, found)
            for doc, k, first, last in places.find(words, offsets):
                reach = STRETCH * len(items[k].words)
                if (doc, k) == done[:2] and first + reach <= done[2]:
                    continue
                if (doc, k) in found and found[doc, k]["common"] == 1:
                    continue
                # Read a little further, so that the next few places need no look of their own.
                end = min(offsets[doc + 1], first + reach + len(items[k].words) // 4)
                done = doc, k, end if end < offsets[doc + 1] else end + reach
                _check(items[k], masks[k], (doc, k), words[max(offsets[doc], last + 1 - reach):end].tolist(),
                       first, words, offsets, space, found)
            if found:
                ids = batch.column("doc_id")
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": ids[d].as_py(), "item": k, **row} for (d, k), row in found.items()],
                    schema=_FOUND)

    return run


_FOUND = pa.schema([("doc_id", pa.int64()), ("item", pa.int32()), ("at_word", pa.int64()),
                    ("cosine", pa.float64()), ("common", pa.float64()), ("answered", pa.bool_())])


def _check(item, masks, key, near, first, words, offsets, space, found) -> None:
    """Compare an item with the words near a place; keep the best match."""
    common = common_subsequence(masks[0], len(item.words), near) / len(item.words)
    if common < LIKELY or common <= found.get(key, {"common": 0})["common"]:
        return
    answered = common_subsequence(masks[1], len(item.answer), near) >= ANSWER * len(item.answer)
    if common >= SURE or answered:
        start = max(offsets[key[0]], first - item.words.index(words[first]))
        here = words[start:min(offsets[key[0] + 1], start + len(item.words))]
        cosine = _cosine(*(space[np.array(w) % BUCKETS].sum(axis=0) for w in (item.words, here)))
        found[key] = {"at_word": int(start - offsets[key[0]]), "cosine": cosine, "common": common, "answered": answered}


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``,
    ``item_id``, the word at which the match starts, its cosine, the share of the
    item's words found in order, and whether the answer is there."""
    spark = docs.sparkSession
    items = benchmark_items(benchmark)
    words = stored(docs.select("doc_id", hashed_words(F.col("text")).alias("words")), "words")
    space, seen = latent_space(words)
    found = spark.createDataFrame([], "doc_id long, item int, at_word long, cosine double, common double, answered boolean")
    for at in range(0, len(items), ITEMS):
        part = words.mapInArrow(releasing(_search(items[at:at + ITEMS], space, seen)), found.schema)
        found = found.union(part.withColumn("item", F.col("item") + at))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame([(k, i.item_id) for k, i in enumerate(items)], f"item int, item_id {kind}")
    best = F.max_by(F.struct("at_word", "cosine", "common", "answered"), F.struct("common", "cosine", "at_word"))
    return found.groupBy("doc_id", "item").agg(best.alias("best")).join(F.broadcast(names), "item").select(
        "doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item; columns as they came."""
    leaks = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
