"""Token-id files: whole texts encoded, grammar-compressed and written in order.

``write_token_files`` sorts documents by ``doc_id`` into ranges, encodes them,
ends each with an end id and packs runs of at most ``SHARD_IDS`` ids (or one
longer document) into shards.  A shard is one Parquet row: the document ids,
their id and symbol counts, the grammar's rules and expansion lengths, and the
compressed body.  Parquet keeps the files on whatever storage Spark writes to.

``read_token_files`` decodes them; ``decode_document`` decodes one document
without expanding the others.

Defined results: null and empty texts hold the end id alone; rows that share a
doc_id stay separate, in order of their texts; a null doc_id sorts first; an
empty table gives no shard.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm import grammar
from venuelens.llm.common import per_worker, release_memory, releasing, text_slices, work_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARD_IDS = 1 << 20
CACHED_WORDS = 500_000
_TOGETHER = 30

SHARD_SCHEMA = ("part int, first long, doc_ids array<long>, id_counts array<long>, symbol_counts array<long>, "
                "vocabulary int, rules binary, lengths binary, body binary")


# Letters whose lower case and composed form no normaliser disputes, and signs that end a word.
_LETTERS = "".join(chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if c not in (0xD7, 0xF7))
_SIGNS = "".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in "'<")
_SIMPLE = rf"^[{_LETTERS}]+[{re.escape(_SIGNS)}]*$"
_PLAIN = rf"^([{_LETTERS}]+|[\x00-;=-\x7f]*)$"
_ONLY_LETTERS = rf"^[{_LETTERS}]+$"


def _split(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Stems in lower case and the signs after them.  Other words stay whole; those with
    ``<`` keep their capitals, as special tokens are told apart by case."""
    simple = pc.match_substring_regex(words, _SIMPLE)
    stems = pc.if_else(simple, pc.utf8_rtrim(words, characters=_SIGNS), words)
    signs = pc.if_else(simple, pc.utf8_ltrim(words, characters=_LETTERS), "")
    return pc.if_else(pc.match_substring_regex(stems, _PLAIN), pc.utf8_lower(stems), stems), signs


class WordTable:
    """Ids of known words in flat arrays: about 40 bytes a word, where Python
    objects take several hundred."""

    def __init__(self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray):
        self.words, self.ids, self.lengths = words, ids, lengths
        self.starts = np.cumsum(lengths) - lengths

    def find(self, words: pa.Array) -> np.ndarray:
        """Row of each word, -1 where it isn't known."""
        return np.array(pc.index_in(words, value_set=self.words).fill_null(-1), np.int64)

    def joined(self, other: WordTable) -> WordTable:
        """A table of both, the rows of ``other`` last; their words differ."""
        return WordTable(pa.concat_arrays([self.words, other.words]), np.concatenate([self.ids, other.ids]),
                         np.concatenate([self.lengths, other.lengths]))


class WordEncoder:
    """Encodes with a tokenizer that drops white space.

    Such a tokenizer treats every run of text between ASCII white space alone,
    so each distinct word is encoded once and remembered.  New words go through
    the tokenizer together, parted by one of its special tokens.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.size = self.tokenizer.get_vocab_size()
        parts = json.loads(tokenizer_json)
        # Plain words in lower case are normal already, which saves half their time.
        self.plain = Tokenizer.from_str(json.dumps(parts | {"normalizer": None}))
        special = [t for t in parts["added_tokens"] if t["special"]][-1]
        self.mark, self.mark_id = special["content"], special["id"]
        self.spelling = self._spelling()
        self.known = WordTable(pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def _spelling(self) -> dict[int, str] | None:
        """How the model spells each letter, if the tokenizer hands it words of letters
        whole.  Such words can go to the model at once, in half the time."""
        split, letters = self.plain.pre_tokenizer, "".join(sorted(set(_LETTERS.lower())))
        if split is None:
            return None
        spelling = {ord(c): "".join(piece for piece, _ in split.pre_tokenize_str(c)) for c in letters}
        whole = [piece for piece, _ in split.pre_tokenize_str(letters)] == [letters.translate(spelling)]
        return spelling if whole else None

    def _learn(self, stems: pa.Array) -> WordTable:
        """Ids of new stems."""
        if self.spelling is None:
            return self._learn_together(stems)
        letters = pc.match_substring_regex(stems, _ONLY_LETTERS)
        words, tokenize = stems.filter(letters), self.plain.model.tokenize
        ids, lengths = array("I"), array("q")
        for word in words.to_pylist():
            found = tokenize(word.translate(self.spelling))
            ids.extend([token.id for token in found])
            lengths.append(len(found))
        table = WordTable(words, np.array(ids, np.uint32), np.array(lengths, np.int64))
        return table.joined(self._learn_together(stems.filter(pc.invert(letters))))

    def _learn_together(self, stems: pa.Array) -> WordTable:
        """Ids of stems that go through the whole tokenizer, many at once."""
        simple = pc.match_substring_regex(stems, _PLAIN)
        plain, rest = stems.filter(simple).to_pylist(), stems.filter(pc.invert(simple)).to_pylist()
        marked, other = [s for s in rest if self.mark in s], [s for s in rest if self.mark not in s]
        runs = [np.zeros(0, np.uint32)]  # the mark follows each word
        for tokenizer, group in ((self.plain, plain), (self.tokenizer, other)):
            for at in range(0, len(group), _TOGETHER):
                runs.append(np.array(tokenizer.encode_batch_fast(
                    [self.mark.join([*group[at:at + _TOGETHER], ""])], add_special_tokens=False)[0].ids, np.uint32))
        ids = np.concatenate(runs)
        lengths = np.diff(np.flatnonzero(ids == self.mark_id), prepend=-1) - 1
        alone = [np.array(self.tokenizer.encode(s, add_special_tokens=False).ids, np.uint32) for s in marked]
        return WordTable(pa.array([*plain, *other, *marked], pa.string()),
                         np.concatenate([ids[ids != self.mark_id], *alone]),
                         np.concatenate([lengths, np.array([len(a) for a in alone], np.int64)]))

    def _ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each.  Capitals and
        closing signs are split off, so that variants of a word share its encoding.
        Words met early are mostly the frequent ones; once full, memory keeps them."""
        coded = pa.concat_arrays(_split(words)).dictionary_encode()
        stems, table = coded.dictionary, self.known
        rows = table.find(stems)
        new = np.flatnonzero(rows < 0)
        if len(new):
            learnt = self._learn(stems.take(pa.array(new)))
            rows[new] = len(table.words) + learnt.find(stems.take(pa.array(new)))
            table = table.joined(learnt)
            if len(table.words) <= CACHED_WORDS:
                self.known = table
        rows = rows[coded.indices.to_numpy()].reshape(2, -1).T.reshape(-1)
        ids = grammar.gather(rows, table.starts, table.lengths, table.ids)
        return ids, table.lengths[rows].reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        flat, lengths = self._ids(coded.dictionary.cast(pa.string()))
        index = coded.indices.to_numpy(zero_copy_only=False)
        ids = grammar.gather(index, np.cumsum(lengths) - lengths, lengths, flat)
        ends = np.concatenate([[0], np.cumsum(lengths[index])])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(ends[bounds])


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then the next: these shrink better in files."""
    return numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _pack(part: int, first: int, doc_ids: list, ids: np.ndarray, counts: np.ndarray,
          vocabulary: int) -> pa.RecordBatch:
    body, rules = grammar.compress(ids, vocabulary, END_ID)
    lengths = grammar.expansion_lengths(rules, vocabulary)
    # Each document's symbols end where its ids end: the end id is never paired.
    sizes = np.concatenate([np.ones(vocabulary, np.int64), lengths])[body]
    symbols = np.diff(np.searchsorted(np.cumsum(sizes), np.cumsum(counts)) + 1, prepend=0)
    row = {"part": part, "first": first, "doc_ids": doc_ids, "id_counts": counts.tolist(),
           "symbol_counts": symbols.tolist(), "vocabulary": vocabulary, "rules": _planes(rules.T),
           "lengths": _planes(lengths), "body": _planes(body)}
    return pa.RecordBatch.from_pylist([row], schema=_ARROW)


_ARROW = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("id_counts", pa.list_(pa.int64())), ("symbol_counts", pa.list_(pa.int64())),
                    ("vocabulary", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()),
                    ("body", pa.binary())])


def _shards(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(hash(tokenizer_json), lambda: WordEncoder(tokenizer_json))
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, held, counts, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            release_memory()  # what encoding took, before compression takes as much
            return _pack(part, first, doc_ids, np.concatenate(held), np.concatenate(counts), encoder.size)

        for batch in (piece for whole in batches for piece in text_slices(whole, "text")):
            ids, each = encoder.encode(batch.column("text"))
            ends = np.cumsum(each)
            ids, each = np.insert(ids, ends, END_ID), each + 1
            if size and size + len(ids) > SHARD_IDS:
                yield packed()
                first += size
                doc_ids, held, counts, size = [], [], [], 0
            doc_ids += batch.column("doc_id").to_pylist()
            held.append(ids)
            counts.append(each)
            size += len(ids)
        if size:
            yield packed()

    return run


def token_shards(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per shard, documents in ascending doc_id order over all parts."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(releasing(_shards(tokenizer_json)), SHARD_SCHEMA)


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer's definition; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    token_shards(docs, tokenizer_json).write.option("compression", "zstd").parquet(path)


def _decoder(row: dict) -> tuple[grammar.Decoder, np.ndarray]:
    rules = _numbers(row["rules"]).reshape(2, -1).T
    return grammar.Decoder(rules, _numbers(row["lengths"]), row["vocabulary"]), _numbers(row["body"])


def decode_document(row: dict, place: int) -> np.ndarray:
    """Ids of the document at ``place`` in a shard row, end id included."""
    decoder, body = _decoder(row)
    start = sum(row["symbol_counts"][:place])
    return decoder.expand(body[start:start + row["symbol_counts"][place]])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
        decoder, body = _decoder(row)
        ids = decoder.expand(body).astype("<u4")
        data, ends = memoryview(ids).cast("B"), np.cumsum(row["id_counts"])
        starts = ends - row["id_counts"]
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["part"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
             pa.array(row["first"] + starts, pa.int64()), pa.array(row["id_counts"], pa.int64()),
             pa.array(sums, pa.int64())],
            names=["part", "doc_id", "place", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, decoded from the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` over its ids as
    little-endian 32-bit integers."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    found = shards.mapInArrow(releasing(_documents), "part int, doc_id long, place long, n_tokens long, ids_crc32 long")
    # One row per part of the sorted range: as many as the writing job had tasks.
    sizes = shards.select("part", F.expr("aggregate(id_counts, 0L, (a, b) -> a + b)").alias("ids"))
    before = sizes.groupBy("part").agg(F.sum("ids").alias("ids")).select(
        "part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    return found.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer_json: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and report what they hold."""
    path = work_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_json or tokenizer_text())
    return read_token_files(docs.sparkSession, path)
