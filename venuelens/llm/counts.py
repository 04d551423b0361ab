"""Token counts of a unigram tokenizer, without making tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each place
of a word.  Dynamic programming carries the best score and its number of pieces
to every place.  Ties go to the piece that starts first, as in the tokenizer, and
a character that no piece covers costs the unknown penalty and counts one token
per UTF-8 byte.

Pieces hold spaces only in front, so texts are cut where a run of spaces begins, and
each distinct word with its spaces is counted once per worker and remembered.

The vocabulary comes from a sentencepiece file whose scores are merge ranks;
Zipf's law turns a rank into a log-probability.  Defined results: null and empty
texts have no tokens, rows that repeat an id are counted each, an empty table gives
no rows, and long texts are counted whole.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.common import per_worker

PIECES = "piece_bpe_32k.model"
SPACE = "▁"
_RUNS = re.compile(f"{SPACE}+[^{SPACE}]*")
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 250_000


def vocabulary(folder: str | None = None, name: str = PIECES) -> list[tuple[str, float]]:
    """Pieces and log-probabilities; ``folder`` defaults to ``TOKENIZER_DIR``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    size = model.get_piece_size()
    ranks = [size if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) else -model.get_score(i)
             for i in range(size)]
    return [(model.id_to_piece(i), -math.log(2 + ranks[i])) for i in range(size)]


class PieceCounter:
    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces of the best segmentation of one word."""
        size, none = len(word), -math.inf
        best, pieces = [0.0] + [none] * size, [0] * (size + 1)
        done = 0

        def unknown_until(end: int) -> None:
            # Close the places before ``end``: an uncovered character is unknown.
            nonlocal done
            while done < end:
                if word[done] not in self.single and best[done] + self.unknown > best[done + 1]:
                    best[done + 1] = best[done] + self.unknown
                    pieces[done + 1] = pieces[done] + len(word[done].encode())
                done += 1

        for last, (length, score) in self.matches.iter(word):
            if last > done:
                unknown_until(last)
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], pieces[last + 1] = total, pieces[last + 1 - length] + 1
        unknown_until(size)
        return pieces[size]

    def _count_known(self, word: str) -> int:
        if (n := self.known.get(word)) is None:
            n = self.count(word)
            if len(self.known) < CACHED_WORDS:  # words met early are mostly the frequent ones
                self.known[word] = n
        return n

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        spaced = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        # The first word gets its space unless the text starts with one.
        spaced = pc.replace_substring_regex(spaced, "^ ", "")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        each = [self._count_known(SPACE + word) for word in coded.dictionary.to_pylist()]
        sums = np.concatenate([[0], np.cumsum(np.array(each, np.int64)[coded.indices.to_numpy()])])
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        full = pc.greater(pc.binary_length(texts.fill_null("")), 0).to_numpy(zero_copy_only=False)
        counts = np.diff(sums[np.concatenate([[0], ends])]) * full
        # Some pieces are runs of spaces, which the plain split tears apart.
        runs = pc.match_substring(spaced, "  ").to_numpy(zero_copy_only=False) | pc.starts_with(
            spaced, " ").to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(runs).tolist():
            text = SPACE + spaced[row].as_py().replace(" ", SPACE)
            counts[row] = sum(map(self._count_known, _RUNS.findall(text)))
        return counts


def token_count(text: Column, pieces: list[tuple[str, float]]) -> Column:
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = per_worker(hash(tuple(pieces)), lambda: PieceCounter(pieces))
        for texts in batches:
            rows = pa.array(texts, pa.string(), from_pandas=True)
            parts = [counter.count_all(rows.slice(at, 1000)) for at in range(0, len(rows), 1000)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]] | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document."""
    return docs.select("doc_id", token_count(F.col("text"), pieces or vocabulary()).alias("n_tokens"))
