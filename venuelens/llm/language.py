"""Language identification by compression.

Each language gets a zstandard dictionary of raw sample text.  A document is
encoded once per dictionary; the language whose dictionary makes it smallest
wins.  When the runner-up is almost as small, the answer is marked unreliable.

The dictionaries come from a bounded sample (``rows`` documents of each
language, ``chars`` characters of each); prediction reads whole texts, in
blocks of ``BLOCK`` bytes so that a long document's own history does not drown
the dictionary.

Defined results: null text, empty text and text without a letter give
``und`` with score 0, unreliable.  Equal sizes go to the language that sorts
first, with score 0.  Without any labelled text every answer is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.common import per_worker, releasing

UNDETERMINED = "und"
BLOCK = 2048
LEVEL = 3
# Share of the runner-up's size by which the winner must be smaller.
MIN_MARGIN = 0.005

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Raw dictionary text per language, in code-point order of the names."""

    dictionaries: tuple[tuple[str, bytes], ...]


def letters_only(text: str | None) -> bytes:
    """Lower-case letters, with one space before, between and after words;
    empty when the text has no letter."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Signs such as a superscript two are word characters but no letters.
    return f" {words} ".encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  rows: int = 400, chars: int = 600) -> LanguageModel:
    """Dictionaries from at most ``rows`` different texts per language, those
    with the least hashes, ``chars`` characters each.  The sample is at most
    ``rows * chars`` characters per language whatever the table's size."""
    pick = F.shiftrightunsigned(F.xxhash64(text), 1)
    texts = labelled.select(
        F.col(lang).alias("lang"), pick.alias("pick"), F.substring(F.col(text), 1, chars).alias("part"),
    ).where(F.col("lang").isNotNull() & F.col("part").rlike(r"\p{L}"))
    # Hashes spread evenly, so this bound leaves about four times the rows
    # wanted, and no language gathers more than that in one task.
    counts = texts.groupBy("lang").agg(F.approx_count_distinct("pick").alias("different"))
    low = texts.join(F.broadcast(counts), "lang").where(
        F.col("pick") / float(1 << 63) * F.col("different") < 4 * rows).select("lang", "pick", "part").distinct()
    order = Window.partitionBy("lang").orderBy("pick", "part")
    chosen = low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows)
    parts: dict[str, list[str]] = {}
    for row in chosen.select("lang", "place", "part").orderBy("lang", "place").collect():
        parts.setdefault(row.lang, []).append(row.part)
    return LanguageModel(tuple((name, b" ".join(map(letters_only, dict.fromkeys(parts[name]))))
                               for name in sorted(parts)))


def _encoders(model: LanguageModel) -> list:
    import zstandard

    made = []
    for _, data in model.dictionaries:
        words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=words, write_checksum=False, write_dict_id=False))
    return made


def _classify(text: str | None, names: list[str], encoders: list) -> tuple[str, float]:
    data = letters_only(text)
    if not data or not names:
        return UNDETERMINED, 0.0
    blocks = [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)]
    sizes = [sum(len(e.compress(b)) for b in blocks) for e in encoders]
    order = sorted(range(len(sizes)), key=sizes.__getitem__)
    if len(order) == 1:
        return names[0], 1.0
    best, second = sizes[order[0]], sizes[order[1]]
    return names[order[0]], (second - best) / second


def language_of(text: Column, model: LanguageModel, min_margin: float = MIN_MARGIN) -> Column:
    """Struct ``lang``, ``score`` (relative margin, 0 to 1) and ``reliable``."""

    @F.pandas_udf("lang string, score double, reliable boolean")
    @releasing
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [name for name, _ in model.dictionaries]
        encoders = per_worker(hash(model), lambda: _encoders(model))
        for texts in batches:
            found = [_classify(t, names, encoders) for t in texts]
            out = pd.DataFrame(found, columns=["lang", "score"])
            out["reliable"] = (out["lang"] != UNDETERMINED) & (out["score"] >= min_margin)
            yield out

    return classify(text)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents whose language is told reliably; columns as they came."""
    return docs.where(language_of(F.col(text), model)["reliable"])


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents outside the held-out quarter (by checksum of the id)."""
    return docs.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4 == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, and whether it was held out of
    the sample that the dictionaries come from."""
    model = fit_languages(training_rows(docs))
    answer = language_of(F.col("text"), model)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), answer.alias("a")).select(
        "doc_id", "held_out", F.col("a.lang").alias("lang_pred"), F.col("a.score").alias("score"),
        F.col("a.reliable").alias("reliable"))
