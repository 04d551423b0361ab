"""Licence recognition by sentences.

Known licence sentences are sought where a sentence may start: at a line's start
or after a mark.  They end likewise.  Within them only the words count, so they
may be wrapped over lines, with comment marks in front of each, and hold colons
and semicolons.  What remains of a document is the ordered list of their
identifiers, which ordered rules turn into licences: a rule holds when its
identifiers occur in this order, other sentences between them or not.  Sentences,
licence names and rules are kept in ``licences.json``.

Everything is DataFrame code within one row: nothing is shuffled, and a passage
that very many documents share costs no more than any other.

Defined results: null, empty and unlicensed texts have empty lists; a licence is
named once however often its sentences repeat.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATA = json.loads(Path(__file__).with_name("licences.json").read_text("utf-8"))
# Known licence sentences, lower case with single spaces; ``*`` stands for up to twelve words.
_BY_ID: dict[str, list[str]] = _DATA["sentences"]
SENTENCES = {name: wordings[0] for name, wordings in _BY_ID.items()}
# Licences and the identifiers that must occur in order; any rule of a licence will do.
# Those after a ``!`` must not follow before the first one occurs again.
RULES = [(name, [f"{name}-notice"]) for name in _DATA["names"]] + [(name, ids) for name, ids in _DATA["rules"]]

# Runs between words.  One that holds a line end, or a mark and a space, parts sentences.
_GAP = r"[^\p{L}\p{N}]"
_PART = rf"{_GAP}*?(?:[\r\n]|[.!?:;]\s)"


def _any_of(phrases: Iterable[str], gap: str) -> str:
    """Pattern of the phrases that tries common beginnings once."""
    tree: dict = {}
    for phrase in phrases:
        node = tree
        for word in phrase.split():
            node = node.setdefault(word, {})
        node[""] = {}
    words = rf"[\p{{L}}\p{{N}}]++(?:{gap}[\p{{L}}\p{{N}}]++){{0,11}}?"

    def pattern(node: dict) -> str:
        return "(?:" + "|".join((words if w == "*" else w) + rest(n) for w, n in node.items() if w) + ")"

    def rest(node: dict) -> str:
        if set(node) == {""}:
            return ""
        return f"(?:{gap}{pattern(node)})?" if "" in node else gap + pattern(node)

    return pattern(tree)


def _notice(gap: str) -> str:
    """Pattern of sentences that put something under a licence; its group is the licence's name."""
    subject, verb, terms, article, ending = (
        _any_of(_DATA[k], gap) for k in ("subjects", "verbs", "terms", "articles", "endings"))
    names = _any_of((n for names in _DATA["names"].values() for n in names), gap)
    return f"(?:{subject}{gap})?{verb}{gap}(?:{terms}{gap})?(?:{article}{gap})?({names})(?:{gap}{ending})?"


_KNOWN = (rf"(?i)(?:^|(?<=[\p{{L}}\p{{N}}])(?={_PART})){_GAP}*+("
          + _any_of((s for wordings in _BY_ID.values() for s in wordings), f"{_GAP}++") + "|" + _notice(f"{_GAP}++")
          + rf")(?={_PART}|{_GAP}*+$)")


def _map(pairs: Iterable[tuple[str, str]]) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in order."""
    wordings = [(s, name) for name, sentences in _BY_ID.items() for s in sentences]
    exact = _map(w for w in wordings if "*" not in w[0])
    notices = _map((n, f"{name}-notice") for name, names in _DATA["names"].items() for n in names)
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_KNOWN), F.lit(1))

    def name_of(sentence: Column) -> Column:
        open_ = [F.when(sentence.rlike(f"^{s.replace('*', '.+')}$"), F.lit(name)) for s, name in wordings if "*" in s]
        named = F.regexp_extract(sentence, f"^{_notice(' ')}$", 1)
        return F.coalesce(F.try_element_at(exact, sentence), F.try_element_at(notices, named), *open_)

    plain = F.transform(found, lambda s: F.regexp_replace(F.lower(s), f"{_GAP}+", " "))
    return F.transform(plain, name_of)


def _rule(ids: list[str]) -> str:
    """Pattern of a rule on identifiers with a space on either side."""
    quoted = [i.replace(".", r"\.") for i in ids]
    return "".join(f"(?!(?:(?! {quoted[0]} ).)* {i[1:]} )" if i[0] == "!" else f"{'.*' if k else ''} {i} "
                   for k, i in enumerate(quoted))


def licences_of(ids: Column) -> Column:
    """Licences whose rules the identifiers fulfil, in order of the rules."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    found = [F.when(line.rlike(_rule(rule)), F.lit(name)) for name, rule in RULES]
    return F.array_distinct(F.array_compact(F.array(*found)))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` and ``licences`` of documents that hold any
    known licence sentence."""
    marked = docs.select("doc_id", sentence_ids(F.col("text")).alias("sentences")).where(F.size("sentences") > 0)
    return marked.select("doc_id", "sentences", licences_of(F.col("sentences")).alias("licences"))
