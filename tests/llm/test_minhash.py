"""MinHash groups against all pairs of shingle sets.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from venuelens.llm import minhash

SCHEMA = "doc_id long, text string, node string, root int"
ODD = [None, "", " \t\n", "one", "ONE", "one ", "one two", "Two one", "Ünïcode É é", "ünïcode É é", "a\x0bb\x1cc", "x" * 70_000]


def shingles(text: str | None, size: int) -> set[tuple]:
    for gap in "\t\n\x0b\x0c\r":
        text = (text or "").replace(gap, " ")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size: int) -> list[tuple]:
    sets = [shingles(r[1], size) for r in rows]
    roots = list(range(len(rows)))

    def root(k: int) -> int:
        while roots[k] != k:
            k = roots[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                roots[root(a)] = root(b)
    least = {}
    for k, row in enumerate(rows):
        least[root(k)] = min(least.get(root(k), row[0]), row[0])
    return [(r[0], len(sets[k]), least[root(k)], r[0] == least[root(k)]) for k, r in enumerate(rows)]


def made_documents(seed: int) -> list[tuple]:
    """Random texts, and families of copies with a growing share of changed words."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(900)]
    texts = ODD + ODD[:5]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 20, 80, 400]))]
        for copy in range(rng.choice([1, 5, 25])):
            texts.append(" ".join(rng.choice(words) if rng.random() < 0.004 * copy else w for w in base))
    ids = rng.sample(range(10 ** 9), len(texts))
    return [(i, t, "clash", 1) for i, t in zip(ids, texts)]


@pytest.mark.parametrize("size, seed", [(2, 1), (2, 2), (5, 3)])
def test_groups_equal_all_pairs(spark, size, seed):
    rows = made_documents(seed)
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), size)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, size))


def test_missing_ids_and_empty_tables(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", "", 0), (7, "a b c", "", 0), (None, "alone here", "", 0)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(
        map(repr, [(None, 2, 7, False), (7, 2, 7, True), (None, 1, None, False)]))


def test_budgets_keep_pairs_at_the_threshold():
    rng = np.random.default_rng(4)
    apart = np.cumsum(rng.random((200_000, minhash.HASHES)) > 0.9, axis=1)[:, 63::64]
    dropped = (apart > minhash.bit_budgets(0.8)).any(axis=1).mean()
    assert dropped <= 2e-5
    assert ((np.cumsum(rng.random((5000, minhash.HASHES)) > 0.7, axis=1)[:, 63::64]
             > minhash.bit_budgets(0.8)).any(axis=1)).mean() > 0.99
