"""The conversation trie against sets of prefixes.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from venuelens.llm import trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int, path string"
WORDS = str.maketrans("\t\n\x0b\x0c\r", "     ")


def expected(rows) -> list[tuple]:
    nodes = {}
    for conv_id, turns, *_ in rows:
        turns = [(t[0] or "", t[1] or "") for t in turns or []]
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append((conv_id, depth == len(turns)))
    parents = {n[:-1] for n in nodes if n}

    def size(node) -> int:
        return len([w for w in node[-1][1].translate(WORDS).split(" ") if w]) if node else 0

    out = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c, last in members if last)))
        out.append((min(c for c, _ in members), len(node),
                    min(c for c, _ in nodes[node[:-1]]) if node else None, len(members),
                    sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                    sum((len(nodes[n]) - 1) * size(n) for n in below), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_conversations(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["hello there", "ok", "", None, " a\tb\x0bc d ", "漢字 é", "user:ok"]
    rows = [(rng.randrange(10 ** rng.randint(1, 12)), [
        (rng.choice(["user", "assistant", "", None]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 2, 5]))],
        9, "clash") for _ in range(n)]
    same = [("user", "hello there"), ("assistant", "ok")]
    return rows + [(10 ** 6 + k, same, 0, "") for k in range(n)] + [(5, None, 0, ""), (4, same * 100, 0, "")]


@pytest.mark.parametrize("shard", [1, 3, 40, 1 << 15])
def test_trie_equals_sets_of_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD", shard)
    rows = made_conversations(60, shard)
    got = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected(rows)))


def test_empty_table_and_missing_ids(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [("user", "a")], 0, ""), (3, [], 0, "")]
    assert [r.n_convs for r in trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()] == [1]


@pytest.mark.parametrize("seed", range(8))
def test_find_close_on_random_parentheses(seed):
    rng, bits, depth = random.Random(seed), [1], 1
    for _ in range(rng.choice([1, 60, 5000])):
        step = 1 if depth == 1 or rng.random() < 0.52 else 0
        bits.append(step)
        depth += 2 * step - 1
    bits += [0] * depth
    stack, closes = [], {}
    for place, bit in enumerate(bits):
        if bit:
            stack.append(place)
        else:
            closes[stack.pop()] = place
    opens = np.array(sorted(closes))
    assert trie.Parentheses(np.array(bits)).find_close(opens).tolist() == [closes[o] for o in opens]
