"""Manifest trees and proofs against trees built one node at a time.
All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from venuelens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    texts = [None if v is None else str(v) for v in row[:5]]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(level: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of every leaf from the bottom up."""
    siblings, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, place in enumerate(at):
            siblings[leaf] += [level[place ^ 1]] if place ^ 1 < len(level) else []
            at[leaf] = place // 2
        level = [digest(*level[k:k + 2]) for k in range(0, len(level), 2)]
    return level[0], siblings


def expected(rows) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[name] = climb([leaf_of(r) for r in groups[name]])
    root, upper = climb([trees[n][0] for n in names])
    return [(r[0], leaf_of(r), trees[n][0], root, digest(*own, *up))
            for n, up in zip(names, upper) for r, own in zip(groups[n], trees[n][1])]


def made_rows(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = [(rng.choice([k, k, 7, None]), rng.choice(["a", None]), rng.choice(["en"] * 8 + ["de", "Ü", "", None]),
             rng.choice([None, k]), rng.choice([None, "", "é 漢", "x" * 90_000, "1:a"]), "clash", 3) for k in range(n)]
    return rows + rows[:2]


def verified(spark, rows, received=None):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    copy = F.struct(*merkle.FIELDS)
    return merkle.verify_received(docs.withColumn("received", F.when(F.lit(False), copy) if received is None else received))


@pytest.mark.parametrize("kept, n", [(1, 9), (2, 70), (3, 64), (8, 700)])
def test_manifest_equals_plain_trees(spark, monkeypatch, kept, n):
    monkeypatch.setattr(merkle, "KEPT", kept)
    rows = made_rows(n)
    got = verified(spark, rows).collect()
    assert sorted(map(str, (tuple(r[:5]) for r in got))) == sorted(map(str, expected(rows)))
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_single_rows_and_empty_tables(spark):
    row = (1, None, None, None, None, None, 0)
    only = verified(spark, [row]).first()
    assert only.leaf == only.subroot == only.root == leaf_of(row)
    assert only.proof_sha256 == digest() and only.verified
    assert verified(spark, []).count() == 0


def test_changed_copies_fail_and_others_pass(spark):
    rows = [(k, "s", "en", 5, "text", "", 0) for k in range(40)]
    changed = F.struct("doc_id", "source", "lang", (F.col("n_chars") + 1).alias("n_chars"), "text")
    got = verified(spark, rows, F.when(F.col("doc_id") % 7 == 0, changed)).collect()
    assert all(r.verified == (r.doc_id % 7 != 0) for r in got)
    assert len({r.root for r in got}) == 1 and len({r.folded_root for r in got}) == 7


def test_only_some_levels_are_stored(spark, tmp_path):
    leaves = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("en").alias("tree"),
                                     merkle.row_digest(F.col("id")).alias("digest"))
    merkle.write_manifest(leaves, str(tmp_path / "manifest"))
    levels = spark.read.parquet(str(tmp_path / "manifest/groups/levels")).groupBy("level").count()
    assert sorted(map(tuple, levels.collect())) == [(1, 3), (2, 1)]
