"""Merkle manifest of a dataset, with inclusion proofs.

Every row is a leaf: the SHA-256 of its columns.  The leaves of a group (say a
language), in order of their ids, form a binary tree; the roots of all groups
form a tree of their own, whose root stands for the whole dataset.  A node is
the SHA-256 of its children's hex digests; a last node without a partner is
hashed alone.

Only every ``KEPT``-th level is stored.  To extract proofs, each aligned subtree
between two stored levels is rebuilt from the nodes at its foot, gives its
siblings to the proofs and is forgotten.  A subtree has at most ``2 ** KEPT``
nodes at its foot, so a group that holds most rows is as many small tasks as it
has subtrees.

Defined results: a null column counts as ``-``; the null group has its own tree
and comes first; rows with equal ids are ordered by their digests, so repeated
rows are separate leaves; a single leaf is its group's root; an empty table has
an empty manifest and no proofs.  Texts are hashed whole, whatever their length.
Columns besides those named are ignored by ``verify_received``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.common import stored, work_path

KEPT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = "tree string, place long, total long, digest string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in order, each led by its length in bytes."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``place`` from 0 in their ``tree`` and the tree's ``total``.

    Rows are sorted into ranges, and each range is numbered from where the one
    before it ends; only one row per range and tree goes through the window."""
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    ranges = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.monotonically_increasing_id().alias("row")), "ranges")
    part = F.shiftrightunsigned("row", 33)
    tree = Window.partitionBy("of_tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = ranges.groupBy(F.col("tree").alias("of_tree"), part.alias("part")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        "of_tree", "part", (F.sum("rows").over(before) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("total"))
    same = (part == F.col("part")) & F.col("tree").eqNullSafe(F.col("of_tree"))
    return ranges.join(stored(firsts, "firsts"), same).select(
        *rows.columns, (F.col("row") + F.col("shift")).alias("place"), "total")


def _rises(total: Column) -> Column:
    """Levels from ``total`` nodes up to the next stored level or the root."""
    return F.when(total > 1, F.least(F.length(F.bin(total - 1)), F.lit(KEPT))).otherwise(0)


def _parents(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / 2).cast("int") - 1)
    return F.transform(pairs, lambda i: F.sha2(F.concat(
        F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _subtrees(nodes: DataFrame, *carried: str) -> DataFrame:
    """Aligned subtrees over a stored level: ``tree``, ``block``, ``total``, the
    ``feet`` in order and all ``levels`` of digests from the feet up."""
    foot = F.struct("place", "digest", *carried)
    feet = nodes.groupBy("tree", F.shiftright("place", KEPT).alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(foot)).alias("feet"))
    levels = F.aggregate(F.array_repeat(F.lit(0), _rises(F.col("total"))), F.array(F.col("feet.digest")),
                         lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1)))))
    return feet.withColumn("levels", levels)


def _write_tree(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Store the leaves and every ``KEPT``-th level; return the roots.

    ``rows`` have ``tree`` and ``digest``; all their columns stay with the leaves."""
    spark = rows.sparkSession
    _placed(rows, order).write.parquet(f"{path}/leaves")
    nodes, level, most = spark.read.parquet(f"{path}/leaves"), 0, 2
    while most > 1:
        level += 1
        size = F.call_function("shiftleft", F.lit(1).cast("long"), _rises(F.col("total")))
        above = _subtrees(nodes).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / size).cast("long").alias("total"),
            F.element_at("levels", -1)[0].alias("digest"))
        above.write.parquet(f"{path}/levels/level={level}")
        nodes = spark.read.schema(_NODE).parquet(f"{path}/levels/level={level}")
        most = nodes.agg(F.max("total")).first()[0] or 0
    return nodes


def write_manifest(leaves: DataFrame, path: str, order: str = "doc_id") -> None:
    """Store the manifest of ``leaves`` (``tree``, ``digest``, ``order`` and any
    others but ``place`` and ``total``) in a new folder."""
    roots = _write_tree(leaves, [order, "digest"], f"{path}/groups")
    _write_tree(roots.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("name"), "digest"),
                ["name"], f"{path}/top")


def _proofs(spark: SparkSession, path: str, above: DataFrame | None = None) -> DataFrame:
    """The leaves of one stored tree with their ``steps`` to its root.

    A step holds what stands left and right of a node when it is hashed.
    ``above`` continues the proofs beyond each tree's root."""
    top = spark.read.schema(f"{_NODE}, level int").parquet(f"{path}/levels")
    highest = top.agg(F.max("level")).first()[0] or 1  # an empty tree has no files
    none = F.array().cast("array<struct<left: string, right: string>>")
    roots = top.where(F.col("level") == highest).select("tree", "place", "digest")
    upper = roots.select("tree", "place", none.alias("steps")) if above is None else roots.join(
        above, F.col("tree").eqNullSafe(F.col("name"))).select("tree", "place", "steps")
    for level in range(highest - 1, -1, -1):
        nodes = top.where(F.col("level") == level) if level else spark.read.parquet(f"{path}/leaves")
        carried = [c for c in nodes.columns if c not in ("tree", "place", "total", "digest", "level")]
        onward = upper.select(F.col("tree").alias("upper_tree"), F.col("place").alias("upper_place"),
                              F.col("steps").alias("onward"))
        blocks = _subtrees(nodes, *carried).join(onward, (F.col("block") == F.col("upper_place"))
                                                 & F.col("tree").eqNullSafe(F.col("upper_tree")))

        def step(nodes: Column, height: Column) -> Column:
            at = F.call_function("shiftright", F.col("at"), height)
            beside = F.coalesce(F.get(nodes, at.bitwiseXOR(F.lit(1))), F.lit(""))
            last = at.bitwiseAND(F.lit(1)) == 1
            return F.struct(F.when(last, beside).otherwise("").alias("left"),
                            F.when(last, F.lit("")).otherwise(beside).alias("right"))

        own = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), step)
        upper = blocks.select("tree", "levels", "onward", F.posexplode("feet").alias("at", "foot")).select(
            "tree", "foot.*", F.concat(own, "onward").alias("steps"))
    return upper


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every leaf of a manifest with its columns, ``subroot``, ``root`` and the
    ``steps`` that lead from its digest to the root."""
    # One row per group from here on up.
    groups = _proofs(spark, f"{path}/top").select(
        "name", F.col("digest").alias("subroot"), "steps", fold(F.col("digest"), F.col("steps")).alias("root"))
    groups = stored(groups, "groups")
    leaves = _proofs(spark, f"{path}/groups", groups.select("name", "steps"))
    return leaves.join(groups.select("name", "subroot", "root"), F.col("tree").eqNullSafe(F.col("name"))).drop("name")


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(steps, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def verify_received(docs: DataFrame) -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    ``docs`` holds the columns ``FIELDS`` and ``received``, a struct of the same
    fields as they arrived; null means unchanged.  Returns per document its leaf,
    its language's root, the dataset's root, the digest of its proof's siblings,
    the root that the received copy leads to, and whether the two roots agree."""
    leaf = row_digest(*[F.col(c) for c in FIELDS])
    copy = F.when(F.col("received").isNotNull(), row_digest(*[F.col("received")[c] for c in FIELDS]))
    path = work_path(docs.sparkSession, "manifest")
    write_manifest(docs.select(F.col("lang").alias("tree"), "doc_id", leaf.alias("digest"), copy.alias("copy")), path)
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    folded = fold(F.coalesce("copy", "digest"), F.col("steps"))
    return read_proofs(docs.sparkSession, path).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
