"""Groups of records that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators.relational import materialize


def linked_groups(members: DataFrame) -> DataFrame:
    """``(id, group_id)`` for every id of ``members`` (columns ``id``, ``tag``): ids
    that share a tag belong together, and ``group_id`` is the least id of the group.

    Ids hold labels, at first their own.  A round gives every tag the least label of
    its ids, and every label the least one that it meets through these tags; then
    labels are followed to the end of their chains by doubling.  Labels that met are one
    from then on, so long chains of ids take few rounds.  Minima are taken within
    tasks first, so a tag that a third of all ids share is no burden to one of them."""
    members = materialize(members.distinct())
    labels = materialize(members.select("id", F.col("id").alias("group_id")).distinct())
    # Only tags that two ids share can join anything.
    shared = members.join(members.groupBy("tag").count().where("count > 1").select("tag"), "tag")
    links = materialize(shared.select(F.col("id").alias("label"), "tag"))
    while True:
        least = links.groupBy("tag").agg(F.min("label").alias("low"))
        meets = links.join(least, "tag").groupBy("label").agg(F.min("low").alias("next"))
        steps = materialize(meets.where("next < label"))
        if steps.isEmpty():
            return labels.select("id", "group_id")
        while True:
            ahead = steps.select(F.col("label").alias("next"), F.col("next").alias("after"))
            jumped = materialize(steps.join(ahead, "next", "left"))
            steps = jumped.select("label", F.coalesce("after", "next").alias("next"))
            if jumped.where("after is not null").isEmpty():
                break
        moved = lambda rows, c: rows.join(steps.withColumnRenamed("label", c), c, "left").withColumn(
            c, F.coalesce("next", c)).drop("next")
        labels = materialize(moved(labels, "group_id"))
        links = materialize(moved(links, "label").distinct())
