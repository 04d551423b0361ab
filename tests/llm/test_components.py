"""Connected components of link tables."""

from __future__ import annotations

from venuelens.llm import components


def test_nodes_are_merged_and_not_gathered_in_one_process(spark):
    links = components.stored(spark.createDataFrame([(5, 3), (3, 1), (9, 8)], "node long, root long"), "links")
    for step in (components._large_star, components._small_star):
        assert "Broadcast" not in step(links)._jdf.queryExecution().executedPlan().toString()
    found = components.connected_components(links.toDF("a", "b"))
    assert {tuple(r) for r in found.collect()} == {(3, 1), (5, 1), (9, 8)}
