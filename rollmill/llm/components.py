"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollmill.llm.tables import write_working_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``).

    Each round merges every node into the smallest of its neighbours and itself and keeps
    the links between what is left, so the graph shrinks by half or more until no link
    remains. Labels are nodes of the component, the same for all of its nodes.
    """
    edges = links.filter("a != b").select("a", "b").distinct()
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = write_working_table(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")),
            "component-parents",
        )
        if parents.isEmpty():
            return parents if labels is None else labels
        if labels is None:
            labels = parents
        else:
            moved = parents.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = write_working_table(
                labels.join(moved, "component", "left").select("node", F.coalesce("next", "component").alias("component")),
                "component-labels",
            )
        ends = {end: parents.select(F.col("node").alias(end), F.col("component").alias(f"to_{end}")) for end in "ab"}
        edges = write_working_table(
            edges.join(ends["a"], "a").join(ends["b"], "b").filter("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
            "component-edges",
        )
