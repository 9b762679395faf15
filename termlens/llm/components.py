"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.storage import written


def _flatten(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` links (node, parent) until every parent is a root."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        jumped = written(parents.join(above, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent"),
            F.col("grandparent").isNotNull().alias("moved")), "component-parents")
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round hangs every node that has a smaller neighbour under the
    smallest one, shortens the resulting trees to stars by pointer jumping,
    and replaces each link by one between the roots. Rounds and jumps grow
    with the logarithm of the longest path. All state is in written tables,
    and joins read them directly, so that Spark can split a node with very
    many links over several tasks. Null ends and links of a node to itself
    are ignored.
    """
    def canonical(df):
        return (df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    left = written(canonical(links), "component-links")
    labels = None
    while not left.isEmpty():
        parents = _flatten(written(
            left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")), "component-parents"))
        if labels is None:
            labels = parents
        else:
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
            labels = written(labels.join(above, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent"))
                             .unionByName(parents), "component-labels")
        ends = left
        for end in ("a", "b"):
            to = parents.select(F.col("node").alias(end), F.col("parent").alias(f"root_{end}"))
            ends = ends.join(to, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
        left = written(canonical(ends.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))), "component-links")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = labels.select(F.col("parent").alias("node")).distinct().withColumn("component", F.col("node"))
    return labels.withColumnRenamed("parent", "component").unionByName(roots)
