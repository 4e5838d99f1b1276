"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, and the number of iterations scales with the logarithm of a component's size rather
than its diameter. Each step is a per-node minimum followed by a lookup join that salts hot keys, so
neither a high-degree node nor a giant component ends up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.joins import join_lookup
from isotherm.sources.workspace import materialize


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add `component`: the smallest node connected to `node_col` by `edges` (columns `a`, `b`)."""
    links = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    roots = links.select(
        F.col("child").alias(node_col), F.col("parent").alias("component")
    )
    labelled = join_lookup(df, roots, [node_col], "left")
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _find_min_parents(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("child").agg(F.min("parent").alias("least")))


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent, if it has one."""
    min_grandparents = _find_min_parents(links).withColumnRenamed("child", "parent")
    return join_lookup(links, min_grandparents, ["parent"], "left").select(
        "child", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return (
        join_lookup(links, _find_min_parents(links), ["child"])
        .select(new_child.alias("child"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("links") > 1)).isEmpty()
