"""Distributed connected components for graphs too large to fit on a single machine."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meristem.operators.skew import salted_join
from meristem.sources.folders import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, set each node's ``component`` to its minimum reachable node.

    The minimum (root) nodes are omitted from the output. In each iteration, a node's smallest
    neighbour is its parent. The parent edge is redirected to the grandparent, and every other edge
    to the parents of its endpoints, so paths shrink geometrically until only star graphs remain
    (Liu and Tarjan, 2019). Each iteration is materialized to shared storage, which truncates the
    lineage and survives executor loss.
    """
    node = F.col("node")
    other = F.col("other")
    parent = F.col("parent")
    edges_df = _materialize_edges(df, node, other, F.lit(True))
    while not edges_df.where("has_moved").isEmpty():
        parents_df = edges_df.groupBy("node").agg(F.min(other)).toDF("other", "onward")
        dst = F.coalesce("onward", other)
        joined_df = salted_join(
            edges_df, parents_df, ["other"], "left", salt_by=["node"]
        )
        joined_df = joined_df.withColumn(
            "parent", F.min(other).over(Window.partitionBy("node"))
        )
        src = F.when(other == parent, node).otherwise(parent)
        edges_df = _materialize_edges(
            joined_df, src, dst, (other != parent) | (other != dst)
        )
    return edges_df.select("node", other.alias("component"))


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, has_moved: Column
) -> DataFrame:
    """Materialize distinct edges, directed from larger to smaller node, dropping self-loops."""
    endpoints = F.greatest(src, dst).alias("greater"), F.least(src, dst).alias("lesser")
    edges_df = df.where(src != dst).groupBy(*endpoints).agg(F.bool_or(has_moved))
    return materialize(edges_df.toDF("node", "other", "has_moved"), "edges")
