"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so no task holds a whole component or adjacency list.
The number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillworks.operators.joins import lookup
from tillworks.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component."""
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a root and a child."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("below", "node"))
    node_status = endpoints.groupBy("node").agg(
        ((F.sum("below") > 0) & (count("*") > 1)).alias("tangled")
    )
    return node_status.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node to its root's smallest parent, if the root has one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return (
        lookup(edges, min_parents, "root")
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and link its other roots to that root."""
    with_min_root = lookup(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return with_min_root.select(
        child.alias("node"), col("least").alias("root")
    ).distinct()
