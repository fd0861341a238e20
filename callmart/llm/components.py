"""Connected components by alternating star operations (Kiveris et al., "Connected components in MapReduce", 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.operators.frames import materialize
from callmart.operators.joins import lookup


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. The edge count never grows, and the number of iterations is logarithmic in the
    longest path. Each step is materialized to shared storage, so losing an executor only recomputes that step.
    """
    src, dst = F.col("one"), F.col("other")
    oriented_edges = (
        edges.toDF("one", "other")
        .filter(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst))
    )
    current_edges = materialize(oriented_edges.toDF("node", "root").distinct(), "links")
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(current_edges), "links")
        current_edges = materialize(_large_star(current_edges), "links")
    return current_edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, _min_neighbours(edges), ["node"])
        .select(child, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("degree")
    )
    return node_stats.filter((F.col("hangs") == 1) & (F.col("degree") > 1)).isEmpty()
