"""Distributed connected components for graphs too large for a single machine.

Uses alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014), which never increase the edge count and need about log(n) iterations.
Adjacency lists are never collected: minima are pre-aggregated and joined back, and adaptive query
execution handles join skew from high-degree nodes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import join_summary
from tillhouse.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` assignments from undirected ``(node, other)`` edges.

    The root is the smallest node in a component and has no row of its own. Each iteration is
    materialized, so losing an executor requires recomputing at most one iteration.
    """
    edges = input_edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column with each node's root, or the node itself if it is a root."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_summary(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_summary(edges, _min_neighbours(edges), "node")
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("hangs") == 1) & (F.col("edges") > 1)).count() == 0


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of ``0 .. num_nodes - 1``, within one task."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
