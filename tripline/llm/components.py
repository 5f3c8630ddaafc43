"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step needs only the minimum neighbor of each node, which is partially aggregated before the
shuffle and joined back. No task collects a full adjacency list, and Spark splits the skewed join
partitions caused by high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.joins import join_null_safe
from tripline.sources.files import IterationState


def _with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the minimum out-neighbor of the given endpoint, or null if it has none."""
    min_neighbors = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return join_null_safe(edges, min_neighbors, [endpoint_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbor(edges, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    relinked = _with_min_neighbor(edges, "node").select(
        node.alias("node"), F.col("lowest").alias("root")
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's minimum node.

    Roots have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are
    ignored. Each iteration is checkpointed to the shared folder, and the number of iterations grows
    logarithmically with path length.
    """
    endpoint_cols = edge_list.columns
    oriented = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    state = IterationState()
    edges = state.advance(oriented.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = state.advance(_small_star(_large_star(edges)))
    return edges
