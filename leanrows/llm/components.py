"""Connected components of a graph stored as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, greatest, least, when

from leanrows.sources.workspace import materialize

EDGE_SCHEMA = "high bigint, low bigint"


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the smallest reachable node ID.

    The smallest node of each component is omitted. In each iteration, every node picks its smallest neighbour as its
    parent. The edge to the parent is redirected to the grandparent, and every other edge to the parents of its
    endpoints (based on Liu and Tarjan, 2019), so path lengths halve each time. Parents are pre-aggregated and
    materialized so that Spark can split the skewed join partition of a high-degree node. Every iteration is
    checkpointed to the shared directory.
    """
    endpoints = raw_edges.columns
    edges = raw_edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    ).filter("high > low")
    edges = materialize(edges.distinct())
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        endpoints = when(is_parent_edge, col("high")).otherwise(
            col("parent")
        ), coalesce("low_parent", "low")
        updated = joined.select(
            greatest(*endpoints).alias("high"),
            least(*endpoints).alias("low"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
        edges = materialize(
            updated.filter("high > low")
            .groupBy("high", "low")
            .agg(bool_and("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )


def build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return the fewest ``EDGE_SCHEMA`` edges that preserve connectivity, so tasks avoid emitting all pairs."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[has_parent], "low": nodes[root[has_parent]]})
