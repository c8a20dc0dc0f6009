"""Connected components for grouping near-duplicate pairs into clusters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.operators.joins import adaptive_join
from runlake.session import reliable_checkpoint


def find_roots(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for edges (``node``, ``target``) of long ids. The root is the component's minimum id.

    Root nodes are omitted. In each iteration, a node's parent is its smallest neighbour with a lower id. The edge to
    the parent is redirected to the grandparent, and every other edge to the parents of its endpoints, until only star
    graphs remain. The edge count never grows, paths halve in length, and no task gets all edges of a high-degree node.
    """
    node, target = F.col("node"), F.col("target")
    while True:
        oriented_edges = edges.select(
            F.greatest(node, target).alias("node"),
            F.least(node, target).alias("target"),
        )
        edges = reliable_checkpoint(oriented_edges.filter(node != target).distinct())
        endpoints = edges.unionByName(
            edges.select(target.alias("node")), allowMissingColumns=True
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min(target).alias("parent"), F.count("*").alias("degree")
        )
        internal_nodes = reliable_checkpoint(
            node_stats.filter(F.col("parent").isNotNull() & (F.col("degree") > 1)).drop(
                "degree"
            )
        )
        if internal_nodes.isEmpty():
            return edges.select(node, target.alias("root"))
        for endpoint, other_endpoint in (("node", "target"), ("target", "node")):
            edges = adaptive_join(
                edges,
                internal_nodes.toDF(endpoint, f"{endpoint}_parent"),
                [endpoint],
                row_bytes=16,
                spread_by=other_endpoint,
            )
        edges = edges.select(
            F.when(F.col("node_parent") != target, F.col("node_parent"))
            .otherwise(node)
            .alias("node"),
            F.coalesce("target_parent", target).alias("target"),
        )


def with_component_id(df: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """Add the ``root`` of each row's ``node``, and ``component_id``, the minimum ``id_column`` for that root.

    Multiple rows may share a node. A row with a null node forms its own component.
    """
    with_roots = adaptive_join(df, roots, ["node"], row_bytes=16, spread_by=id_column)
    with_roots = reliable_checkpoint(
        with_roots.withColumn("root", F.coalesce("root", "node"))
    )
    components = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id"), F.count("*").alias("members")
    )
    component_ids = reliable_checkpoint(
        components.filter(F.col("members") > 1).drop("members")
    )
    labeled = adaptive_join(
        with_roots, component_ids, ["root"], row_bytes=16, spread_by=id_column
    )
    return labeled.withColumn("component_id", F.coalesce("component_id", id_column))


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge index pairs with task-local union-find, updating ``roots`` in place to each component's minimum index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
