"""Connected components of a graph stored as an edge table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lexloom.salting import salted_join
from lexloom.storage import Store


def local_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star rooted at its smallest node, returning (node, root) for non-root nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots, (left, right) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    ``edges_df`` has two columns of node ids. Each iteration shortcuts a node's edge to its minimum neighbour to that
    neighbour's minimum, and relinks its other edges to their endpoints' minimum neighbours (Liu and Tarjan 2019).
    The edge count never grows, paths shrink geometrically, and salting handles skew from high-degree nodes.
    """
    edges_df = store(
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        edges_df = store(_contract_edges(edges_df))
        if edges_df.filter("has_moved").isEmpty():
            return edges_df.drop("has_moved")


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    min_roots_df = edges_df.groupBy("node").agg(F.min("root"))
    joined_df = edges_df
    for key_col, salt_col in (("node", "root"), ("root", "node")):
        counts_df = edges_df.selectExpr(key_col, "1 AS count")
        joined_df = salted_join(
            joined_df,
            min_roots_df.toDF(key_col, f"below_{key_col}"),
            [key_col],
            [salt_col],
            counts=counts_df,
        )
    return (
        joined_df.selectExpr(
            "if(root = below_node, node, below_node) AS a",
            "coalesce(below_root, root) AS b",
            "root != below_node OR below_root IS NOT NULL AS has_moved",
        )
        .filter("a != b")
        .groupBy(expr("greatest(a, b) AS node"), expr("least(a, b) AS root"))
        .agg(expr("bool_or(has_moved) AS has_moved"))
    )
