"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quayside.llm.batches import Batches, rebatch_by_group
from quayside.storage.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
EDGE_BATCH_SIZE = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the (node, parent) edges. A component's root is its smallest node.

    Each iteration contracts the edges in each partition into stars, then points every node at its grandparent
    (pointer jumping). Edges are partitioned by their larger endpoint, so the centre of a huge star causes no skew.
    Each iteration is materialized to truncate the lineage and survive executor loss.
    """
    edges = edges.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    while True:
        stars = (
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        stars = materialize(stars.distinct(), "stars")
        parents = stars.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent"), count("*").alias("n_parents")
        )
        parents = materialize(parents, "parents")
        joined_df = stars.join(parents, "parent", "left")
        with_grandparent = joined_df.filter("grandparent IS NOT NULL")
        multi_parent = parents.filter("n_parents > 1")
        if (
            with_grandparent.select("parent")
            .union(multi_parent.select("parent"))
            .isEmpty()
        ):
            return stars.withColumnRenamed("parent", "root")
        edges = joined_df.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the (left, right) index pairs with vectorized union-find and return each element's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an `EDGE_SCHEMA` batch with an edge from each non-root node to its root."""
    is_child = roots != np.arange(len(roots))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _contract_edges(batches: Batches) -> Batches:
    for edges, _ in rebatch_by_group(batches, ["node"], EDGE_BATCH_SIZE):
        nodes, endpoints = np.unique(
            np.concatenate([col.to_numpy() for col in edges.columns]),
            return_inverse=True,
        )
        yield build_star_edges(
            nodes, union_pairs(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        )
