"""Distributed connected components for graphs too large for one machine.

Based on the small-star and large-star operations of Kiveris et al. (2014). Two steps alternate
until every component is a star rooted at its smallest node. Contraction computes the components
within each partition; pointer jumping then redirects each edge from a parent to its own parent.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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
)

from creditloom.llm.frames import join_lookup
from creditloom.runtime import checkpoint

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, parent`` for each non-root node; the parent is its component's smallest node.

    Accepts ``node, parent`` edges in either direction. Duplicate edges and self-loops are allowed.
    """
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    edges = checkpoint(edges.select(*endpoints))
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    while True:
        edges = checkpoint(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        grandparents_df = edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        joined_df = join_lookup(edges, grandparents_df, ["parent"], "node")
        edges = joined_df.select("node", coalesce("above", "parent").alias("parent"))


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set linking each non-root node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(
            list(build_star_edges(*endpoints)), names=["node", "parent"]
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    count_exprs = F.sum("is_child").alias("parents"), count("*").alias("ends")
    return (
        endpoints_df.groupBy("node")
        .agg(*count_exprs)
        .where("parents > 0 AND ends > 1")
        .isEmpty()
    )
