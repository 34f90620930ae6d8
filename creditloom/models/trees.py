"""Array-backed decision tree ensembles, trained with MLlib or loaded from a table.

Direct node access supports operations that MLlib's models do not: slicing an ensemble, pruning
trees, setting leaf values and scoring with externally trained trees.
Ensemble size is bounded by the hyperparameters, not the data volume, and is checked on load.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from creditloom.models.matrix import FEATURES_COLUMN
from creditloom.runtime import collect_bounded_arrow, write_scratch

MAX_NODES = 10_000_000

# By default, splits are searched among at most this many quantile bins per feature.
MAX_BINS = 32

LEAF = -1
_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("low", "i4"),
        ("high", "i4"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)

# The columns read from the node table of a saved MLlib ensemble.
_MLLIB_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurityStats: array<double>, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""

# Matches a split or a leaf in an MLlib tree's debug string, which lists nodes in preorder.
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# (row, tree) pairs traversed per chunk: small enough to keep the working arrays in the CPU cache.
_PATHS_PER_CHUNK = 32_768

# Up to this depth, a path fits in one byte and traversal uses bitsets of rows.
_MAX_SIFTED_DEPTH = 8
_SIFTED_PATHS_PER_CHUNK = 262_144

# Maps ``feature_matrix[row, feature]`` to ``leaves[row, tree]``.
_FindLeaves = Callable[[np.ndarray], np.ndarray]


class _LazyEnsembleModel(RandomForestRegressionModel):
    """Loads trees lazily. PySpark otherwise wraps each after a fit, at dozens of JVM calls each."""

    trees = property(lambda self: RandomForestRegressionModel.trees.func(self))


class _LazyEnsembleMixin(RandomForestRegressor):
    def _create_model(self, java_model: object) -> _LazyEnsembleModel:
        return _LazyEnsembleModel(java_model)


def _allocate_nodes(trees: int, nodes_per_tree: int) -> np.ndarray:
    nodes = np.zeros((trees, nodes_per_tree), _NODE_DTYPE)
    nodes["feature"] = LEAF
    return nodes


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for known-valid indices. Skipping bounds checks halves the cost."""
    return values.take(indices, mode="wrap")


def collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    return collect_bounded_arrow(nodes, MAX_NODES, "tree nodes").to_pandas()


@dataclass(frozen=True, eq=False)
class Trees:
    """A tree ensemble in which ``nodes[t, n]`` is node n of tree t, root first.

    Values less than or equal to a split's threshold go to its ``low`` child.
    """

    features: tuple[str, ...]
    nodes: np.ndarray

    @classmethod
    def constant(cls, features: Sequence[str], count: int, value: float) -> "Trees":
        nodes = _allocate_nodes(count, 1)
        nodes["value"] = value
        return cls(tuple(features), nodes)

    @classmethod
    def from_nodes(cls, features: Sequence[str], table: pd.DataFrame) -> "Trees":
        """Build an ensemble from one row per node: ``tree``, ``node`` index and the node fields."""
        tree_ids, tree_idx = np.unique(table["tree"], return_inverse=True)
        nodes = _allocate_nodes(len(tree_ids), table["node"].max() + 1)
        for field in _NODE_DTYPE.names:
            nodes[field][tree_idx, table["node"]] = table[field].fillna(0)
        return cls(tuple(features), nodes)

    @classmethod
    def grow(
        cls, vectors_df: DataFrame, features: Sequence[str], **params: object
    ) -> "Trees":
        """Fit MLlib's random forest regressor, with the given parameters, to weighted vectors.

        Nodes are read from the saved model, the only representation that exposes all their fields.
        """
        spark = vectors_df.sparkSession
        model = _LazyEnsembleMixin(weightCol="weight", cacheNodeIds=True, **params).fit(
            vectors_df
        )
        path = write_scratch(spark, "trees", model.save)
        nodes_df = (
            spark.read.schema(_MLLIB_NODE_SCHEMA)
            .parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .selectExpr(
                "treeID AS tree",
                "id AS node",
                "split.featureIndex AS feature",
                "get(split.leftCategoriesOrThreshold, 0) AS threshold",
                "leftChild AS low",
                "rightChild AS high",
                "prediction AS value",
                "gain * impurityStats[0] AS gain",
            )
        )
        return cls.from_nodes(features, collect_nodes(nodes_df))

    @classmethod
    def grow_one(
        cls, vectors_df: DataFrame, features: Sequence[str], **params: object
    ) -> "Trees":
        """Fit a single tree like :meth:`grow`, omitting the gains and values of internal nodes.

        The other fields are parsed from the model's debug string, which avoids a Spark job.
        """
        model = _LazyEnsembleMixin(weightCol="weight", numTrees=1, **params).fit(
            vectors_df
        )
        matches = _DEBUG_NODE_PATTERN.findall(model.toDebugString)
        [nodes], parent_stack = _allocate_nodes(1, len(matches)), []
        for i, (feature, threshold, value) in enumerate(matches):
            if feature:
                nodes[i] = (int(feature), float(threshold), i + 1, 0, 0.0, 0.0)
                parent_stack.append(i)
            else:
                nodes["value"][i] = float(value)
                if parent_stack:
                    nodes["high"][parent_stack.pop()] = i + 1
        return cls(tuple(features), nodes[None])

    @classmethod
    def concatenate(cls, parts: Sequence["Trees"]) -> "Trees":
        nodes = _allocate_nodes(
            sum(map(len, parts)), max(part.nodes.shape[1] for part in parts)
        )
        start = 0
        for part in parts:
            nodes[start : start + len(part), : part.nodes.shape[1]] = part.nodes
            start += len(part)
        return cls(parts[0].features, nodes)

    def __len__(self) -> int:
        return len(self.nodes)

    def __getitem__(self, trees: slice) -> "Trees":
        return replace(self, nodes=self.nodes[trees])

    @property
    def splits(self) -> np.ndarray:
        return self.nodes["feature"] != LEAF

    def depths(self) -> np.ndarray:
        """Return the depth of each node, or -1 for unreachable slots."""
        depths = np.full(self.nodes.shape, -1)
        tree_idx = np.arange(len(self))
        node_idx = np.zeros(len(self), int)
        for depth in range(self.nodes.shape[1] + 1):
            if not len(tree_idx):
                return depths
            depths[tree_idx, node_idx] = depth
            parents = self.nodes[tree_idx, node_idx]
            is_split = parents["feature"] != LEAF
            tree_idx = np.tile(tree_idx[is_split], 2)
            node_idx = np.concatenate(
                [parents["low"][is_split], parents["high"][is_split]]
            )
        raise ValueError("a tree has a path that never reaches a leaf")

    def with_values(self, values: np.ndarray) -> "Trees":
        nodes = self.nodes.copy()
        nodes["value"] = values
        return replace(self, nodes=nodes)

    def cut_to_depth(self, depth: int) -> "Trees":
        """Prune the trees to ``depth``. Training is greedy, so this matches a fit to that depth."""
        return self._keeping(self.depths() < depth)

    def cut_to_leaves(self, max_leaves: int) -> "Trees":
        """Prune each tree to at most ``max_leaves`` leaves, selecting splits best-first by gain."""
        all_tree_idx = np.arange(len(self))
        gains = np.where(self.splits, self.nodes["gain"], -np.inf)
        reachable, selected = np.zeros((2, *self.nodes.shape), bool)
        reachable[:, 0] = True
        for _ in range(max_leaves - 1):
            candidate_gains = np.where(reachable & ~selected, gains, -np.inf)
            tree_idx = all_tree_idx[candidate_gains.max(axis=1) > -np.inf]
            node_idx = candidate_gains.argmax(axis=1)[tree_idx]
            selected[tree_idx, node_idx] = True
            reachable[tree_idx, self.nodes["low"][tree_idx, node_idx]] = True
            reachable[tree_idx, self.nodes["high"][tree_idx, node_idx]] = True
        return self._keeping(selected)

    def _keeping(self, split_mask: np.ndarray) -> "Trees":
        """Convert splits outside ``split_mask`` to leaves and drop their descendants."""
        nodes = self.nodes.copy()
        nodes["feature"][~split_mask] = LEAF
        reachable = replace(self, nodes=nodes).depths() >= 0
        new_idx = reachable.cumsum(axis=1) - 1
        for side in ("low", "high"):
            nodes[side] = np.take_along_axis(new_idx, nodes[side], axis=1)
        compacted = _allocate_nodes(len(self), new_idx.max() + 1)
        compacted[reachable.nonzero()[0], new_idx[reachable]] = nodes[reachable]
        return replace(self, nodes=compacted)

    def score(self) -> Column:
        """Return the mean leaf value across all trees."""
        return self.total() / len(self)

    def total(self) -> Column:
        """Return the sum of the leaf values across all trees."""
        values = self.nodes["value"].ravel()
        return self._apply(
            lambda leaves: pa.array(values.take(leaves).sum(axis=1)), "double"
        )

    def leaves(self) -> Column:
        """Return an array of each tree's predicted leaf, as indices into the flattened nodes."""

        def to_list_array(leaves: np.ndarray) -> pa.Array:
            offsets = np.arange(len(leaves) + 1, dtype="i4") * leaves.shape[1]
            return pa.ListArray.from_arrays(offsets, leaves.ravel().astype("i4"))

        return self._apply(to_list_array, "array<int>")

    def _apply(
        self, postprocess: Callable[[np.ndarray], pa.Array], result_type: str
    ) -> Column:
        """Traverse all trees in an Arrow UDF and pass the leaf indices to ``postprocess``.

        CASE expressions for thousands of nodes would exceed Spark's codegen size limit.
        """
        flat_nodes = self.nodes.ravel()
        max_depth = self.depths().max()
        node_idx = np.arange(len(flat_nodes))
        roots = node_idx[:: self.nodes.shape[1]]
        # Leaves point to themselves, so every path can take the same number of steps.
        children = np.stack([flat_nodes["low"], flat_nodes["high"]]) + roots.repeat(
            self.nodes.shape[1]
        )
        children = np.where(flat_nodes["feature"] == LEAF, node_idx, children).T.ravel()
        feature = flat_nodes["feature"].clip(0).astype(int)
        threshold = flat_nodes["threshold"].copy()
        use_bitsets = 0 < max_depth <= _MAX_SIFTED_DEPTH
        find_leaves = (_build_bitset_leaf_finder if use_bitsets else _walker)(
            roots, children, feature, threshold, max_depth
        )
        paths_per_chunk = _SIFTED_PATHS_PER_CHUNK if use_bitsets else _PATHS_PER_CHUNK
        num_features = len(self.features)
        chunk_size = max(1, paths_per_chunk // len(self))

        def predict_batch(batch: pa.Array) -> pa.Array:
            feature_matrix = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), num_features)
            )
            offsets = range(0, max(len(batch), 1), chunk_size)
            return pa.concat_arrays(
                [
                    postprocess(find_leaves(feature_matrix[i : i + chunk_size]))
                    for i in offsets
                ]
            )

        return arrow_udf(predict_batch, result_type)(FEATURES_COLUMN)


def _walker(
    roots: np.ndarray,
    children: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    max_depth: int,
) -> _FindLeaves:
    """Build a leaf finder that traverses each tree node by node for each row."""

    def find_leaves(feature_matrix: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(feature_matrix))[:, None] * feature_matrix.shape[1]
        node_idx = np.tile(roots, (len(feature_matrix), 1))
        for _ in range(max_depth):
            above_threshold = take_unchecked(
                feature_matrix, row_offsets + take_unchecked(feature, node_idx)
            ) > take_unchecked(threshold, node_idx)
            node_idx = take_unchecked(children, 2 * node_idx + above_threshold)
        return node_idx

    return find_leaves


def _build_bitset_leaf_finder(
    roots: np.ndarray,
    children: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    max_depth: int,
) -> _FindLeaves:
    """Build a leaf finder that evaluates each distinct split once and routes rows as bitsets."""
    unique_thresholds, threshold_idx = np.unique(threshold, return_inverse=True)
    split_keys, split_idx = np.unique(
        feature * len(unique_thresholds) + threshold_idx, return_inverse=True
    )
    used_features, feature_offsets = np.unique(
        split_keys // len(unique_thresholds), return_index=True
    )
    feature_thresholds = np.split(
        unique_thresholds[split_keys % len(unique_thresholds), None],
        feature_offsets[1:],
    )
    # In ``nodes[path, tree]``, bit n of the path is set if it takes the high branch at depth n.
    nodes, splits_by_level = roots[None], []
    for _ in range(max_depth):
        splits_by_level.append(split_idx[nodes])
        nodes = np.concatenate([children[2 * nodes], children[2 * nodes + 1]])
    leaves = nodes.T.ravel()
    tree_offsets = np.arange(len(roots)) * len(nodes)

    def find_leaves(feature_matrix: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(feature_matrix.T[used_features])
        above_threshold = np.packbits(
            np.concatenate(list(map(np.greater, columns, feature_thresholds))), axis=1
        )
        active_mask = np.full((1, len(roots), above_threshold.shape[1]), 255, "u1")
        paths = np.zeros((len(roots), len(feature_matrix)), "u1")
        for depth, level_splits in enumerate(splits_by_level):
            high_mask = above_threshold.take(level_splits, axis=0)
            high_mask &= active_mask
            paths += (
                np.unpackbits(
                    np.bitwise_or.reduce(high_mask), axis=1, count=len(feature_matrix)
                )
                * 2**depth
            )
            if depth + 1 < max_depth:
                active_mask = np.concatenate([active_mask ^ high_mask, high_mask])
        return take_unchecked(leaves, np.ascontiguousarray(paths.T) + tree_offsets)

    return find_leaves
