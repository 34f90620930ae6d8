"""Tests for random forests and boosted trees, against reference traversals of the same trees."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col
from creditloom.models.matrix import Matrix
from creditloom.models.trees import Trees
from tests import brute_force

FEATURES = ["signal", "weak", "noise"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(1200, 3)).round(1), columns=FEATURES)
    probability = brute_force.sigmoid(2 * pdf.signal + 0.5 * pdf.weak - 2)
    return pdf.assign(id=pdf.index, y=(rng.random(1200) < probability).astype(int))


@pytest.fixture(scope="module")
def matrix(spark, rows) -> Matrix:
    return Matrix.lay_out(spark.createDataFrame(rows), "id", "y", FEATURES)


def scores(matrix: Matrix, model) -> np.ndarray:
    return (
        matrix.rows.orderBy("id").select(model.score()).toPandas().iloc[:, 0].to_numpy()
    )


def leaves(tree: np.ndarray, pdf: pd.DataFrame) -> np.ndarray:
    return np.array(
        [brute_force.find_leaf(tree, row) for row in pdf[FEATURES].to_numpy()]
    )


def test_full_and_depth_pruned_trees_match_mllib_predictions(matrix):
    vectors = matrix.vectors(col("y"), matrix.balanced_weight())
    params = {"numTrees": 4, "featureSubsetStrategy": "all", "seed": 1}
    forest = Trees.grow(vectors, FEATURES, maxDepth=5, **params)
    for depth in (5, 2):
        reference = RandomForestRegressor(
            weightCol="weight", maxDepth=depth, **params
        ).fit(vectors)
        expected = (
            reference.transform(vectors).select("prediction").toPandas().prediction
        )
        np.testing.assert_allclose(scores(matrix, forest.cut_to_depth(depth)), expected)


def test_pruning_to_leaf_count_selects_splits_best_first_by_gain():
    splits = [(0, 1, 2, 5.0), (1, 3, 4, 1.0), (2, 5, 6, 2.0), (3, 7, 8, 9.0)]
    nodes = pd.DataFrame(splits, columns=["node", "low", "high", "gain"]).assign(
        feature=0
    )
    nodes = pd.concat([nodes, pd.DataFrame({"node": range(4, 9), "feature": -1})])
    tree = Trees.from_nodes(
        ["x"], nodes.assign(tree=0, threshold=0.0, value=nodes.node)
    )
    assert tree.cut_to_leaves(3).nodes["value"].tolist() == [[0, 1, 2, 5, 6]]
    assert (
        tree.cut_to_leaves(3).splits.sum() == 2
        and tree.cut_to_leaves(31).splits.sum() == 4
    )
