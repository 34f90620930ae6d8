"""Tests that set-based scoring of shallow trees matches row-by-row traversal."""

import numpy as np
import pandas as pd
import pytest

from creditloom.models import trees
from creditloom.models.matrix import assemble
from creditloom.models.trees import LEAF, Trees
from creditloom.runtime import create_local_df

FEATURES = ["a", "b", "c"]


def random_forest(depth: int) -> Trees:
    rng = np.random.default_rng(depth)
    tree, node = np.indices((9, 2 ** (depth + 1) - 1)).reshape(2, -1)
    is_split = (node < 2**depth - 1) & (rng.random(len(node)) < 0.85)
    nodes = pd.DataFrame(
        {"tree": tree, "node": node, "low": 2 * node + 1, "high": 2 * node + 2}
    )
    nodes["feature"] = np.where(is_split, rng.integers(3, size=len(node)), LEAF)
    nodes["threshold"] = rng.normal(size=len(node)).round(1)
    return Trees.from_nodes(
        FEATURES, nodes.assign(value=rng.random(len(node)), gain=0.0)
    )


@pytest.mark.parametrize("depth", [1, 7, 8])
def test_shallow_tree_scoring_matches_row_by_row_traversal(spark, depth, monkeypatch):
    rows = np.random.default_rng(0).normal(size=(203, 3)).round(1).tolist()
    rows += [[None, np.nan, np.inf], [-np.inf, -0.0, None]]
    matrix = assemble(
        create_local_df(spark, rows, "a double, b double, c double"), FEATURES
    )
    forest = random_forest(depth)
    assert forest.depths().max() == depth
    with monkeypatch.context() as patch:
        patch.setattr(trees, "_MAX_SIFTED_DEPTH", 0)
        expected = matrix.select(forest.leaves(), forest.score()).collect()
    monkeypatch.setattr(trees, "_walker", lambda *_: pytest.fail("walked row by row"))
    monkeypatch.setattr(trees, "_SIFTED_PATHS_PER_CHUNK", 100)
    assert matrix.select(forest.leaves(), forest.score()).collect() == expected
