"""Model persistence as plain Parquet tables in one folder, readable without this library.

saved_features    the ordered feature list
saved_folds       per fold: the forest's sigmoid, a logistic model with its sigmoid, or both
saved_trees       one row per tree, with its fold and its nodes, root first
saved_scalings    median, mean and scale of each numeric feature
saved_indicators  the one-hot encoded categories of application columns
saved_shares      the categories of history columns that have a share feature
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, posexplode

from creditloom.functions import sql
from creditloom.models.calibration import CalibratedModel, Sigmoid
from creditloom.models.logistic import LogisticModel
from creditloom.models.trees import LEAF, Trees, collect_nodes
from creditloom.operators.categories import CATEGORY_SCHEMA, Category
from creditloom.operators.preparation import SCALING_SCHEMA, Preparation, Scaling
from creditloom.operators.selection import MAX_FEATURES
from creditloom.runtime import collect_bounded, create_local_df, run_concurrently
from creditloom.sources.tables import read_table, write_table

FEATURES_TABLE = "saved_features"
FOLDS_TABLE = "saved_folds"
TREES_TABLE = "saved_trees"
SCALINGS_TABLE = "saved_scalings"
INDICATORS_TABLE = "saved_indicators"
SHARES_TABLE = "saved_shares"

MAX_FOLDS = 1000

_FOREST_FOLD_SCHEMA = "fold_id bigint, forest_a double, forest_b double"
_LOGISTIC_FOLD_SCHEMA = (
    "fold_id bigint, logistic_a double, logistic_b double, intercept double, "
    "weights array<struct<feature: string, weight: double>>"
)


def _save_list(
    spark: SparkSession, items: Sequence, schema: str, folder: str, name: str
) -> None:
    rows = [(*item, position) for position, item in enumerate(items, start=1)]
    write_table(
        create_local_df(spark, rows, f"{schema}, list_order int").coalesce(1),
        folder,
        name,
    )


def _load_list(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str]
) -> list[tuple]:
    df = read_table(spark, folder, name).select(
        col("list_order").alias("place"), *columns
    )
    return [
        row[1:] for row in sorted(collect_bounded(df, MAX_FEATURES, f"rows in {name}"))
    ]


def save_features(
    spark: SparkSession,
    features: Sequence[str],
    folder: str,
    name: str = FEATURES_TABLE,
) -> None:
    _save_list(
        spark, [(feature,) for feature in features], "feature string", folder, name
    )


def load_feature_order(
    spark: SparkSession, folder: str, name: str = FEATURES_TABLE
) -> dict[str, int]:
    """Load a mapping from feature name to ``list_order``, sorted by ``list_order``."""
    return dict(_load_list(spark, folder, name, ["feature", "list_order"]))


def load_features(
    spark: SparkSession, folder: str, name: str = FEATURES_TABLE
) -> list[str]:
    return list(load_feature_order(spark, folder, name))


def save_categories(
    spark: SparkSession, categories: Sequence[Category], folder: str, name: str
) -> None:
    _save_list(spark, categories, CATEGORY_SCHEMA, folder, name)


def load_categories(
    spark: SparkSession, folder: str, name: str
) -> tuple[Category, ...]:
    return tuple(
        Category(*row) for row in _load_list(spark, folder, name, Category._fields)
    )


def save_scalings(
    spark: SparkSession, scalings: Sequence[Scaling], folder: str
) -> None:
    _save_list(spark, scalings, SCALING_SCHEMA, folder, SCALINGS_TABLE)


def load_scalings(spark: SparkSession, folder: str) -> tuple[Scaling, ...]:
    return tuple(
        Scaling(*row)
        for row in _load_list(spark, folder, SCALINGS_TABLE, Scaling._fields)
    )


def save_preparation(
    spark: SparkSession, preparation: Preparation, folder: str
) -> None:
    run_concurrently(
        spark,
        lambda: save_scalings(spark, preparation.scalings, folder),
        lambda: save_categories(
            spark, preparation.indicators, folder, INDICATORS_TABLE
        ),
    )


def load_preparation(spark: SparkSession, folder: str) -> Preparation:
    return Preparation(
        load_scalings(spark, folder), load_categories(spark, folder, INDICATORS_TABLE)
    )


def save_forest(spark: SparkSession, forest: CalibratedModel, folder: str) -> None:
    """Save a calibrated forest with its feature list."""
    folds = [
        (fold_id, *sigmoid)
        for fold_id, (_, sigmoid) in enumerate(forest.folds, start=1)
    ]
    forests = [trees for trees, _ in forest.folds]
    run_concurrently(
        spark,
        lambda: write_table(
            create_local_df(spark, folds, _FOREST_FOLD_SCHEMA), folder, FOLDS_TABLE
        ),
        lambda: write_table(_build_tree_table(spark, forests), folder, TREES_TABLE),
        lambda: save_features(spark, forest.features, folder),
    )


def save_logistic(spark: SparkSession, logistic: CalibratedModel, folder: str) -> None:
    """Save a calibrated logistic model with its feature list."""
    folds = [
        (fold_id, *sigmoid, model.intercept, list(zip(model.features, model.weights)))
        for fold_id, (model, sigmoid) in enumerate(logistic.folds, start=1)
    ]
    write_table(
        create_local_df(spark, folds, _LOGISTIC_FOLD_SCHEMA), folder, FOLDS_TABLE
    )
    save_features(spark, logistic.features, folder)


def _build_tree_table(spark: SparkSession, forests: Sequence[Trees]) -> DataFrame:
    trees = Trees.concatenate(forests)
    node_counts = trees.nodes.shape[1] - (trees.depths() >= 0)[:, ::-1].argmax(axis=1)
    nodes = trees.nodes[np.arange(trees.nodes.shape[1]) < node_counts[:, None]]
    is_leaf = nodes["feature"] == LEAF
    fields = {
        "feature": pa.array(trees.features).take(
            pa.array(nodes["feature"], mask=is_leaf)
        ),
        **{
            name: pa.array(nodes[name], mask=is_leaf)
            for name in ("threshold", "low", "high")
        },
        "leaf_score": pa.array(nodes["value"], mask=~is_leaf),
    }
    columns = {
        "tree_id": np.arange(1, len(trees) + 1),
        "fold_id": np.arange(1, len(forests) + 1).repeat(
            [len(forest) for forest in forests]
        ),
        "nodes": pa.ListArray.from_arrays(
            np.concatenate([[0], node_counts.cumsum()]),
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def _load_folds(spark: SparkSession, folder: str, *columns: str) -> list[Row]:
    folds_df = read_table(spark, folder, FOLDS_TABLE).select("fold_id", *columns)
    return sorted(
        collect_bounded(folds_df, MAX_FOLDS, "folds"), key=lambda fold: fold.fold_id
    )


def load_forest(
    spark: SparkSession, folder: str, features: Sequence[str]
) -> CalibratedModel:
    """Load a calibrated forest. ``features`` is the saved list, covering every split feature."""
    position_expr = (
        f"array_position({sql.array(map(sql.string, features), 'STRING')}, col.feature)"
    )

    def load_nodes() -> pd.DataFrame:
        nodes_df = read_table(spark, folder, TREES_TABLE).select(
            "fold_id", "tree_id", posexplode("nodes")
        )
        return collect_nodes(
            nodes_df.selectExpr(
                "fold_id",
                "tree_id AS tree",
                "pos AS node",
                f"coalesce({position_expr} - 1, {LEAF}) AS feature",
                "col.threshold",
                "col.low",
                "col.high",
                "col.leaf_score AS value",
                "0D AS gain",
            )
        )

    nodes, folds = run_concurrently(
        spark, load_nodes, lambda: _load_folds(spark, folder, "forest_a", "forest_b")
    )
    return CalibratedModel(
        tuple(
            (
                Trees.from_nodes(features, nodes[nodes["fold_id"] == fold_id]),
                Sigmoid(a, b),
            )
            for fold_id, a, b in folds
        )
    )


def load_logistic(
    spark: SparkSession, folder: str, features: Sequence[str]
) -> CalibratedModel:
    """Load a calibrated logistic model, ordering its weights to match the saved ``features``."""
    folds = []
    for fold in _load_folds(
        spark, folder, "logistic_a", "logistic_b", "intercept", "weights"
    ):
        weights = dict.fromkeys(features, 0.0)
        for term in fold.weights:
            weights[term.feature] += term.weight
        model = LogisticModel(tuple(features), tuple(weights.values()), fold.intercept)
        folds.append((model, Sigmoid(fold.logistic_a, fold.logistic_b)))
    return CalibratedModel(tuple(folds))
