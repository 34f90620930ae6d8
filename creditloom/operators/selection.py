"""Feature ranking and selection. These tables have one row per feature, regardless of data size."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, explode, row_number

from creditloom.runtime import collect_bounded

MIN_IMPORTANCE = 50
TOP_FEATURES = 20

# Each feature is a column, so the feature count is bounded by practical schema width.
MAX_FEATURES = 25_000


def count_feature_splits(trees_df: DataFrame) -> DataFrame:
    """Compute ``importance`` as the split count of each feature used in the saved trees."""
    features_df = trees_df.select(explode("nodes.feature").alias("feature")).dropna()
    return features_df.groupBy("feature").agg(count("*").alias("importance"))


def rank_importances(importances_df: DataFrame) -> DataFrame:
    """Add ``importance_rank`` by descending importance, breaking ties by feature name."""
    rank_window = Window.orderBy(desc("importance"), "feature")
    return importances_df.withColumn("importance_rank", row_number().over(rank_window))


def split_importance(trees_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Rank all listed features by split count. Unused features get an importance of 0."""
    importances_df = features_df.select("feature").join(
        count_feature_splits(trees_df), "feature", "left"
    )
    return rank_importances(importances_df.fillna(0, ["importance"]))


def top_importances(ranked_df: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
    return ranked_df.where(col("importance_rank") <= top_n)


def select_important_features(
    importances_df: DataFrame, min_importance: int = MIN_IMPORTANCE
) -> list[str]:
    """Return the names of features with at least ``min_importance``, most important first."""
    selected_df = importances_df.where(col("importance") >= min_importance).select(
        "importance", "feature"
    )
    rows = collect_bounded(selected_df, MAX_FEATURES, "features")
    return [
        row.feature
        for row in sorted(rows, key=lambda row: (-row.importance, row.feature))
    ]


def exclude_features(features: Sequence[str], excluded: Collection[str]) -> list[str]:
    return [feature for feature in features if feature not in excluded]
