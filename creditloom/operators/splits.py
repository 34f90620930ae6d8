"""Pseudo-random splits with exact sizes that do not depend on row order or partitioning.

Rows are logically ordered by a seeded hash of their unique key and split at exact offsets. Only the
boundary rows need to be located: a histogram of hash prefixes identifies their buckets, and only
those buckets are ranked. Each row is then assigned by comparing it with literal boundary values, so
the full table is never sorted or shuffled.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from creditloom.runtime import collect_bounded, collect_bounded_arrow, create_local_df

SEED = 42
FOLDS = 5

SPLIT, FOLD = "split", "fold"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
FIT, HOLDOUT = "fit", "holdout"

MAX_CLASSES = 64
_BUCKET_BITS = 16


def stratified_split(
    df: DataFrame, key: str, label_col: str, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 70% train, 15% validation and 15% test within each class."""

    def get_split_sizes(row_count: int) -> list[int]:
        holdout_size = _ceil_div(3 * row_count, 10)
        test_size = _ceil_div(holdout_size, 2)
        return [row_count - holdout_size, holdout_size - test_size, test_size]

    split_ids = [TRAIN, VALIDATION, TEST]
    return df.withColumn(
        SPLIT,
        _deal(df, key, col(label_col), split_ids, get_split_sizes, f"split {seed}"),
    )


def holdout_split(
    df: DataFrame, key: str, holdout_percent: int = 15, seed: int = SEED
) -> DataFrame:
    """Set ``split`` to holdout for the given percentage of rows, rounded up, and fit otherwise."""

    def get_split_sizes(row_count: int) -> list[int]:
        holdout_size = _ceil_div(holdout_percent * row_count, 100)
        return [row_count - holdout_size, holdout_size]

    return df.withColumn(
        SPLIT,
        _deal(df, key, lit(0), [FIT, HOLDOUT], get_split_sizes, f"holdout {seed}"),
    )


def stratified_folds(
    df: DataFrame, key: str, label_col: str, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a one-based ``fold`` column. Within a class, fold sizes differ by at most one."""

    def get_fold_sizes(row_count: int) -> list[int]:
        return [_ceil_div(row_count - fold, num_folds) for fold in range(num_folds)]

    fold_ids = range(1, num_folds + 1)
    return df.withColumn(
        FOLD, _deal(df, key, col(label_col), fold_ids, get_fold_sizes, f"folds {seed}")
    )


def count_by_class(df: DataFrame, label_col: str) -> dict[int, int]:
    return dict(collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes"))


def count_by_class_excluding_each_fold(
    df: DataFrame, label_col: str, fold_ids: Sequence[int]
) -> dict[int, dict[int, int]]:
    """For each fold, compute :func:`count_by_class` over the other folds, in a single scan."""
    counts_df = df.groupBy(label_col).agg(
        *[count_if(col(FOLD) != fold) for fold in fold_ids]
    )
    rows = collect_bounded(counts_df, MAX_CLASSES, "classes")
    return {
        fold: {row[0]: row[i] for row in rows if row[i]}
        for i, fold in enumerate(fold_ids, 1)
    }


def balanced_weight(label_col: str, class_counts: dict[int, int]) -> Column:
    """Return sample weights that sum to the row count and give each class equal total weight."""
    row_count = sum(class_counts.values())
    weight = lit(None).cast("double")
    for label, count in sorted(class_counts.items()):
        weight = when(
            col(label_col) == label, row_count / (len(class_counts) * count)
        ).otherwise(weight)
    return weight


def balanced_weights(df: DataFrame, label_col: str) -> DataFrame:
    return df.withColumn(
        "weight", balanced_weight(label_col, count_by_class(df, label_col))
    )


def _ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)


def _deal(
    df: DataFrame,
    key: str,
    stratum: Column,
    split_ids: Sequence,
    get_split_sizes: Callable[[int], list[int]],
    salt: str,
) -> Column:
    """Build a column assigning ``get_split_sizes(n)[i]`` of a stratum's n rows to ``split_ids[i]``."""
    key_hash = xxhash64(lit(salt), key)
    hashed_df = df.select(
        stratum.cast("bigint").alias("stratum"),
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
        key_hash.alias("draw"),
        col(key).alias("key"),
    )
    split_expr = lit(split_ids[0])
    for boundary in sorted(
        _find_split_boundaries(hashed_df, get_split_sizes),
        key=lambda row: (row.stratum, row.part),
    ):
        is_at_or_after = (key_hash > boundary.draw) | (
            (key_hash == boundary.draw) & (col(key) >= boundary.key)
        )
        split_expr = when(
            (stratum == boundary.stratum) & is_at_or_after, split_ids[boundary.part]
        ).otherwise(split_expr)
    return split_expr


def _find_split_boundaries(
    hashed_df: DataFrame, get_split_sizes: Callable[[int], list[int]]
) -> list:
    """Return the starting row of every split after the first, for each stratum."""
    bucket_counts_df = hashed_df.groupBy("stratum", "bucket").count()
    histogram = collect_bounded_arrow(
        bucket_counts_df, MAX_CLASSES << _BUCKET_BITS, "buckets of classes"
    )
    boundaries = []
    for stratum, stratum_buckets in (
        histogram.to_pandas().sort_values("bucket").groupby("stratum")
    ):
        offsets = np.concatenate([[0], stratum_buckets["count"].cumsum()]).tolist()
        row_count = offsets[-1]
        for split_index, position in enumerate(
            accumulate(get_split_sizes(row_count)), start=1
        ):
            if position < row_count:
                index = np.searchsorted(offsets, position, side="right") - 1
                boundaries.append(
                    (
                        stratum,
                        split_index,
                        stratum_buckets["bucket"].iloc[index],
                        position - offsets[index],
                    )
                )

    # The broadcast table and the collected result have at most one row per stratum and split.
    boundaries_df = create_local_df(
        hashed_df.sparkSession,
        boundaries,
        "stratum long, part int, bucket long, place long",
    )
    bucket_window = Window.partitionBy("stratum", "bucket", "part").orderBy(
        "draw", "key"
    )
    return (
        hashed_df.join(broadcast(boundaries_df), ["stratum", "bucket"])
        .withColumn("rows_before", row_number().over(bucket_window) - 1)
        .where(col("rows_before") == col("place"))
        .collect()
    )
