"""A labelled feature matrix partitioned for repeated training, and shared model interfaces."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import Protocol, TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unwrap_udt

from creditloom.functions import sql
from creditloom.operators import splits
from creditloom.operators.columns import require_columns
from creditloom.runtime import (
    MAX_CONCURRENT_JOBS,
    checkpoint,
    parallel_map,
    short_methods,
)

Setting = TypeVar("Setting")
Fitted = TypeVar("Fitted")

# Feature columns: an array for scoring with fitted models, and a vector for MLlib.
FEATURES_COLUMN = "_features"
_VECTOR_COLUMN = "_vector"

# Below the minimum, task startup overhead outweighs the speedup. The maximum is 128 MB of doubles.
_MIN_CELLS_PER_TASK = 400_000
_MAX_CELLS_PER_TASK = 16_000_000

# Within those bounds, a matrix is split into at most this many partitions. MLlib samples per
# partition, so the partition count must not depend on the cluster's core count.
_SPREAD_TASKS = 8

# MLlib's estimators work row by row. Above this row count, processing rows in blocks is faster.
_MAX_SMALL_ROWS = 50_000


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature array column, built from ``features`` in the given order."""
    require_columns(df.columns, features, "the matrix")
    return df.withColumn(
        FEATURES_COLUMN, expr(sql.array(map(sql.identifier, features), "DOUBLE"))
    )


def _with_feature_array(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.withColumn(FEATURES_COLUMN, unwrap_udt(_VECTOR_COLUMN)["values"])


@dataclass(frozen=True)
class Matrix:
    """A feature matrix with a unique key, a 0/1 label and no missing feature values."""

    rows: DataFrame
    key: str
    label: str
    features: tuple[str, ...]
    cells: int
    large: bool

    @classmethod
    def lay_out(
        cls, df: DataFrame, key: str, label: str, features: Sequence[str]
    ) -> "Matrix":
        """Repartition ``df`` for training and checkpoint it to shared storage.

        Partitioning and row order depend only on the data, so seeded fits are reproducible across
        clusters and file layouts. After executor loss, features are re-read instead of recomputed.
        """
        num_rows = df.count()
        num_cells = num_rows * len(features)
        is_large = num_rows > _MAX_SMALL_ROWS
        target_partitions = min(
            _SPREAD_TASKS, math.ceil(num_cells / _MIN_CELLS_PER_TASK)
        )
        non_feature_cols = [column for column in df.columns if column not in features]
        vector = array_to_vector(FEATURES_COLUMN).alias(_VECTOR_COLUMN)
        # Vector conversion is expensive, and training on large matrices uses arrays.
        assembled_df = assemble(df, features).select(
            *non_feature_cols, FEATURES_COLUMN if is_large else vector
        )
        assembled_df = assembled_df.repartition(
            max(_min_task_count(num_cells), target_partitions), key
        )
        with short_methods(df.sparkSession):
            checkpoint_df = checkpoint(assembled_df.sortWithinPartitions(key))
        matrix_df = (
            checkpoint_df.select("*", vector)
            if is_large
            else _with_feature_array(checkpoint_df)
        )
        return cls(matrix_df, key, label, tuple(features), num_cells, is_large)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def where(self, condition: Column) -> "Matrix":
        return replace(self, rows=self.rows.where(condition))

    def split(self, name: str) -> "Matrix":
        return self.where(col(splits.SPLIT) == name)

    def first_features(self, count: int) -> "Matrix":
        df = self.rows.withColumn(FEATURES_COLUMN, F.slice(FEATURES_COLUMN, 1, count))
        df = df.withColumn(_VECTOR_COLUMN, array_to_vector(FEATURES_COLUMN))
        return replace(self, rows=df, features=self.features[:count])

    def with_folds(self, num_folds: int = splits.FOLDS) -> "Matrix":
        return replace(
            self,
            rows=splits.stratified_folds(self.rows, self.key, self.label, num_folds),
        )

    def without_each(self, folds: Sequence[int]) -> list["Matrix"]:
        return [self.where(col(splits.FOLD) != fold) for fold in folds]

    def stored_with(self, columns: dict[str, Column]) -> tuple["Matrix", DataFrame]:
        """Add or replace columns, and return the new matrix and its backing checkpoint."""
        checkpoint_df = checkpoint(self.rows.withColumns(columns).drop(FEATURES_COLUMN))
        return replace(self, rows=_with_feature_array(checkpoint_df)), checkpoint_df

    def balanced_weight(self) -> Column | None:
        """Return balanced class weights, or None if a class is absent."""
        class_counts = splits.count_by_class(self.rows, self.label)
        return (
            splits.balanced_weight(self.label, class_counts)
            if len(class_counts) > 1
            else None
        )

    def vectors(self, label: Column, weight: Column) -> DataFrame:
        """Select the ``features``, ``label`` and ``weight`` columns for MLlib estimators."""
        metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        return self.rows.select(
            col(_VECTOR_COLUMN).alias("features", metadata=metadata),
            label.cast("double").alias("label"),
            weight.alias("weight"),
        )


def fit_each(
    samples: Sequence[Matrix],
    settings: Sequence[Setting],
    fit: Callable[[Sequence[str], DataFrame | None, Setting], Fitted],
    spread: bool,
) -> list[list[Fitted]]:
    """Call ``fit(features, vectors, setting)`` for every combination of sample and setting.

    Vectors are class-balanced, or None for a sample that lacks a class. Small fits run
    concurrently. Fits that saturate the cluster run sequentially, because each caches its own copy
    of the rows. Use ``spread`` for expensive, seeded fits: it partitions and sorts rows
    deterministically, with several partitions per fit when there are few fits. The core count
    affects only concurrency.
    """
    spark = samples[0].spark
    num_cores = spark.sparkContext.defaultParallelism
    min_partitions = _min_task_count(max(sample.cells for sample in samples))
    num_fits = len(samples) * len(settings)
    num_workers = max(
        1, min(MAX_CONCURRENT_JOBS, num_fits, num_cores // min_partitions)
    )

    def build_balanced_vectors(sample: Matrix) -> DataFrame | None:
        weight = sample.balanced_weight()
        if weight is None:
            return None
        if spread:
            df = sample.rows.repartition(
                max(min_partitions, _SPREAD_TASKS // num_fits), sample.key
            )
            df = df.sortWithinPartitions(sample.key)
        else:
            df = sample.rows.coalesce(min_partitions)
        return replace(sample, rows=df).vectors(col(sample.label), weight)

    inputs = zip(samples, parallel_map(spark, build_balanced_vectors, samples))
    jobs = [
        (sample.features, df, setting) for sample, df in inputs for setting in settings
    ]
    models = parallel_map(spark, lambda job: fit(*job), jobs, num_workers)
    return [list(sample_models) for sample_models in batched(models, len(settings))]


def _min_task_count(num_cells: int) -> int:
    return max(1, math.ceil(num_cells / _MAX_CELLS_PER_TASK))


class Model(Protocol):
    features: tuple[str, ...]

    def score(self) -> Column:
        """Return an uncalibrated score of the assembled features. Higher means more default risk."""


class ModelGrid(Protocol):
    """The hyperparameter grid for one model family."""

    settings_schema: str

    @property
    def settings(self) -> list[tuple]:
        """One hyperparameter tuple per grid point, in ``settings_schema`` field order."""

    def fit(self, samples: Sequence[Matrix]) -> list[list[Model]]:
        """Fit one model per grid point on each sample."""

    def fit_without_each(
        self, matrix: Matrix, folds: Sequence[int]
    ) -> list[list[Model]]:
        """Run :meth:`fit` with each fold held out in turn. The fits may share data scans."""
