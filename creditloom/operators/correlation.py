"""Pearson correlations over pairwise-complete rows; null if either column is constant on them."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    explode,
    lit,
    row_number,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from creditloom.functions import scalar, sql
from creditloom.operators.profile import has_multiple_values
from creditloom.operators.reshape import melt_numbers, lookup_name, aggregate_per_column

_PER_COLUMN_STATS = ("mean", "squares", "min", "max")


def _clip_correlation(correlation: Column) -> Column:
    return when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)


def correlation_with(label: str, value: str = "value") -> Column:
    """Return an aggregate expression that correlates a melted value with a non-null label."""
    paired_label = when(col(value).isNotNull(), col(label))
    stddev_product = stddev_pop(value) * stddev_pop(paired_label)
    correlation = scalar.safe_divide(covar_pop(value, paired_label), stddev_product)
    return when(
        has_multiple_values(value) & has_multiple_values(paired_label),
        _clip_correlation(correlation),
    )


def target_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each column's non-null count and its correlation with the label."""
    return aggregate_per_column(
        melt_numbers(df, columns, keep=[label]),
        columns,
        count("value").alias("value_count"),
        correlation_with(label).alias("correlation"),
    )


def top_correlations(correlations: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the highest and lowest signed correlations. Values equal to 9 decimals are ties."""
    rounded = F.round("correlation", 9)
    sort_key = when(col("side") == "highest", rounded).otherwise(-rounded)
    rank_window = Window.partitionBy("side").orderBy(sort_key.desc(), "column_name")
    return (
        correlations.where(col("correlation").isNotNull())
        .withColumn("side", explode(array(lit("highest"), lit("lowest"))))
        .select(
            "side",
            row_number().over(rank_window).alias("place"),
            "column_name",
            "correlation",
        )
        .where(col("place") <= top_n)
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair of distinct columns, with the pair's row count and correlation.

    A single scan computes each partition's central moments. These are then merged around the
    global means, which is numerically stable for values far from zero.
    """
    columns = sorted(columns)
    row_count = col("rows")
    pair_window = Window.partitionBy("a", "b")

    def mean_shift(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(row_count * mean).over(pair_window),
            F.sum(row_count).over(pair_window),
        )

    def merge_moment(moment: str, x: str, y: str) -> Column:
        return F.sum(col(moment) + row_count * col(f"shift_{x}") * col(f"shift_{y}"))

    denominator = sqrt(merge_moment("squares_a", "a", "a")) * sqrt(
        merge_moment("squares_b", "b", "b")
    )
    correlation = _clip_correlation(
        scalar.safe_divide(merge_moment("products", "a", "b"), denominator)
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    return (
        _compute_pair_moments(df, columns)
        .withColumns({"shift_a": mean_shift("a"), "shift_b": mean_shift("b")})
        .groupBy("a", "b")
        .agg(
            lookup_name("a", columns).alias("column_a"),
            lookup_name("b", columns).alias("column_b"),
            F.sum(row_count).cast("bigint").alias("pair_count"),
            when(both_vary, correlation).alias("correlation"),
        )
        .drop("a", "b")
    )


def _compute_pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one row of moments per partition and column pair ``a`` < ``b``.

    Matrix products avoid exploding every input row into one row per pair.
    """
    n_cols = len(columns)
    stat_names = [
        "rows",
        "products",
        *(f"{name}_{side}" for side in "ab" for name in _PER_COLUMN_STATS),
    ]

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [i, j] describes column i over the rows where column j is also non-null.
        counts, sums, squares, products = np.zeros((4, n_cols, n_cols))
        mins = np.full((n_cols, n_cols), np.inf)
        maxs = np.full((n_cols, n_cols), -np.inf)
        centre = np.zeros((n_cols, 1))
        for batch in batches:
            raw = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null = ~np.isnan(raw)
            for i in np.flatnonzero(not_null.any(axis=1)):
                if not counts[i, i]:
                    centre[i] = np.median(raw[i, not_null[i]])
                # Min and max only detect constant columns, so skip pairs where min < max already.
                for j in np.flatnonzero(~(mins[i] < maxs[i])):
                    paired_values = raw[i, not_null[i] & not_null[j]]
                    mins[i, j] = paired_values.min(initial=mins[i, j])
                    maxs[i, j] = paired_values.max(initial=maxs[i, j])
            mask = not_null.astype(float)
            centred = np.where(not_null, raw - centre, 0.0)
            counts += mask @ mask.T
            sums += centred @ mask.T
            squares += np.square(centred) @ mask.T
            products += centred @ centred.T

        means = sums / counts.clip(1)
        column_stats = (centre + means, squares - sums * means, mins, maxs)
        a, b = np.triu_indices(n_cols, 1)
        matrices = (
            counts,
            products - sums * means.T,
            *column_stats,
            *(stat.T for stat in column_stats),
        )
        yield pa.record_batch(
            [a, b, *(matrix[a, b] for matrix in matrices)], ["a", "b", *stat_names]
        )

    numeric_df = df.selectExpr(
        *[f"{sql.number(name)} AS c{i}" for i, name in enumerate(columns)]
    )
    # An all-null row does not affect the statistics, but emits every pair even for an empty table.
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["DOUBLE(NULL)"] * n_cols
    )
    schema = ", ".join(
        ["a bigint", "b bigint", *(f"{name} double" for name in stat_names)]
    )
    return numeric_df.union(null_row_df).mapInArrow(summarise_partition, schema)
