"""Exact and approximate quantiles of many columns at once, without sorting or shuffling the table.

Spark's ``percentile`` is exact but holds all distinct values of a column in one task. Clamping a
column to any range that contains a quantile leaves that quantile unchanged. So for a large column,
histogram passes first narrow such a range until its values fit in one task. Each pass is one scan
with map-side aggregation and makes the range a few thousand times smaller.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    percentile,
    percentile_approx,
    posexplode,
    when,
)

from creditloom.functions import sql
from creditloom.operators.reshape import melt, lookup_double, sketch_group

MAX_VALUES_PER_TASK = 500_000
_BINS = 4096


class _Bracket(NamedTuple):
    """A range of one column that holds ``size`` values and contains the requested quantiles."""

    column: str
    probabilities: tuple[float, ...]
    low: float
    high: float
    size: int


def exact_quantiles(
    df: DataFrame,
    summaries: Sequence[Row],
    probabilities: Sequence[float],
    max_values: int = MAX_VALUES_PER_TASK,
) -> dict[str, list[float | None]]:
    """Return linearly interpolated quantiles by column name; null for a column without values.

    ``summaries`` are the ``profile.compute_moments`` rows for the requested columns of ``df``.
    """
    counts = {row.column_name: row.value_count for row in summaries}
    brackets = []
    for row in summaries:
        exceeds_limit = row.value_count > max_values
        for bracket_probs in (
            [(p,) for p in probabilities] if exceeds_limit else [tuple(probabilities)]
        ):
            brackets.append(
                _Bracket(
                    row.column_name,
                    bracket_probs,
                    row.min_value,
                    row.max_value,
                    row.value_count,
                )
            )

    while oversized := [b for b in brackets if b.size > max_values and b.low != b.high]:
        brackets = [b for b in brackets if b not in oversized] + _narrow_brackets(
            df, oversized, counts
        )

    quantiles = {(b.column, p): b.low for b in brackets for p in b.probabilities}
    if unresolved := [b for b in brackets if b.low != b.high]:
        quantiles |= _compute_clamped_quantiles(df, unresolved, probabilities)
    return {column: [quantiles[column, p] for p in probabilities] for column in counts}


def sketch_quantiles(
    melted_df: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Compute approximate ``quantiles`` and the exact count, min and max of ``value`` per group.

    Runs in one scan and omits all-null groups. Sketches are merged per :func:`sketch_group` into
    evenly spaced points, then quantiles are computed over all points, weighted by sketch group
    size. Each step gets half of the ``rank_error`` budget.
    """
    n_points = math.ceil(1 / rank_error)
    sketch_probs = sql.array(
        (sql.double((i + 0.5) / n_points) for i in range(n_points)), "DOUBLE"
    )
    partial_sketches = (
        melted_df.where(col("value").isNotNull())
        .withColumn("sketch_group", sketch_group())
        .groupBy(*by, "sketch_group")
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            percentile_approx("value", expr(sketch_probs), 2 * n_points).alias(
                "points"
            ),
        )
    )
    target_probs = expr(sql.array(map(sql.double, probabilities), "DOUBLE"))
    return (
        partial_sketches.select(
            *by, "size", "low", "high", posexplode("points").alias("no", "point")
        )
        .repartition(*by)
        .groupBy(*by)
        .agg(
            F.sum(when(col("no") == 0, col("size"))).alias("value_count"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            percentile("point", target_probs, col("size")).alias("quantiles"),
        )
    )


def _melt_bracket_columns(df: DataFrame, brackets: Sequence[_Bracket]) -> DataFrame:
    """Melt each bracket's column to long format; ``column_no`` is the bracket's index."""
    value_exprs = {
        str(i): sql.number(bracket.column) for i, bracket in enumerate(brackets)
    }
    return (
        melt(df, value_exprs, "DOUBLE")
        .where(col("value").isNotNull())
        .withColumn(
            "low", lookup_double("column_no", [bracket.low for bracket in brackets])
        )
        .withColumn(
            "high", lookup_double("column_no", [bracket.high for bracket in brackets])
        )
    )


def _compute_clamped_quantiles(
    df: DataFrame, brackets: Sequence[_Bracket], probabilities: Sequence[float]
) -> dict[tuple[str, float], float]:
    clamped = least(greatest("value", "low"), "high").alias("value")
    value_counts = (
        _melt_bracket_columns(df, brackets).groupBy("column_no", clamped).count()
    )
    percentiles = percentile("value", list(probabilities), col("count"))
    return {
        (brackets[i].column, probability): quantile
        for i, quantiles in value_counts.groupBy("column_no").agg(percentiles).collect()
        for probability, quantile in zip(probabilities, quantiles)
        if probability in brackets[i].probabilities
    }


def _bracket_bin_index() -> Column:
    value = col("value")
    low = col("low")
    high = col("high")
    # Scale by the larger absolute bound, so that even the widest range cannot overflow.
    scale = greatest(F.abs(low), F.abs(high))
    offset = (value / scale - low / scale) / (high / scale - low / scale)
    return when(value < low, -1).otherwise(floor(offset * _BINS))


def _narrow_brackets(
    df: DataFrame, brackets: Sequence[_Bracket], counts: dict[str, int]
) -> list[_Bracket]:
    """Narrow each bracket to the histogram bin that contains its quantile."""
    ranks = [b.probabilities[0] * (counts[b.column] - 1) for b in brackets]
    rank = lookup_double("column_no", ranks)
    running_count = col("end")
    quantile_bins = (
        _melt_bracket_columns(df, brackets)
        .where(col("value") <= col("high"))
        .groupBy("column_no", _bracket_bin_index().alias("bin"))
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "end", F.sum("size").over(Window.partitionBy("column_no").orderBy("bin"))
        )
        .where(
            (running_count > floor(rank)) & (running_count - col("size") <= ceil(rank))
        )
        .groupBy("column_no")
        .agg(F.max("low"), F.min("high"), F.sum("size"))
    )
    narrowed = []
    for i, low, high, size in quantile_bins.collect():
        if low > high:
            # The rank falls between two bins, so interpolate between its two known neighbours.
            fraction = ranks[i] - math.floor(ranks[i])
            low = high = high * (1 - fraction) + low * fraction
        narrowed.append(brackets[i]._replace(low=low, high=high, size=size))
    return narrowed
