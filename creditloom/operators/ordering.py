"""Running sums and row numbers over groups too large for one task.

A plain window sends a whole group to one task. Here rows are range-partitioned first, so a large
group spans many partitions (slices). Windows run within each partition, and one small row per
partition boundary carries the totals over.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from creditloom.runtime import checkpoint

SLICE_COLUMN = "_slice"


def slice_by_range(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by ``(*by, *order_by)`` and add a partition ID, non-decreasing in that order.

    Spark picks range bounds by sampling. Checkpointing ensures that downstream readers and retried
    tasks all see the same partitions.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by)
    return checkpoint(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))


def running_sums(
    partitioned_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    ahead: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each group's running ``sums`` and the lead (next-row) values of ``ahead``.

    ``partitioned_df`` comes from :func:`slice_by_range`; ``order_by`` must be unique in a group.
    """
    ahead = ahead or {}
    keyed_df = partitioned_df.withColumn("_group", struct(lit(0), *by))

    group_window = Window.partitionBy("_group").orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = keyed_df.groupBy("_group", SLICE_COLUMN).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        *[
            min_by(value, struct(*order_by)).alias(name)
            for name, value in ahead.items()
        ],
    )
    carry_expr = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in sums],
        *[lead(name).over(group_window).alias(name) for name in ahead],
    )
    # Only a partition's first and last groups can cross a boundary: at most two rows per partition.
    boundaries = partition_totals.select(
        "_group",
        SLICE_COLUMN,
        when(count("*").over(full_window) > 1, carry_expr).alias("_carry"),
    ).where(col("_carry").isNotNull())

    local_window = Window.partitionBy(SLICE_COLUMN, *by).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = col("_carry")
    output_cols = {
        name: F.sum(value).over(running_window) + coalesce(carry[name], lit(0))
        for name, value in sums.items()
    }
    for name, value in ahead.items():
        is_last = lead(SLICE_COLUMN).over(local_window).isNull()
        output_cols[name] = when(is_last, carry[name]).otherwise(
            lead(value).over(local_window)
        )
    return (
        keyed_df.join(broadcast(boundaries), ["_group", SLICE_COLUMN], "left")
        .withColumns(output_cols)
        .select(*partitioned_df.columns, *output_cols)
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, sorted ascending by ``order_by``."""
    partitioned_df = slice_by_range(df, by, order_by)
    return running_sums(partitioned_df, by, order_by, {output_col: lit(1)}).drop(
        SLICE_COLUMN
    )


def preview(df: DataFrame, order_by: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first rows in ascending order, nulls last. Each task keeps only a local top N."""
    sort_keys = [asc_nulls_last(column) for column in order_by]
    head_df = df.orderBy(*sort_keys).limit(rows)
    return head_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )
