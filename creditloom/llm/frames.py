"""Shared DataFrame transformations. None of them shuffles all rows of a hot key to one task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    to_json,
)

from creditloom.runtime import create_local_df, materialize

MAX_BROADCAST_ROWS = 200_000
NUM_SALTS = 1024

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_text() -> Column:
    """Return ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text sanitized by :func:`valid_text`."""
    return docs.select(col("doc_id").cast("long"), valid_text())


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``value`` for each non-null ``key``.

    If there are no duplicates, only the keys are shuffled.
    """
    rows = rows.where(col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(value, to_json(row_struct)))
    return rows.groupBy(key).agg(max_row.alias("row")).select("row.*")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input is only a few small files."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(rows.inputFiles()) < parallelism
        and rows.rdd.getNumPartitions() < parallelism
    ):
        return rows.repartition(parallelism)
    return rows


def find_frequent_keys(
    keys: DataFrame, min_count: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``limit`` values of ``key`` with at least ``min_count`` rows, and their counts."""
    counts = keys.groupBy("key").count().where(col("count") >= min_count)
    top_keys = counts.orderBy(desc("count"), "key").limit(limit).toArrow()
    return top_keys["key"].to_numpy(), top_keys["count"].to_numpy()


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left-join a narrow lookup table with unique keys, tolerating key skew in ``rows``.

    A lookup of at most ``MAX_BROADCAST_ROWS`` rows is broadcast. A larger one uses a salted join:
    the salt is a hash of ``row_id``, and lookup rows are replicated only for the salts that occur.
    """
    lookup = materialize(lookup, "lookup")
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(join_keys), "left")
    salted_rows = rows.withColumn("salt", pmod(F.hash(row_id), lit(NUM_SALTS)))
    salted_lookup = (
        salted_rows.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted_rows.join(salted_lookup, [*join_keys, "salt"], "left").drop("salt")


def running_totals(
    rows: DataFrame, order_by: Sequence[str], **sum_columns: str
) -> DataFrame:
    """Add inclusive running sums in a global order; ``name="column"`` sums an integer column.

    Each range partition is summed with a window, then offset by the totals of earlier partitions.
    """
    partitioned_df = rows.repartitionByRange(*order_by).withColumn(
        "slice", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "slices")
    totals = sorted(
        partitioned_df.groupBy("slice").agg(*map(F.sum, sum_columns.values())).collect()
    )
    partition_ids, *partition_sums = zip(*totals) if totals else [()]
    offsets = create_local_df(
        rows.sparkSession,
        zip(
            partition_ids, *(accumulate(column, initial=0) for column in partition_sums)
        ),
        ", ".join(["slice int", *(f"{name} long" for name in sum_columns)]),
    )
    window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(name) + F.sum(column).over(window)
        for name, column in sum_columns.items()
    }
    return (
        partitioned_df.join(broadcast(offsets), "slice")
        .withColumns(running_sums)
        .drop("slice")
    )


def materialize_and_release(rows: DataFrame, label: str) -> DataFrame:
    """Materialize to a scratch table and let Spark clean up upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
