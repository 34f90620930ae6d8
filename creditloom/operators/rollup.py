"""Aggregate child tables to one row per key.

All aggregates are built from sums and counts, which Spark partially aggregates on the map side.
A skewed key therefore reaches its reducer as one row per input partition.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from creditloom.functions import scalar, sql
from creditloom.operators.categories import Category
from creditloom.operators.columns import (
    CATEGORICAL,
    columns_of_kind,
    fill_zero,
    nans_to_null,
    project,
)
from creditloom.operators.reshape import melt_strings, lookup_name, summarise_columns

# A sum smaller than this fraction of the sum of absolute values is treated as rounding error.
_ROUNDING_TOLERANCE = sql.double(1e-14)


def alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def mean_aggregates(source_cols: Mapping[str, str]) -> list[Column]:
    """Build a mean aggregate for each ``feature: column`` pair, ignoring missing values."""
    return [
        expr(f"avg({sql.number(column)}) AS {sql.identifier(feature)}")
        for feature, column in source_cols.items()
    ]


def shares(categories: Iterable[Category]) -> list[Column]:
    """Build aggregates for each category's share of rows. The denominator includes nulls."""
    return [
        expr(
            f"count_if({category.condition}) / count(*) AS {sql.identifier(category.feature)}"
        )
        for category in categories
    ]


def count_present_categories(categories: Iterable[Category]) -> Column:
    """Count how many of the categories occur, without the extra shuffle of a distinct count."""
    presence_flags = [
        f"INT(count_if({category.condition}) > 0)" for category in categories
    ]
    return expr(f"BIGINT({sql.total(presence_flags)})")


def total(column: str) -> Column:
    """Sum a column, treating missing values as 0.

    Amounts that cancel, like 0.1, 0.2 and -0.3, give exactly 0 regardless of summation order.
    Floating-point error could otherwise produce a near-zero divisor such as 1e-17.
    """
    value = sql.number(column)
    is_significant = f"abs(sum({value})) >= {_ROUNDING_TOLERANCE} * sum(abs({value}))"
    return expr(f"IF({is_significant}, sum({value}), 0D)")


def ratio_of_totals(numerator: str, denominator: str) -> Column:
    """Return the ratio of two column sums in single precision, or 0 where it is undefined."""
    return scalar.finite_or_zero(try_divide(total(numerator), total(denominator))).cast(
        "float"
    )


def left_join_rollups(
    parent_df: DataFrame, rollups: Sequence[DataFrame], join_key: str
) -> DataFrame:
    """Left join rollups with one row per key, filling missing values with 0 in added columns only.

    Rollups are already partitioned by the join key, so sort-merge joins shuffle only the parent,
    once, and need no broadcast. Each join copies the accumulated row, so narrow rollups go first.
    """
    enriched_df = parent_df
    for rollup in sorted(rollups, key=lambda rollup: len(rollup.columns)):
        enriched_df = enriched_df.join(rollup.hint("merge"), join_key, "left")
    rollup_cols = [
        column for rollup in rollups for column in rollup.columns if column != join_key
    ]
    return project(
        fill_zero(enriched_df, rollup_cols), [*parent_df.columns, *rollup_cols]
    )


def compute_child_means(
    child_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the count and mean of non-missing values, with one row per key and column."""
    summary_df = summarise_columns(
        child_df,
        columns,
        lambda column: f"count({sql.number(column)}), avg({sql.number(column)})",
        "value_count long, mean_value double",
        by=[key],
    )
    return summary_df.withColumnRenamed("column_name", "feature")


def with_category_shares(
    counts_df: DataFrame, group_cols: Sequence[str], category_col: str
) -> DataFrame:
    """Add each ``row_count``'s share of its group total, then drop the null category.

    The input is pre-aggregated, so each window partition has only one row per category.
    """
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy(*group_cols))
    return counts_df.withColumn("share", share).where(col(category_col).isNotNull())


def compute_child_category_shares(child_df: DataFrame, key: str) -> DataFrame:
    """Compute each observed value's share per string column and key, without a vocabulary."""
    columns = columns_of_kind(child_df, CATEGORICAL)
    group_cols = ["column_no", key]
    long_df = melt_strings(child_df, columns, keep=[key]).withColumnRenamed(
        "value", "category"
    )
    counts_df = long_df.groupBy(*group_cols, "category").agg(
        count("*").alias("row_count")
    )
    return with_category_shares(counts_df, group_cols, "category").select(
        lookup_name("column_no", columns).alias("column_name"),
        key,
        "category",
        "row_count",
        "share",
    )


def compute_history_coverage(
    parent_df: DataFrame,
    child_dfs: Mapping[str, DataFrame],
    join_key: str,
    label_col: str,
) -> DataFrame:
    """Return counts and default rates of parent rows with and without history, per child table."""
    count_dfs = [
        df.groupBy(join_key).agg(count("*").alias(name))
        for name, df in child_dfs.items()
    ]
    long_df = left_join_rollups(
        parent_df.select(join_key, label_col), count_dfs, join_key
    ).unpivot(label_col, list(child_dfs), "table_name", "rows")
    coverage_df = long_df.groupBy(
        "table_name", (col("rows") > 0).alias("has_history")
    ).agg(
        count("*").alias("applicants"),
        F.sum("rows").alias("history_rows"),
        count_if(col(label_col) == 1).alias("defaults"),
    )
    return coverage_df.withColumn(
        "default_percent", scalar.percent("defaults", "applicants")
    )


def audit_keys(
    child_df: DataFrame, known_keys_df: DataFrame, key: str, loan_id_col: str
) -> DataFrame:
    """Return one row of exact counts, including duplicates, unmatched keys and max rows per key.

    Rows are deduplicated before aggregating by key, so no stage sends all of a key's rows to one task.
    """
    deduplicated_df = (
        nans_to_null(child_df)
        .groupBy(*map(sql.identifier, child_df.columns))
        .agg(count("*").alias("_copies"))
    )
    key_counts_df = deduplicated_df.groupBy(key).agg(
        F.sum("_copies").alias("rows"), count("*").alias("distinct_rows")
    )
    joined_df = key_counts_df.join(
        known_keys_df.select(key, lit(True).alias("known")), key, "left"
    )
    is_unmatched = col("known").isNull()
    audit_df = joined_df.agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("applicants"),
        F.sum(col("rows") - col("distinct_rows")).alias("repeated_rows"),
        F.sum(when(is_unmatched, col("rows"))).alias("unmatched_rows"),
        count_if(is_unmatched).alias("unmatched_applicants"),
        F.max("rows").alias("max_applicant_rows"),
    )
    loan_count_df = child_df.agg(count_distinct(loan_id_col).alias("loans"))
    metric_cols = [*audit_df.columns[:2], "loans", *audit_df.columns[2:]]
    metrics_df = audit_df.unionByName(loan_count_df, allowMissingColumns=True)
    return metrics_df.selectExpr(
        *[f"coalesce(max({name}), 0) AS {name}" for name in metric_cols]
    )
