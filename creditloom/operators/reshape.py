"""Reshape wide tables to long format, so one small query plan handles any number of columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from creditloom.functions import sql

SKETCH_GROUPS = 256


def sketch_group() -> Column:
    """Map input partitions to a bounded number of groups, so sketches merge in two stages."""
    return spark_partition_id() % SKETCH_GROUPS


def lookup_name(index_col: str, names: Sequence[str]) -> Column:
    """Look up a name by the zero-based index stored in ``index_col``."""
    return expr(f"{sql.array(map(sql.string, names), 'STRING')}[{index_col}]")


def lookup_double(index_col: str, values: Sequence[float | None]) -> Column:
    """Like :func:`lookup_name`, for doubles. Spark reuses its generated code when values change."""
    literals = ["NULL" if value is None else sql.double(value) for value in values]
    return expr(f"{sql.array(literals, 'DOUBLE')}[{index_col}]")


def melt(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot named SQL expressions into ``(*keep, column_no, value, column_name)`` rows."""
    keep_cols = list(map(sql.identifier, keep))
    # Spark skips codegen for an explode that reads many columns, so build the array first.
    # A non-outer explode would then add an empty-array filter that evaluates the array again.
    array_df = df.selectExpr(
        *keep_cols, f"{sql.array(value_exprs.values(), value_type)} AS _cells"
    )
    explode_fn = "posexplode_outer" if value_exprs else "posexplode"
    long_df = array_df.selectExpr(
        *keep_cols, f"{explode_fn}(_cells) AS (column_no, value)"
    )
    long_df = long_df.withColumn("column_no", coalesce("column_no", lit(0)))
    return long_df.withColumn(
        "column_name", lookup_name("column_no", list(value_exprs))
    )


def melt_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, converting NaN to null."""
    return melt(df, {column: sql.number(column) for column in columns}, "DOUBLE", keep)


def melt_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return melt(
        df, {column: sql.identifier(column) for column in columns}, "STRING", keep
    )


def aggregate_over_grid(
    grid_df: DataFrame, df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` to exactly one row per row of ``grid_df``, a small table of group keys.

    Empty groups get 0 for counts and null for other aggregates.
    """
    agg_df = df.groupBy(grid_df.columns).agg(*aggregates)
    count_cols = [
        field.name
        for field in agg_df.schema[len(grid_df.columns) :]
        if not field.nullable
    ]
    # Safe to broadcast: the aggregated result has no more rows than the grid.
    return grid_df.join(broadcast(agg_df), grid_df.columns, "left").fillna(
        0, count_cols
    )


def aggregate_per_column(
    long_df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a melted table to exactly one row per column, even if the input is empty."""
    grid_df = long_df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "INT(id) column_no"
    )
    agg_df = aggregate_over_grid(grid_df, long_df, *aggregates)
    return agg_df.select(
        lookup_name("column_no", columns).alias("column_name"), *agg_df.columns[1:]
    )


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_agg_sql: Callable[[str], str],
    schema: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one summary row per group and column, using a single wide aggregation.

    ``build_agg_sql(column)`` returns comma-separated SQL aggregates matching ``schema``. Unlike
    melting, this does not multiply input rows, which suits sketches and high-cardinality groupings.
    """
    struct_exprs = [
        f"struct({sql.string(column)}, {build_agg_sql(column)})" for column in columns
    ]
    summary_array = expr(
        sql.array(struct_exprs, f"STRUCT<column_name STRING, {schema}>")
    )
    return (
        df.groupBy(*by).agg(summary_array.alias("cells")).select(*by, inline("cells"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag: str = "table_name") -> DataFrame:
    """Union DataFrames with the same schema, adding each one's name in a leading ``tag`` column."""
    return union_all(df.select(lit(name).alias(tag), "*") for name, df in dfs.items())
