"""Column profiles. The number of scans does not grow with the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    avg,
    broadcast,
    bround,
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from creditloom.functions import scalar, sql
from creditloom.operators.columns import (
    CATEGORICAL,
    FLOATING,
    columns_of_kind,
    nans_to_null,
)
from creditloom.operators.ordering import number_rows, preview
from creditloom.operators.quantiles import exact_quantiles, sketch_quantiles
from creditloom.operators.reshape import (
    melt,
    melt_numbers,
    melt_strings,
    lookup_name,
    aggregate_per_column,
    sketch_group,
    summarise_columns,
)
from creditloom.runtime import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six sigma.
_SKETCH_BITS = 14


def has_multiple_values(column: str | Column) -> Column:
    """Check whether a group has multiple distinct values, without a variance's rounding error."""
    return F.min(column) < F.max(column)


def moment_aggregates() -> list[Column]:
    """Return aggregates of a melted ``value`` for ``aggregate_per_column``.

    They compute the non-null and missing counts, mean, sample standard deviation, min and max.
    """
    count = F.count("value")
    return [
        count.alias("value_count"),
        (F.count("*") - count).alias("missing_count"),
        when(has_multiple_values("value"), avg("value"))
        .otherwise(F.min("value"))
        .alias("mean_value"),
        when(has_multiple_values("value"), stddev_samp("value"))
        .when(count > 1, 0.0)
        .alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def compute_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its :func:`moment_aggregates`."""
    return aggregate_per_column(
        melt_numbers(df, columns), columns, *moment_aggregates()
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each numeric column."""
    summaries = compute_moments(df, columns).collect()
    quartiles = exact_quantiles(df, summaries, list(QUARTILES.values()))
    return create_local_df(
        df.sparkSession,
        [
            (name, count, mean, stddev, min_value, *quartiles[name], max_value)
            for name, count, _, mean, stddev, min_value, max_value in summaries
        ],
        "column_name string, value_count bigint, mean_value double, stddev double, "
        "min_value double, q25 double, q50 double, q75 double, max_value double",
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max in a single scan."""
    probabilities = list(QUARTILES.values())
    return aggregate_per_column(
        sketch_quantiles(
            melt_numbers(df, columns), ["column_no"], probabilities, rank_error
        ),
        columns,
        expr("coalesce(sum(value_count), 0) AS value_count"),
        F.min("min_value").alias("min_value"),
        *[first(col("quantiles")[i]).alias(name) for i, name in enumerate(QUARTILES)],
        F.max("max_value").alias("max_value"),
    )


def _count_missing_values(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and an array of per-column missing counts."""
    missing_counts = [
        f"count(*) - count({sql.identifier(column)})" for column in df.columns
    ]
    return nans_to_null(df).selectExpr(
        "count(*) AS row_count", f"{sql.array(missing_counts, 'BIGINT')} AS gaps"
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row counting rows, columns, cells, columns by type and incomplete columns."""
    n_integer_cols = sum(
        isinstance(field.dataType, IntegralType) for field in df.schema
    )
    return _count_missing_values(df).select(
        "row_count",
        lit(len(df.columns)).alias("column_count"),
        (col("row_count") * len(df.columns)).alias("cell_count"),
        lit(n_integer_cols).alias("integer_columns"),
        lit(len(columns_of_kind(df, FLOATING))).alias("float_columns"),
        lit(len(columns_of_kind(df, CATEGORICAL))).alias("string_columns"),
        size(array_remove("gaps", 0)).alias("columns_with_missing"),
    )


def missing_values(df: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` columns by missing count. Percentages are rounded only after ranking."""
    sort_keys = [desc("missing_count"), asc("column_name")]
    return (
        _count_missing_values(df)
        .select("row_count", posexplode("gaps").alias("column_no", "missing_count"))
        .where(col("missing_count") > 0)
        .withColumn("column_name", lookup_name("column_no", df.columns))
        .select(
            "column_name",
            row_number().over(Window.orderBy(*sort_keys)).alias("missing_rank"),
            "missing_count",
            bround(scalar.percent("missing_count", "row_count"), 1).alias(
                "missing_percent"
            ),
        )
        .where(col("missing_rank") <= top_n)
    )


def categorical_cardinality(df: DataFrame) -> DataFrame:
    """Compute exact distinct, non-null and missing counts for each string column."""
    columns = columns_of_kind(df, CATEGORICAL)
    return aggregate_per_column(
        melt_strings(df, columns).groupBy("column_no", "value").count(),
        columns,
        F.count("value").alias("distinct_values"),
        expr("coalesce(sum(IF(value IS NULL, 0, count)), 0) AS value_count"),
        expr("coalesce(sum(IF(value IS NULL, count, 0)), 0) AS missing_count"),
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and HyperLogLog distinct count estimate."""

    def build_agg_exprs(column: str) -> str:
        value = sql.identifier(column)
        sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {_SKETCH_BITS})"
        return f"{df.columns.index(column)}, count({value}), {sketch}"

    grouped = nans_to_null(df).withColumn("_sketch_group", sketch_group())
    schema = "column_no int, value_count long, sketch binary"
    return aggregate_per_column(
        summarise_columns(
            grouped, df.columns, build_agg_exprs, schema, by=["_sketch_group"]
        ),
        df.columns,
        expr("coalesce(sum(value_count), 0) AS value_count"),
        expr(
            "coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS distinct_estimate"
        ),
    )


def rank_by_count(
    counts: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``count_rank`` by descending count, breaking ties by value. Scales to any cardinality."""
    ranked = number_rows(
        counts.withColumn("_rarity", -col(count_col)),
        by,
        ["_rarity", value_col],
        "count_rank",
    )
    return ranked.drop("_rarity").withColumn(
        "count_rank", col("count_rank").cast("int")
    )


def value_counts(df: DataFrame, column: str, output_col: str = "count") -> DataFrame:
    """Count the rows for each non-missing value."""
    return (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias(output_col))
    )


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    n_bins: int = 10,
    units: Mapping[str, float] | None = None,
) -> DataFrame:
    """Count values in equal-width bins from each column's min to its max, including empty bins.

    The last bin includes its upper edge, and a constant column's range is widened by 0.5 each way.
    A column in ``units`` is reported as ``column / unit`` but binned unscaled, so that integers
    on a bin edge are never rounded into the wrong bin.
    """
    divisors = [sql.double((units or {}).get(column, 1)) for column in columns]
    unit = expr(f"{sql.array(divisors, 'DOUBLE')}[column_no]")
    values = melt_numbers(df, columns).where(col("value").isNotNull())
    ranges = values.groupBy("column_no").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )

    low = col("low")
    width = col("high") - col("low")
    offset = when(width > 0, (col("value") - low) * n_bins / width).otherwise(
        n_bins / 2
    )
    bin_index = least(floor(offset) + 1, lit(n_bins)).cast("int")
    # The ranges are safe to broadcast: one row per column.
    binned = values.join(broadcast(ranges), "column_no").select(
        *ranges.columns, bin_index.alias("bin"), "value"
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(1), lit(n_bins))))

    def bin_edge(edge_index: Column) -> Column:
        widened_edge = low / unit - 0.5 + edge_index / n_bins
        return when(width > 0, (low + width * edge_index / n_bins) / unit).otherwise(
            widened_edge
        )

    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*all_bins.columns)
        .agg(F.count("value").alias("value_count"))
        .select(
            lookup_name("column_no", columns).alias("column_name"),
            "bin",
            bin_edge(col("bin") - 1).alias("low_edge"),
            bin_edge(col("bin")).alias("high_edge"),
            "value_count",
        )
    )


def default_rate(df: DataFrame, by: Sequence[str | Column], label: str) -> DataFrame:
    """Compute the applicant count, default count and default percentage for each cohort."""
    counts = df.groupBy(*by).agg(
        F.count("*").alias("applicants"), count_if(col(label) == 1).alias("defaults")
    )
    return counts.withColumn(
        "default_percent", scalar.percent("defaults", "applicants")
    )


def compute_numeric_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare missing rates and means, reporting the mean shift in training standard deviations."""

    def summarise_split(df: DataFrame, prefix: str) -> DataFrame:
        row_count = col("value_count") + col("missing_count")
        return compute_moments(df, columns).select(
            "column_name",
            scalar.percent("missing_count", row_count).alias(
                f"{prefix}_missing_percent"
            ),
            col("mean_value").alias(f"{prefix}_mean"),
            col("stddev").alias(f"{prefix}_stddev"),
        )

    joined_df = summarise_split(train_df, "train").join(
        summarise_split(test_df, "test"), "column_name"
    )
    return joined_df.select(
        "column_name",
        "train_missing_percent",
        "test_missing_percent",
        "train_mean",
        "test_mean",
        "train_stddev",
        try_divide(col("test_mean") - col("train_mean"), "train_stddev").alias(
            "mean_shift"
        ),
    )


def preview_cells(df: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows, sorted by all columns, as one row per cell with a fixed schema."""
    field_types = {
        "integer_value": "BIGINT",
        "double_value": "DOUBLE",
        "text_value": "STRING",
    }
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    float_cols = columns_of_kind(df, FLOATING)

    def build_cell_expr(column: str) -> str:
        column_type = (
            "BIGINT"
            if column in integer_cols
            else "DOUBLE" if column in float_cols else "STRING"
        )
        values = [
            f"{t}({sql.identifier(column) if t == column_type else 'NULL'})"
            for t in field_types.values()
        ]
        return f"struct({', '.join(f'{value} AS {name}' for name, value in zip(field_types, values))})"

    head_df = preview(nans_to_null(df), list(map(sql.identifier, df.columns)), rows)
    fields = ", ".join(f"{name} {sql_type}" for name, sql_type in field_types.items())
    cells = melt(
        head_df,
        {c: build_cell_expr(c) for c in df.columns},
        f"STRUCT<{fields}>",
        keep=["row_no"],
    )
    return cells.selectExpr(
        "row_no", "column_no + 1 AS column_no", "column_name", "value.*"
    )
