"""Source table profiling: sizes, missing values, cardinality and distributions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.domain import (
    HISTORY_TABLES,
    INSTALLMENTS,
    TEST_TABLE,
    SOURCE_TABLES,
    TRAIN_TABLE,
)
from creditloom.operators import categories, ordering, profile
from creditloom.operators.columns import nans_to_null
from creditloom.operators.reshape import union_with_tag
from creditloom.plans.applications import get_numeric_columns, without_sentinel
from creditloom.plans.features import get_history_numeric_columns
from creditloom.runtime import parallel_map
from creditloom.sources.tables import read_table, read_tables


def profile_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, tagged with ``table_name``."""
    reports = parallel_map(
        spark, lambda name: report_fn(read_table(spark, data_dir, name)), table_names
    )
    return union_with_tag(dict(zip(table_names, reports)))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, cells, columns by type and columns with missing values per table."""
    return profile_tables(spark, data_dir, SOURCE_TABLES, profile.table_profile)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 columns with the most missing values in each source table."""
    return profile_tables(spark, data_dir, SOURCE_TABLES, profile.missing_values)


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per string column to estimate the one-hot encoded matrix width."""
    table_names = [name for name in SOURCE_TABLES if name != INSTALLMENTS.name]
    counts = profile_tables(
        spark, data_dir, table_names, profile.categorical_cardinality
    )
    return counts.select("table_name", "column_name", "distinct_values")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in each source table, including IDs."""
    return profile_tables(
        spark, data_dir, SOURCE_TABLES, profile.approx_distinct_counts
    )


def describe_history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of every numeric history column."""
    return profile_tables(
        spark,
        data_dir,
        HISTORY_TABLES,
        lambda df: profile.describe(df, get_history_numeric_columns(df)),
    )


def approx_history_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of numeric history columns in one scan, with at most 0.1% rank error."""

    def compute_quartiles(history: DataFrame) -> DataFrame:
        return profile.approx_quartiles(history, get_history_numeric_columns(history))

    return profile_tables(spark, data_dir, HISTORY_TABLES, compute_quartiles)


def preview_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five payments, ordered by applicant, loan and instalment."""
    sort_columns = [
        "sk_id_curr",
        "sk_id_prev",
        "num_instalment_number",
        "num_instalment_version",
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    ]
    return ordering.preview(
        nans_to_null(read_table(spark, data_dir, INSTALLMENTS.name)), sort_columns
    )


def preview_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's first five rows, ordered by all columns, in long format."""
    return profile_tables(spark, data_dir, SOURCE_TABLES, profile.preview_cells)


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in missing values and means between the training and test sets."""
    tables = read_tables(spark, data_dir, [TRAIN_TABLE, TEST_TABLE])
    train_df, test_df = map(without_sentinel, tables.values())
    return profile.compute_numeric_drift(
        train_df, test_df, get_numeric_columns(test_df)
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test set categories not seen in training, which are one-hot encoded as all zeros."""
    train_df, test_df = read_tables(spark, data_dir, [TRAIN_TABLE, TEST_TABLE]).values()
    return categories.unseen_categories(train_df, test_df)
