"""Exploratory analysis of training applications: distributions and correlations with default."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.domain import EMPLOYMENT_SENTINEL, LABEL, TRAIN_TABLE
from creditloom.operators import correlation, profile
from creditloom.operators.categories import impute_missing_categories, melt_categories
from creditloom.operators.columns import filter_by_sentinel
from creditloom.plans import exploration
from creditloom.plans.applications import (
    get_numeric_columns,
    replace_sentinel_with_flag,
)
from creditloom.runtime import new_scratch_path
from creditloom.sources.tables import read_table


def profile_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration reports and return the profile of every column."""
    applications = read_table(spark, data_dir, TRAIN_TABLE)
    return exploration.explore(applications, new_scratch_path(spark, "exploration"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaid and defaulted loans."""
    return exploration.class_balance(read_table(spark, data_dir, TRAIN_TABLE))


def application_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms of the label and of employment, with and without its sentinel."""
    return exploration.histograms(read_table(spark, data_dir, TRAIN_TABLE))


def describe_age_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize age and tenure in days and years; the sentinel appears as about 1,000 years."""
    return exploration.age_and_tenure(read_table(spark, data_dir, TRAIN_TABLE))


def employment_cohort_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size and default rate of the cohorts with and without the employment sentinel."""
    return exploration.employment_cohorts(read_table(spark, data_dir, TRAIN_TABLE))


def sentinel_cohort_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and default rate per category for applicants with the employment sentinel."""
    applications = read_table(spark, data_dir, TRAIN_TABLE)
    cohort = filter_by_sentinel(applications, "days_employed", EMPLOYMENT_SENTINEL)
    long_df = melt_categories(impute_missing_categories(cohort), keep=[LABEL])
    return profile.default_rate(long_df, ["column_name", "category"], LABEL)


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, rank and default rate of each value in every string column."""
    return exploration.default_rate_by_category(
        read_table(spark, data_dir, TRAIN_TABLE)
    )


def default_rate_by_age_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by age and by employment tenure, in whole years."""
    return exploration.default_rate_by_years(read_table(spark, data_dir, TRAIN_TABLE))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's correlation with default, along with its sample size."""
    cleaned_df = replace_sentinel_with_flag(read_table(spark, data_dir, TRAIN_TABLE))
    return correlation.target_correlation(
        cleaned_df, [LABEL, *get_numeric_columns(cleaned_df)], LABEL
    )


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most positive and 15 most negative correlations with default."""
    return correlation.top_correlations(target_correlation(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric columns to identify redundant features."""
    cleaned_df = replace_sentinel_with_flag(read_table(spark, data_dir, TRAIN_TABLE))
    return correlation.correlation_matrix(
        cleaned_df, [LABEL, *get_numeric_columns(cleaned_df)]
    )
