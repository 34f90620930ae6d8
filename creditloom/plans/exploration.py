"""Exploratory data analysis reports for the training applications."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit, row_number, when

from creditloom.domain import EMPLOYMENT_SENTINEL, APPLICANT_KEY, LABEL, SENTINEL_FLAG
from creditloom.functions import scalar
from creditloom.operators import correlation, profile
from creditloom.operators.categories import impute_missing_categories, melt_categories
from creditloom.operators.columns import NUMERIC, columns_of_kind, add_sentinel_flag
from creditloom.operators.reshape import melt_numbers, aggregate_per_column
from creditloom.plans.applications import (
    YEAR_COLUMNS,
    replace_sentinel_with_flag,
    with_years,
    without_sentinel,
)
from creditloom.runtime import parallel_map
from creditloom.sources.tables import write_table


def explore(applications: DataFrame, output_dir: str) -> DataFrame:
    """Write each report as a table and return the column profile."""
    profile_df = write_table(column_profile(applications), output_dir, "column_profile")
    correlations_df = profile_df.withColumnRenamed("target_corr", "correlation")
    report_builders = {
        "table_shape": lambda: profile.table_profile(applications),
        "class_balance": lambda: class_balance(applications),
        "age_and_tenure": lambda: age_and_tenure(applications),
        "histograms": lambda: histograms(applications),
        "employment_cohorts": lambda: employment_cohorts(applications),
        "top_correlations": lambda: correlation.top_correlations(correlations_df),
    }
    parallel_map(
        applications.sparkSession,
        lambda name: write_table(report_builders[name](), output_dir, name),
        report_builders,
    )
    return profile_df


def column_profile(applications: DataFrame) -> DataFrame:
    """Profile missing values, string cardinality, and numeric statistics and label correlation.

    The employment sentinel is included in the summary statistics but excluded from the correlation.
    """
    flagged_df = add_sentinel_flag(
        applications, "days_employed", EMPLOYMENT_SENTINEL, SENTINEL_FLAG
    )
    numeric_cols = columns_of_kind(flagged_df, NUMERIC, exclude=[APPLICANT_KEY])
    is_employment = col("column_no") == numeric_cols.index("days_employed")
    cleaned_value = when(
        ~is_employment | (col("value") != EMPLOYMENT_SENTINEL), col("value")
    )
    numeric_stats_df = aggregate_per_column(
        melt_numbers(flagged_df, numeric_cols, keep=[LABEL]).withColumn(
            "cleaned", cleaned_value
        ),
        numeric_cols,
        *profile.moment_aggregates(),
        correlation.correlation_with(LABEL, "cleaned").alias("target_corr"),
    ).withColumn("kind", lit("numeric"))
    categorical_stats_df = profile.categorical_cardinality(flagged_df).withColumn(
        "kind", lit("categorical")
    )
    row_count = col("value_count") + col("missing_count")
    return numeric_stats_df.unionByName(
        categorical_stats_df, allowMissingColumns=True
    ).select(
        "column_name",
        "kind",
        "missing_count",
        scalar.percent("missing_count", row_count).alias("missing_percent"),
        "distinct_values",
        "mean_value",
        "stddev",
        "min_value",
        "max_value",
        "target_corr",
    )


def class_balance(applications: DataFrame) -> DataFrame:
    """Return each class's count, share and rank. The windows process only one row per class."""
    rank_window = Window.orderBy(desc("applicants"), LABEL)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return profile.value_counts(applications, LABEL, "applicants").select(
        "*",
        (col("applicants") / F.sum("applicants").over(total_window)).alias("share"),
        row_number().over(rank_window).alias("count_rank"),
    )


def age_and_tenure(applications: DataFrame) -> DataFrame:
    summary_df = profile.describe(
        with_years(applications), [*YEAR_COLUMNS.values(), *YEAR_COLUMNS]
    )
    return summary_df.withColumnRenamed("column_name", "series")


def histograms(applications: DataFrame) -> DataFrame:
    """Compute histograms of the label, raw days employed, and years employed (sentinel excluded)."""
    cleaned_df = without_sentinel(
        applications.withColumn("as_given", col("days_employed"))
    )
    series_df = cleaned_df.selectExpr(
        LABEL, "as_given AS days_employed", "-days_employed AS years_employed"
    )
    bins_df = profile.histogram(
        series_df, series_df.columns, units={"years_employed": scalar.DAYS_PER_YEAR}
    )
    return bins_df.withColumnRenamed("column_name", "series")


def employment_cohorts(applications: DataFrame) -> DataFrame:
    return profile.default_rate(
        replace_sentinel_with_flag(applications), [SENTINEL_FLAG], LABEL
    )


def default_rate_by_category(applications: DataFrame) -> DataFrame:
    long_df = melt_categories(impute_missing_categories(applications), keep=[LABEL])
    rates_df = profile.default_rate(long_df, ["column_name", "category"], LABEL)
    return profile.rank_by_count(
        rates_df, ["column_name"], "category", "applicants"
    ).select(
        "column_name",
        "category",
        "count_rank",
        "applicants",
        "defaults",
        "default_percent",
    )


def default_rate_by_years(applications: DataFrame) -> DataFrame:
    """Compute default rates by whole years of age and tenure; bin nulls and sentinels separately."""
    age_band, employment_band = (
        coalesce(floor(scalar.days_to_years(days_col)).cast("string"), lit("missing"))
        for days_col in ("days_birth", "days_employed")
    )
    bands_df = replace_sentinel_with_flag(applications).select(
        LABEL,
        age_band.alias("age"),
        when(col(SENTINEL_FLAG), "sentinel")
        .otherwise(employment_band)
        .alias("employment"),
    )
    long_df = bands_df.unpivot(LABEL, ["age", "employment"], "series", "band")
    return profile.default_rate(long_df, ["series", "band"], LABEL)
