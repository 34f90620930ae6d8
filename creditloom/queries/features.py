"""Feature engineering on applications and history tables, and history data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from creditloom.domain import (
    BUREAU,
    CREDIT_CARD,
    HISTORY,
    HISTORY_TABLES,
    INSTALLMENTS,
    APPLICANT_KEY,
    LABEL,
    TEST_TABLE,
    POS_CASH,
    PREVIOUS,
    SOURCE_TABLES,
    TRAIN_TABLE,
    TRAINING_TABLES,
)
from creditloom.functions import sql
from creditloom.functions.names import clean_name
from creditloom.operators import categories, rollup
from creditloom.operators.columns import prefix_columns, project
from creditloom.operators.correlation import target_correlation
from creditloom.operators.reshape import union_with_tag, union_all
from creditloom.plans import applications, features
from creditloom.plans.refresh import BALANCE_TABLES, BalanceFeatures
from creditloom.queries.profiling import profile_tables
from creditloom.runtime import new_scratch_path
from creditloom.sources.tables import read_tables, write_table

_TABLES_WITH_STRINGS = [name for name in HISTORY_TABLES if name != INSTALLMENTS.name]

# Feature summary columns for each history table, in output order. A (column, value) tuple selects
# the share feature for that category.
_SUMMARY_COLUMNS = {
    BUREAU: (
        "bureau_days_credit bureau_days_credit_enddate bureau_days_credit_update",
        "bureau_days_overdue bureau_amt_credit_sum bureau_amt_credit_sum_debt",
        "bureau_amt_credit_sum_overdue bureau_amt_annuity",
        ("credit_active", "running"),
        "bureau_loan_count bureau_loan_types debt_credit_ratio overdue_debt_ratio",
    ),
    PREVIOUS: (
        "prev_app_count prev_amt_application prev_amt_credit prev_amt_annuity",
        "prev_amt_down_payment prev_days_decision prev_cnt_payment",
        ("name_contract_status", "declined"),
    ),
    POS_CASH: (
        "pos_months_balance pos_cnt_instalment pos_cnt_instalment_future pos_sk_dpd",
        ("name_contract_status", "in arrears"),
    ),
    INSTALLMENTS: (
        "insta_num_instalment_version insta_num_instalment_number insta_days_instalment",
        "insta_days_entry_payment insta_amt_instalment insta_amt_payment",
    ),
    CREDIT_CARD: (
        "credit_months_balance credit_amt_balance credit_amt_credit_limit credit_amt_drawings",
        "credit_amt_payment credit_cnt_drawings credit_sk_dpd",
        ("name_contract_status", "in arrears"),
    ),
}


def build_training_features(
    spark: SparkSession, data_dir: str
) -> features.FeatureTable:
    tables = read_tables(spark, data_dir, TRAINING_TABLES)
    return features.build_feature_table(tables[TRAIN_TABLE], tables)


def applicant_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature table and return its derived columns and four key category shares."""
    table = build_training_features(spark, data_dir)
    written_df = write_table(
        table.rows, new_scratch_path(spark, "features"), features.FEATURE_TABLE
    )
    share_columns = {share[:3]: sql.identifier(share.feature) for share in table.shares}
    select_exprs = [
        APPLICANT_KEY,
        LABEL,
        "days_employed",
        *applications.DERIVED_FEATURES,
    ]
    for history, entries in _SUMMARY_COLUMNS.items():
        for entry in entries:
            if isinstance(entry, str):
                select_exprs += entry.split()
            else:
                name = clean_name(history.prefix + "_".join(entry))
                select_exprs.append(
                    f"{share_columns.get((history.name, *entry), '0D')} AS {name}"
                )
    return written_df.selectExpr(*select_exprs)


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the sentinel and derive flags, ratios and years for train and test applications."""
    output_columns = [
        APPLICANT_KEY,
        "days_employed",
        *applications.DERIVED_FEATURES,
        *applications.YEAR_COLUMNS,
    ]
    train_df, test_df = (
        applications.with_years(applications.with_derived_features(df)).select(
            output_columns
        )
        for df in read_tables(spark, data_dir, [TRAIN_TABLE, TEST_TABLE]).values()
    )
    return union_with_tag({"train": train_df, "test": test_df}, tag="source")


def history_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric history column per applicant, before zero filling."""
    tables = read_tables(spark, data_dir, HISTORY_TABLES)
    means = []
    for table in HISTORY:
        history = tables[table.name]
        numeric_df = project(
            history, [APPLICANT_KEY, *features.get_history_numeric_columns(history)]
        )
        numeric_df = prefix_columns(numeric_df, table.prefix, keep=[APPLICANT_KEY])
        means.append(
            rollup.compute_child_means(
                numeric_df, APPLICANT_KEY, numeric_df.columns[1:]
            )
        )
    return union_all(means)


def history_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's share of history rows per category value."""
    return profile_tables(
        spark,
        data_dir,
        _TABLES_WITH_STRINGS,
        lambda df: rollup.compute_child_category_shares(df, APPLICANT_KEY),
    )


def bureau_debt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bureau loans per known applicant: count, distinct types, debt and overdue debt."""
    table_names = [TRAIN_TABLE, TEST_TABLE, BUREAU.name]
    train_df, test_df, bureau_df = read_tables(spark, data_dir, table_names).values()
    return features.debt_profile(
        features.get_applicant_ids(train_df, test_df), bureau_df
    )


def feature_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature name of each category value and flag collisions after name cleaning."""
    tables = read_tables(spark, data_dir, [TRAIN_TABLE, *_TABLES_WITH_STRINGS])
    tables[TRAIN_TABLE] = categories.impute_missing_categories(tables[TRAIN_TABLE])
    return categories.build_name_catalog(
        categories.category_values(tables, features.PREFIXES)
    )


def refresh_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill balance features from earlier months, then merge in the latest month."""
    balances = read_tables(spark, data_dir, [table.name for table in BALANCE_TABLES])
    month = col("months_balance")
    balance_features = BalanceFeatures(
        spark, new_scratch_path(spark, "balance-features")
    )
    for batch_id, predicate in (
        ("base", (month < -1) | month.isNull()),
        ("newest", month >= -1),
    ):
        balance_features.merge(
            {name: df.where(predicate) for name, df in balances.items()}, batch_id
        )
    return balance_features.read()


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and default rates of applicants with and without rows in each history table."""
    tables = read_tables(spark, data_dir, TRAINING_TABLES)
    return rollup.compute_history_coverage(
        tables.pop(TRAIN_TABLE), tables, APPLICANT_KEY, LABEL
    )


def history_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit history tables for duplicates, orphaned rows and key skew that affect the rollups."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    applicant_ids = features.get_applicant_ids(tables[TRAIN_TABLE], tables[TEST_TABLE])
    return union_with_tag(
        {
            t.name: rollup.audit_keys(
                tables[t.name], applicant_ids, APPLICANT_KEY, t.loan_id
            )
            for t in HISTORY
        }
    )


def engineered_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engineered feature's correlation with default to find predictive features."""
    table = build_training_features(spark, data_dir)
    display_names = {name: name for name in table.sources} | table.raw_names
    return target_correlation(table.rows, list(table.sources), LABEL).select(
        _map_lookup(display_names, "column_name").alias("feature"),
        _map_lookup(table.sources, "column_name").alias("source_table"),
        "value_count",
        "correlation",
    )


def _map_lookup(mapping: Mapping[str, str], column: str) -> Column:
    entries = ", ".join(sql.string(text) for entry in mapping.items() for text in entry)
    return expr(f"map({entries})[{column}]")
