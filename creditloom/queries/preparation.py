"""Dataset splits and feature preprocessing: imputation, scaling and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from creditloom.domain import (
    APPLICANT_KEY,
    LABEL,
    TEST_TABLE,
    SOURCE_TABLES,
    TRAIN_TABLE,
)
from creditloom.functions import sql
from creditloom.models import store
from creditloom.operators import categories, preparation, splits
from creditloom.operators.profile import compute_moments
from creditloom.operators.reshape import melt_numbers
from creditloom.plans import matrices
from creditloom.plans.applications import get_numeric_columns, without_sentinel
from creditloom.plans.features import build_feature_table, prefilter_history
from creditloom.queries.features import build_training_features
from creditloom.runtime import create_local_df, materialize, new_scratch_path
from creditloom.sources.tables import read_table, read_tables, write_table

# At least one scaled feature per source table, used to spot-check exports.
_SPOT_CHECK_COLUMNS = (
    "ext_score_1",
    "days_employed",
    "credit_term",
    "bureau_loan_count",
    "prev_amt_credit",
    "pos_sk_dpd",
    "insta_amt_payment",
    "credit_amt_balance",
)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN_TABLE).select(APPLICANT_KEY, LABEL)


def _read_train_and_new(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = read_tables(spark, data_dir, [TRAIN_TABLE, TEST_TABLE])
    return [without_sentinel(df) for df in tables.values()]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign applicants to a 70/15/15 split, stratified by label."""
    return splits.stratified_split(_read_labels(spark, data_dir), APPLICANT_KEY, LABEL)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 15% of applicants for early stopping, without stratification."""
    return splits.holdout_split(
        _read_labels(spark, data_dir).select(APPLICANT_KEY), APPLICANT_KEY
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each applicant to one of five folds, stratified by label."""
    return splits.stratified_folds(_read_labels(spark, data_dir), APPLICANT_KEY, LABEL)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that balance the repaid and defaulted classes."""
    return splits.balanced_weights(_read_labels(spark, data_dir), LABEL)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set's numeric values, imputing missing ones with exact training medians."""
    train_df, test_df = _read_train_and_new(spark, data_dir)
    columns = get_numeric_columns(train_df)
    missing_flags = expr(
        sql.array([f"{sql.number(column)} IS NULL" for column in columns], "BOOLEAN")
    )
    scalings = preparation.fit_scalings(train_df, columns)
    imputed_df = preparation.impute_median(
        test_df.withColumn("_gaps", missing_flags), scalings
    )
    return melt_numbers(imputed_df, columns, keep=[APPLICANT_KEY, "_gaps"]).selectExpr(
        APPLICANT_KEY,
        "column_name",
        "_gaps[column_no] AS was_missing",
        "value AS filled_value",
    )


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test set imputed with approximate training medians and return per-column stats."""
    train_df, test_df = _read_train_and_new(spark, data_dir)
    columns = get_numeric_columns(train_df)
    medians = preparation.approx_medians(train_df, columns).collect()
    imputed_df = preparation.impute(
        test_df, {row.column_name: row.fill_value for row in medians}
    )
    write_table(imputed_df, new_scratch_path(spark, "imputed"), TEST_TABLE)

    medians_df = create_local_df(
        spark, medians, "column_name string, train_values long, fill_value double"
    )
    imputed_sum = "coalesce(mean_value, 0) * value_count + fill_value * missing_count"
    return medians_df.join(compute_moments(test_df, columns), "column_name").selectExpr(
        *medians_df.columns,
        "missing_count AS cells_filled",
        f"try_divide({imputed_sum}, value_count + missing_count) AS filled_mean",
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the test set's numeric values using training statistics."""
    train_df, test_df = _read_train_and_new(spark, data_dir)
    columns = get_numeric_columns(train_df)
    scaled_df = preparation.standardize(
        test_df, preparation.fit_scalings(train_df, columns)
    )
    long_df = melt_numbers(scaled_df, columns, keep=[APPLICANT_KEY])
    return long_df.selectExpr(APPLICANT_KEY, "column_name", "value AS scaled_value")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the test set using training categories, treating missing as a category."""
    return categories.one_hot_long(*_read_train_and_new(spark, data_dir), APPLICANT_KEY)


def preparation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write the median, mean and scale of every numeric feature."""
    table = build_training_features(spark, data_dir)
    columns = get_numeric_columns(table.rows)
    numeric_df = materialize(table.rows.select(columns), "features")
    raw_names = table.raw_names
    rows = [
        scaling._replace(feature=raw_names.get(scaling.feature, scaling.feature))
        for scaling in preparation.fit_scalings(numeric_df, columns)
    ]
    statistics = create_local_df(spark, rows, preparation.SCALING_SCHEMA)
    return write_table(statistics, new_scratch_path(spark, "preparation"), "statistics")


def export_model_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train, validation and test matrices as CSV and read back the spot-check columns."""
    features = materialize(build_training_features(spark, data_dir).rows, "features")
    prepared_matrix = matrices.prepare_matrix(features)
    exported_df = matrices.export_matrices(
        prepared_matrix.rows, new_scratch_path(spark, "matrices")
    )
    indicators = [
        sql.identifier(category.feature)
        for category in prepared_matrix.preparation.indicators
    ]
    return exported_df.selectExpr(
        *matrices.NON_FEATURES,
        *_SPOT_CHECK_COLUMNS,
        f"INT({sql.total(indicators)}) AS indicators_set",
    )


def prepare_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test set as a CSV matrix of the saved features and return it in long format."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    feature_order = store.load_feature_order(spark, data_dir)
    train_features = build_feature_table(tables[TRAIN_TABLE], tables)
    test_features = build_feature_table(
        tables[TEST_TABLE],
        prefilter_history(tables[TEST_TABLE], tables),
        train_features.shares,
    )
    upload = matrices.export_upload(
        train_features,
        test_features,
        list(feature_order),
        new_scratch_path(spark, "upload"),
    )
    return melt_numbers(upload, list(feature_order), keep=[APPLICANT_KEY]).selectExpr(
        APPLICANT_KEY,
        "column_name AS feature",
        f"{sql.array(map(str, feature_order.values()), 'INT')}[column_no] AS list_order",
        "value AS prepared_value",
    )
