"""Queries that score uploads and new applications with saved models and inspect the saved trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.domain import TEST_TABLE, ROW_ID, SOURCE_TABLES, TRAIN_TABLE
from creditloom.models import store
from creditloom.operators import selection
from creditloom.operators.reshape import melt_numbers
from creditloom.plans import monitoring, scoring
from creditloom.plans.applicant_model import ApplicantModel
from creditloom.queries.features import build_training_features
from creditloom.runtime import new_scratch_path, run_concurrently
from creditloom.sources.tables import read_table, read_tables, write_table

# Indicator columns excluded from the selected feature matrix.
EXCLUDED_FEATURES = (
    "name_education_type_university",
    "name_contract_type_creditlinemisc",
    "occupation_type_officeclerk",
)


def _load_uploads_and_features(spark: SparkSession, data_dir: str) -> list:
    return run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, scoring.UPLOADS_TABLE),
        lambda: store.load_features(spark, data_dir),
    )


def _load_saved_models(spark: SparkSession, data_dir: str, features: list[str]) -> list:
    return run_concurrently(
        spark,
        lambda: store.load_forest(spark, data_dir, features),
        lambda: store.load_logistic(spark, data_dir, features),
    )


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid uploaded row with the saved forest, numbering rows within each upload."""
    return scoring.score_batch(spark, data_dir, new_scratch_path(spark, "scoring"))


def score_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model with its preprocessing, then reload it and score new applications."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    output_dir = new_scratch_path(spark, "new-applicants")
    ApplicantModel.fit(tables[TRAIN_TABLE], tables).save(spark, f"{output_dir}/model")
    scores = ApplicantModel.load(spark, f"{output_dir}/model").score(
        tables[TEST_TABLE], tables
    )
    return write_table(scores, output_dir, "scores")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload has all the features required by the saved model."""
    return scoring.validate_uploads(*_load_uploads_and_features(spark, data_dir))


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved logistic model's margin, probability and class per valid uploaded row."""
    uploads, features = _load_uploads_and_features(spark, data_dir)
    logistic = store.load_logistic(spark, data_dir, features)
    return scoring.score_with_logistic(scoring.usable_rows(uploads, features), logistic)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of the saved forest and logistic models on the uploads."""
    uploads, features = _load_uploads_and_features(spark, data_dir)
    forest, logistic = _load_saved_models(spark, data_dir, features)
    return scoring.model_agreement(
        scoring.usable_rows(uploads, features), forest, logistic
    )


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both saved models on all labeled data to check whether they need retraining."""
    models = _load_saved_models(spark, data_dir, store.load_features(spark, data_dir))
    training_df = build_training_features(spark, data_dir)
    return monitoring.backtest(
        training_df, *models, new_scratch_path(spark, "backtest")
    )


def explain_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features behind each default warning by their individual risk contribution."""
    uploads = read_table(spark, data_dir, scoring.UPLOADS_TABLE)
    reasons = monitoring.explain_warnings(
        uploads, scoring.load_saved_forest(spark, data_dir)
    )
    return write_table(reasons, new_scratch_path(spark, "explanations"), "reasons")


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved forest's features by split count and flag the top 20."""
    trees, features = read_tables(
        spark, data_dir, [store.TREES_TABLE, store.FEATURES_TABLE]
    ).values()
    ranked_df = selection.split_importance(trees, features)
    return ranked_df.withColumn(
        "in_top_20", col("importance_rank") <= selection.TOP_FEATURES
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploads' important, non-excluded features and return them in long format."""
    uploads, trees = read_tables(
        spark, data_dir, [scoring.UPLOADS_TABLE, store.TREES_TABLE]
    ).values()
    output_dir = new_scratch_path(spark, "narrowed")
    selected_df = scoring.select_features(
        uploads, trees, output_dir, excluded=EXCLUDED_FEATURES
    )
    return melt_numbers(selected_df, selected_df.columns[1:], keep=[ROW_ID]).selectExpr(
        ROW_ID,
        "column_no + 1 AS feature_no",
        "column_name AS feature",
        "value AS feature_value",
    )
