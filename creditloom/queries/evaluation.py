"""Evaluation of external risk scores and individual features as predictors of default."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.domain import LABEL, RISK_SCORES, TRAIN_TABLE
from creditloom.operators import metrics
from creditloom.operators.categories import impute_missing_categories, melt_categories
from creditloom.plans.applications import get_numeric_columns, without_sentinel
from creditloom.sources.tables import read_table


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN_TABLE)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each risk score."""
    return metrics.roc_auc(_read_applications(spark, data_dir), RISK_SCORES, LABEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each risk score's AUC with guaranteed bounds, without ranking the rows."""
    return metrics.approx_roc_auc(
        _read_applications(spark, data_dir), RISK_SCORES, LABEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of each risk score, dropping redundant points."""
    return metrics.roc_curve(_read_applications(spark, data_dir), RISK_SCORES, LABEL)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ROC curves small enough to plot, regardless of score cardinality."""
    return metrics.approx_roc_curve(
        _read_applications(spark, data_dir), RISK_SCORES, LABEL
    )


def misclassification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of applicants each risk score misclassifies at a 0.5 threshold."""
    return metrics.misclassification_rate(
        _read_applications(spark, data_dir), RISK_SCORES, LABEL
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, recall and precision matrices for each risk score at a 0.5 threshold."""
    return metrics.confusion_matrices(
        _read_applications(spark, data_dir), RISK_SCORES, LABEL
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors, recall and precision at thresholds from 0 to 1 for threshold tuning."""
    return metrics.threshold_sweep(
        _read_applications(spark, data_dir), RISK_SCORES, LABEL
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each risk score with the observed default rate to check its calibration."""
    return metrics.reliability_table(
        _read_applications(spark, data_dir), RISK_SCORES, LABEL
    )


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk score's AUC per category to find segments where it underperforms."""
    applications = impute_missing_categories(_read_applications(spark, data_dir))
    segments = melt_categories(applications, keep=[LABEL, *RISK_SCORES])
    segments = segments.withColumnRenamed("column_name", "segment")
    aucs = metrics.roc_auc(segments, RISK_SCORES, LABEL, by=["segment", "category"])
    return aucs.withColumnRenamed("segment", "column_name")


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric application column."""
    applications = without_sentinel(_read_applications(spark, data_dir))
    aucs = metrics.roc_auc(applications, get_numeric_columns(applications), LABEL)
    return aucs.withColumnRenamed("score_name", "column_name")
