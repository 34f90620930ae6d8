"""Model monitoring: backtests on labelled data and explanations of high-risk predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, posexplode, row_number

from creditloom.domain import APPLICANT_KEY, LABEL, ROW_ID, UPLOAD_ID
from creditloom.functions import scalar
from creditloom.models.calibration import CalibratedModel
from creditloom.models.matrix import FEATURES_COLUMN, assemble
from creditloom.operators import metrics
from creditloom.operators.reshape import lookup_name
from creditloom.plans.features import FeatureTable
from creditloom.plans.matrices import (
    materialize_feature_inputs,
    align_features,
    prepare_features,
)
from creditloom.plans.scoring import DEFAULT_THRESHOLD, usable_rows
from creditloom.runtime import materialize, run_concurrently
from creditloom.sources.tables import write_table

_MODEL_FAMILIES = ("forest", "logistic")

# Maps each confusion matrix cell to its (actual, predicted) classes.
_CONFUSION_MATRIX_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}


def backtest(
    table: FeatureTable,
    forest: CalibratedModel,
    logistic: CalibratedModel,
    output_dir: str,
) -> DataFrame:
    """Return one row per model with its errors, AUC and mean probability on labelled applicants.

    Preprocessing is fitted on these applicants without using their labels. Also writes the scores
    and both models' confusion matrices, AUCs and ROC curves as tables.
    """
    inputs = materialize_feature_inputs(table, forest.features)
    matrix = align_features(
        prepare_features(inputs, inputs, (APPLICANT_KEY, LABEL)),
        table.shares,
        forest.features,
    )
    scores = assemble(matrix, forest.features).select(
        APPLICANT_KEY,
        LABEL,
        forest.probability().alias("forest_probability"),
        logistic.probability().alias("logistic_probability"),
        scalar.predict_label(logistic.mean_score(), 0.0).alias("logistic_predicted"),
    )
    predicted = scalar.predict_label("forest_probability", DEFAULT_THRESHOLD)
    scores = write_table(
        scores.withColumn("forest_predicted", predicted), output_dir, "scores"
    )
    probabilities, predictions = (
        scores.select(
            LABEL,
            *[col(f"{family}_{suffix}").alias(family) for family in _MODEL_FAMILIES],
        )
        for suffix in ("probability", "predicted")
    )

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return write_table(
            df.withColumnRenamed("score_name", "family"), output_dir, name
        )

    confusion, aucs, _ = run_concurrently(
        scores.sparkSession,
        lambda: write_report(
            "confusion", metrics.confusion_matrices(predictions, _MODEL_FAMILIES, LABEL)
        ),
        lambda: write_report(
            "auc", metrics.roc_auc(probabilities, _MODEL_FAMILIES, LABEL)
        ),
        lambda: write_report(
            "roc", metrics.roc_curve(probabilities, _MODEL_FAMILIES, LABEL)
        ),
    )
    counts = confusion.groupBy("family").agg(
        *[
            expr(f"sum(IF((actual, predicted) = {cell}, applicants, 0)) AS {name}")
            for name, cell in _CONFUSION_MATRIX_CELLS.items()
        ],
        scalar.percent(
            expr("sum(IF(actual != predicted, applicants, 0))"), F.sum("applicants")
        ).alias("error_percent"),
    )
    means = (
        probabilities.unpivot(LABEL, list(_MODEL_FAMILIES), "family", "probability")
        .groupBy("family")
        .agg(
            avg("probability").alias("mean_probability"),
            avg(LABEL).alias("default_rate"),
        )
    )
    return counts.join(aucs.select("family", "auc"), "family").join(
        means, "family", "left"
    )


def explain_warnings(uploads: DataFrame, forest: CalibratedModel) -> DataFrame:
    """Explain high-risk rows by feature ablation: rescore with one feature at a time set to 0.

    0 is the mean of a scaled feature or an unset category indicator. ``reason_rank`` orders features
    by descending risk contribution, rounded to nine decimals, with ties broken by name.
    """
    scored_df = usable_rows(uploads, forest.features).select(
        ROW_ID, UPLOAD_ID, FEATURES_COLUMN, forest.probability().alias("probability")
    )
    high_risk_df = materialize(
        scored_df.where(col("probability") > DEFAULT_THRESHOLD), "warnings"
    )
    ablated_features = expr(
        f"transform({FEATURES_COLUMN}, (value, no) -> IF(no = feature_no, 0D, value))"
    )
    reasons = (
        high_risk_df.repartition(ROW_ID)
        .select("*", posexplode(FEATURES_COLUMN).alias("feature_no", "feature_value"))
        .withColumn(FEATURES_COLUMN, ablated_features)
        .select(
            ROW_ID,
            UPLOAD_ID,
            lookup_name("feature_no", forest.features).alias("feature"),
            "feature_value",
            "probability",
            forest.probability().alias("neutral_probability"),
        )
    )
    risk_contribution = F.round(col("probability") - col("neutral_probability"), 9)
    rank_window = Window.partitionBy(ROW_ID).orderBy(
        risk_contribution.desc(), "feature"
    )
    return reasons.withColumn("reason_rank", row_number().over(rank_window))
