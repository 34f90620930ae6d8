"""Tests for training on synthetic lender data, against brute force and holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from creditloom.models.calibration import calibration_report
from creditloom.models.matrix import assemble
from creditloom.queries import preparation
from tests import brute_force, lender


def approx_best_auc(best_auc: float) -> object:
    return pytest.approx(best_auc, abs=0.02)


@pytest.fixture(scope="module")
def numbers_and_labels(lender_dir):
    pdf = lender.read(lender_dir, "application_train").replace(
        {"days_employed": {365243: np.nan}}
    )
    numeric_features = pdf.select_dtypes("number").drop(
        columns=["sk_id_curr", "target"]
    )
    return (
        brute_force.impute_and_scale(numeric_features, numeric_features),
        pdf.target.to_numpy(),
    )


def test_sigmoid_calibration_handles_constant_null_separable_and_outlier_scores(spark):
    df = spark.range(500).selectExpr(
        "INT(id < 5) AS y",
        "0.3D AS constant",
        "DOUBLE(NULL) AS absent",
        "1e6 + IF(id < 5, 1, 0) AS separating",
        "IF(id = 0, 1e6, -id / 500 + id % 7) AS wild",
    )
    report = {
        row.score_name: row
        for row in calibration_report(df, df.columns[1:], "y").collect()
    }
    assert report["absent"][1:] == (0, 0, None, None, None)
    assert report["constant"].sigmoid_a == 0
    pdf = df.toPandas()
    for name in ("constant", "separating", "wild"):
        p = brute_force.sigmoid(
            -(report[name].sigmoid_a * pdf[name] + report[name].sigmoid_b)
        )
        gradient = brute_force.calibration_gradient(
            pdf.y, pdf[name] - pdf[name].median(), p
        )
        np.testing.assert_allclose(gradient, 0, atol=1e-7)


def get_best_grid_point(grid_df: DataFrame, num_points: int) -> pd.Series:
    """Return the row with the best validation AUC, asserting that only it was fully evaluated."""
    results = grid_df.toPandas().set_index("grid_index").sort_index()
    [best_index] = results.index[results.best]
    assert len(results) == num_points and best_index == results.validation_auc.idxmax()
    assert results.dropna().index.tolist() == [best_index]
    return results.loc[best_index]


@pytest.fixture(scope="module")
def labels_by_split(spark, lender_dir) -> dict[str, pd.Series]:
    pdf = (
        preparation.stratified_split(spark, lender_dir)
        .toPandas()
        .set_index("sk_id_curr")
    )
    return {name: group.target for name, group in pdf.groupby("split")}
