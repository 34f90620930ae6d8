import numpy as np
import pandas as pd
import pytest

from creditloom.operators import metrics
from creditloom.queries import evaluation
from creditloom.runtime import create_local_df
from tests import brute_force, lender

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def five_rows(spark):
    rows = [
        (0, 0.1),
        (0, 0.4),
        (1, 0.4),
        (0, 0.6),
        (1, 0.8),
        (1, None),
        (0, float("nan")),
    ]
    return create_local_df(spark, rows, "y int, score double")


@pytest.fixture(scope="module")
def awkward_scores(tmp_path_factory) -> tuple[str, pd.DataFrame]:
    """Write three score columns: continuous with NaNs, heavily tied, and very large in magnitude."""
    rng = np.random.default_rng(4)
    target = (rng.random(6000) < 0.1).astype("int32")
    continuous = rng.normal(target, 1)
    signed_zeros = rng.choice([0.0, -0.0], 6000)
    columns = {
        "target": target,
        "ext_score_1": np.where(rng.random(6000) < 0.1, np.nan, continuous),
        "ext_score_2": np.where(rng.random(6000) < 0.4, signed_zeros, continuous),
        "ext_score_3": 1e20 * continuous.round(),
    }
    data_dir = tmp_path_factory.mktemp("scores")
    lender.write(data_dir, "application_train", columns)
    return str(data_dir), pd.DataFrame(columns)


def test_metrics_match_hand_computed_values(five_rows):
    assert metrics.roc_auc(five_rows, ["score"], "y").collect() == [
        ("score", 2, 3, 0.75)
    ]
    curve = (
        metrics.roc_curve(five_rows, ["score"], "y").toPandas().sort_values("point_no")
    )
    np.testing.assert_allclose(
        curve[["threshold", "fpr", "tpr"]],
        [(1.8, 0, 0), (0.8, 0, 0.5), (0.6, 1 / 3, 0.5), (0.4, 2 / 3, 1), (0.1, 1, 1)],
    )
    assert metrics.misclassification_rate(five_rows, ["score"], "y").first() == (
        "score",
        5,
        2,
        40,
    )
    assert sorted(metrics.confusion_matrices(five_rows, ["score"], "y").collect()) == [
        ("score", 0, 0, 2, 2 / 3, 2 / 3),
        ("score", 0, 1, 1, 1 / 3, 1 / 2),
        ("score", 1, 0, 1, 1 / 2, 1 / 3),
        ("score", 1, 1, 1, 1 / 2, 1 / 2),
    ]


def test_roc_curve_drops_collinear_points_across_partitions(spark):
    df = spark.range(400).selectExpr("INT(id >= 300) AS y", "id AS score")
    points = metrics.roc_curve(df, ["score"], "y").orderBy("point_no").collect()
    assert [row.threshold for row in points] == [400, 399, 300, 0]
    assert metrics.roc_curve(df, ["score"], "y", drop_intermediate=False).count() == 401


def test_metrics_are_null_when_class_or_score_is_missing(five_rows):
    repaid_df = five_rows.where("y = 0").selectExpr("*", "DOUBLE(NULL) AS none")
    score_columns = ["none", "score"]
    exact = sorted(metrics.roc_auc(repaid_df, score_columns, "y").collect())
    assert exact == [("none", 0, 0, None), ("score", 0, 3, None)]
    approximate = sorted(
        metrics.approx_roc_auc(repaid_df, score_columns, "y").collect()
    )
    assert approximate == [(*row, None, None) for row in exact]
    assert metrics.approx_roc_curve(repaid_df, score_columns, "y").count() == 0
    assert metrics.misclassification_rate(repaid_df, ["none"], "y").first() == (
        "none",
        0,
        0,
        None,
    )
    assert metrics.threshold_sweep(repaid_df, ["none"], "y").count() == 101


def test_approx_auc_bounds_are_tight_and_contain_exact_auc(spark, awkward_scores):
    data_dir, pdf = awkward_scores
    bounds = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(bounds) == 3
    for row in bounds:
        scored = pdf.dropna(subset=row.score_name)
        exact_auc = brute_force.auc(scored.target, scored[row.score_name])
        assert (row.defaults, row.repaid) == (
            scored.target.sum(),
            (1 - scored.target).sum(),
        )
        assert row.auc_low <= exact_auc <= row.auc_high <= row.auc_low + 0.005
        assert row.auc_low <= row.auc_estimate <= row.auc_high


def test_approx_roc_points_are_exact_and_cover_full_curve(spark, awkward_scores):
    data_dir, pdf = awkward_scores
    curves = (
        evaluation.approx_roc_curve(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert curves.score_name.nunique() == 3
    for name, curve in curves.groupby("score_name"):
        class_scores = [
            pdf[name][pdf.target == label].dropna().to_numpy() for label in (0, 1)
        ]

        def compute_rates(thresholds: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [(s >= thresholds[:, None]).mean(axis=1) for s in class_scores]
            )

        points = curve[["fpr", "tpr"]].to_numpy()
        assert (
            curve.point_no.tolist() == list(range(1, len(curve) + 1))
            and len(curve) <= 1000
        )
        assert (np.diff(curve.threshold) < 0).all()
        assert points[[0, -1]].tolist() == [[0, 0], [1, 1]]
        np.testing.assert_allclose(points, compute_rates(curve.threshold.to_numpy()))
        distances = np.abs(
            compute_rates(pdf[name].dropna().unique())[:, None] - points
        ).max(axis=2)
        assert distances.min(axis=1).max() <= 0.005
