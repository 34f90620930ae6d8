"""End-to-end tests for the training and scoring workflows, mostly run through the CLI."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from creditloom import cli
from creditloom.domain import SOURCE_TABLES
from creditloom.models import store
from creditloom.plans import scoring
from creditloom.sources.tables import read_table
from tests import brute_force, lender

FAST_TRAINING_ARGS = "--max-rounds 25 --min-importance 5 --alphas 0.001 10 --trees 5 20 --depths 3 5".split()
FAST_TRAINING_ARGS += "--max-leaves 31 --min-leaf-rows 20".split()


def train(source_dir: Path, output_dir: Path, *extra_args: str) -> None:
    base_args = [
        str(source_dir),
        str(output_dir),
        "--any-columns",
        "--exclude",
        "days_birth",
    ]
    cli.main(["train", *base_args, *FAST_TRAINING_ARGS, *extra_args])


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.fixture(scope="module")
def csv_dir(lender_dir, tmp_path_factory) -> Path:
    """Export each synthetic lender table as a single CSV file with uppercase headers."""
    export_dir = tmp_path_factory.mktemp("csv")
    for table_name in SOURCE_TABLES:
        df = lender.read(lender_dir, table_name).rename(columns=str.upper)
        df.to_csv(export_dir / f"{table_name}.csv", index=False)
    return export_dir


@pytest.fixture(scope="module")
def output(spark, csv_dir, tmp_path_factory) -> Path:
    """Return the output directory of a run interrupted during forest tuning and then resumed."""
    output_dir = tmp_path_factory.mktemp("trained")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "save_forest", lambda *_: 1 / 0)
        train(csv_dir, output_dir)
    assert not (output_dir / "scores.parquet").exists()
    files_before_resume = list_part_files(output_dir)
    train(csv_dir, output_dir)
    assert files_before_resume < list_part_files(output_dir)
    return output_dir


def test_best_models_score_all_applicants_with_expected_metrics(lender_dir, output):
    scores = lender.read(output, "scores")
    assert len(scores) == 1500 and scores.notna().all(axis=None)
    assert (scores.logistic_label == (scores.logistic_margin > 0)).all()
    assert (scores.forest_label == (scores.forest_probability > 0.5)).all()

    test_df = scores[scores.split == "test"]
    for family in ("logistic", "forest"):
        auc = brute_force.auc(test_df.target, test_df[f"{family}_probability"])
        error_percent = 100 * (test_df.target != test_df[f"{family}_label"]).mean()
        best_trial = lender.read(output / family, "grid").query("best").squeeze()
        assert (best_trial.test_auc, best_trial.test_error_percent) == pytest.approx(
            (auc, error_percent)
        )
        assert (
            auc > lender.oracle_auc(lender_dir, test_df.sk_id_curr, history=True) - 0.03
        )
        roc_curve = lender.read(output / family, "test_roc").sort_values("point_no")
        assert np.trapezoid(roc_curve.tpr, roc_curve.fpr) == pytest.approx(auc)
        assert lender.read(output / family, "test_confusion").applicants.sum() == len(
            test_df
        )
        assert len(lender.read(output / family, "auc_by_split")) == 3


def test_rerun_recomputes_only_stages_affected_by_config_changes(csv_dir, output):
    files_before = list_part_files(output)
    train(csv_dir, output)
    assert list_part_files(output) == files_before
    train(csv_dir, output, "--alphas", "0.001")
    changed = {
        path.relative_to(output).parts[0]
        for path in list_part_files(output) - files_before
    }
    assert changed == {"logistic", "logistic_model", "scores.parquet"}


def test_batch_scoring_reproduces_scores_from_exported_matrix(spark, output, tmp_path):
    matrix_dir = output / "matrices" / "matrix.csv" / "split=test"
    cli.main(
        ["score", str(output / "model"), str(tmp_path), "--source", str(matrix_dir)]
    )
    scores = lender.read(output, "scores").set_index("sk_id_curr")
    forest_preds = lender.read(tmp_path, "verdicts")
    assert len(forest_preds) == (scores.split == "test").sum()
    np.testing.assert_allclose(
        forest_preds.probability, scores.forest_probability[forest_preds.row_id]
    )

    model_dir = str(output / "logistic_model")
    features = store.load_features(spark, model_dir)
    valid_df = scoring.usable_rows(
        scoring.read_uploads(spark, str(matrix_dir), features), features
    )
    logistic_preds = scoring.score_with_logistic(
        valid_df, store.load_logistic(spark, model_dir, features)
    ).toPandas()
    np.testing.assert_allclose(
        logistic_preds.probability, scores.logistic_probability[logistic_preds.row_id]
    )


def test_streaming_scores_exported_matrices_using_only_saved_model(
    spark, output, tmp_path
):
    path_args = map(
        str, [output / "model", output / "matrices" / "matrix.csv", tmp_path]
    )
    cli.main(["stream-scores", *path_args])
    forest_preds = lender.read(tmp_path, "verdicts")
    scores = lender.read(output, "scores")
    assert not forest_preds.duplicated(["file_name", "applicant_no"]).any()
    np.testing.assert_allclose(
        sorted(forest_preds.probability), sorted(scores.forest_probability)
    )


def test_saved_model_scores_raw_applications(spark, csv_dir, output, tmp_path):
    path_args = map(str, [output / "model", csv_dir, tmp_path])
    cli.main(["score-applicants", *path_args, "--any-columns"])
    assert read_table(spark, str(tmp_path), "scores").dropna().count() == 200


def test_training_fails_fast_and_reports_missing_column(
    spark, csv_dir, tmp_path, capsys
):
    for csv_path in csv_dir.glob("*.csv"):
        df = pd.read_csv(csv_path, nrows=3).drop(columns="CREDIT_TYPE", errors="ignore")
        df.to_csv(tmp_path / csv_path.name, index=False)
    with pytest.raises(SystemExit):
        train(tmp_path, tmp_path / "out")
    assert "bureau.csv lacks the column(s) credit_type" in capsys.readouterr().err
    assert not list_part_files(tmp_path / "out")
