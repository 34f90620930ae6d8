"""Test report queries against hand-calculated results for four synthetic applicants."""

import math

import pyarrow as pa
import pytest

from creditloom import queries
from creditloom.domain import HISTORY
from tests import lender

NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "low": pa.int32(),
        "high": pa.int32(),
        "leaf_score": pa.float64(),
    }
)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("four")
    applications = {
        "sk_id_curr": [1, 2, 3, 4],
        "target": pa.array([0, 0, 0, 1], pa.int32()),
        "job": ["clerk", "clerk", None, "clerk"],
        "days_birth": [-7300, -7664, -7665, None],
        "days_employed": [365243, -364, -365, 365243],
        "ext_score_1": [0.25, 0.75, 0.25, 0.75],
        "ext_score_2": [0.75, 0.75, 0.75, 0.25],
        "ext_score_3": pa.nulls(4, pa.float64()),
    }
    lender.write(data_dir, "application_train", applications)
    test_applications = {
        "sk_id_curr": [5, 6],
        "job": ["Clerk", None],
        "ext_score_1": [1.0, math.nan],
    }
    lender.write(
        data_dir, "application_test", test_applications | {"days_employed": [-1, -1]}
    )
    for table in HISTORY:
        loans = {table.loan_id: [10, 10, 11, 12, 13], "sk_id_curr": [1, 1, 1, 4, 99]}
        lender.write(data_dir, table.name, loans)
    lender.write(
        data_dir,
        "application_files",
        {"file_id": [1], "content": ["a,b,c\n1,1,x\n2,NA,3"]},
    )

    uploads = {
        "row_id": [1, 2, 3, 4],
        "upload_id": [1, 2, 2, 3],
        "x": [1.0, -1.0, None, None],
    }
    lender.write(data_dir, "scoring_uploads", uploads | {"y": [0.0] * 4})
    feature_order = pa.array([1, 2], pa.int32())
    lender.write(
        data_dir, "saved_features", {"feature": ["x", "y"], "list_order": feature_order}
    )
    stump = [("x", 0.0, 1, 2, None), (*[None] * 4, 0.0), (*[None] * 4, 1.0)]
    trees = {
        "tree_id": [1, 2],
        "fold_id": [1, 1],
        "nodes": pa.array([stump] * 2, pa.list_(NODE_TYPE)),
    }
    lender.write(data_dir, "saved_trees", trees)
    # Both models predict a probability of 0.25 or 0.75, and they disagree on every scored row.
    fold = {"fold_id": [1], "forest_a": [-math.log(9)], "forest_b": [math.log(3)]}
    fold |= {"logistic_a": [-math.log(3)], "logistic_b": [0.0], "intercept": [0.0]}
    lender.write(
        data_dir,
        "saved_folds",
        fold | {"weights": [[{"feature": "x", "weight": -1.0}]]},
    )

    def run_query(name: str, condition: str = "true") -> set[tuple]:
        rows = (
            queries.discover_queries()[name](spark, str(data_dir))
            .where(condition)
            .collect()
        )
        rounded = {
            tuple(round(v, 3) if isinstance(v, float) else v for v in row)
            for row in rows
        }
        assert len(rounded) == len(rows)
        return rounded

    return run_query


def test_default_rates(report):
    assert report("employment_cohort_default_rate") == {
        (True, 2, 1, 50),
        (False, 2, 0, 0),
    }
    assert report("sentinel_cohort_categories") == {("job", "clerk", 2, 1, 50)}
    assert report("default_rate_by_category") == {
        ("job", "clerk", 1, 3, 1, 33.333),
        ("job", "MISSING", 2, 1, 0, 0),
    }
    assert report("default_rate_by_age_and_tenure") == {
        ("age", "20", 2, 0, 0),
        ("age", "21", 1, 0, 0),
        ("age", "missing", 1, 1, 100),
        ("employment", "0", 1, 0, 0),
        ("employment", "1", 1, 0, 0),
        ("employment", "sentinel", 2, 1, 50),
    }


def test_correlations(report):
    assert report("target_correlation", "column_name LIKE 'ext%'") == {
        ("ext_score_1", 4, 0.577),
        ("ext_score_2", 4, -1),
        ("ext_score_3", 0, None),
    }
    assert report("top_correlations", "place <= 2") == {
        ("highest", 1, "target", 1),
        ("highest", 2, "days_employed_anom", 0.577),
        ("lowest", 1, "ext_score_2", -1),
        ("lowest", 2, "days_employed_anom", 0.577),
    }


def test_class_weights_and_score_metrics(report):
    assert report("balanced_weights", "sk_id_curr > 2") == {(3, 0, 0.667), (4, 1, 2)}
    assert report(
        "reliability_table", "score_name = 'ext_score_1' AND applicants > 0"
    ) == {
        ("ext_score_1", 3, 2, 0, 0.25, 0),
        ("ext_score_1", 8, 2, 1, 0.75, 0.5),
    }
    assert report("auc_by_segment", "score_name = 'ext_score_1'") == {
        ("ext_score_1", "job", "clerk", 1, 2, 0.75),
        ("ext_score_1", "job", "MISSING", 0, 1, None),
    }


def test_history_audits(report):
    assert report("history_key_audit", "table_name = 'bureau'") == {
        ("bureau", 5, 3, 4, 1, 1, 1, 3)
    }
    assert report("history_coverage", "table_name = 'bureau'") == {
        ("bureau", True, 2, 4, 1, 50),
        ("bureau", False, 2, 0, 0, 0),
    }


def test_train_test_drift(report):
    assert report("unseen_categories") == {("job", "Clerk", 1, 0.5)}
    assert report("train_test_shift", "column_name = 'ext_score_1'") == {
        ("ext_score_1", 0, 50, 0.5, 1, 0.289, 1.732)
    }


def test_file_schema_inference(report):
    assert report("infer_file_schemas") == {
        (1, 1, "a", "bigint", 2, 0),
        (1, 2, "b", "double", 2, 1),
        (1, 3, "c", "string", 2, 0),
    }


def test_saved_model_reports(report):
    assert report("split_importance") == {("x", 2, 1, True), ("y", 0, 2, True)}
    assert report("validate_uploads") == {
        (1, 1, 1, 0, "", "complete"),
        (2, 2, 1, 1, "", "has_gaps"),
        (3, 1, 0, 1, "x", "unusable"),
    }
    assert report("model_agreement") == {
        (0, 0, 0, 0, None, None),
        (0, 1, 1, 0.5, 0.25, 0.75),
        (1, 0, 1, 0.5, 0.75, 0.25),
        (1, 1, 0, 0, None, None),
    }
