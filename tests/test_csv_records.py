"""Tests for reading wide CSV files efficiently. Edge-case and malformed inputs are synthetic."""

import numpy as np
import pyarrow as pa
from creditloom.models.calibration import CalibratedModel, Sigmoid
from creditloom.models.trees import Trees
from creditloom.plans.scoring import score_files
from creditloom.runtime import materialize
from creditloom.sources import csv_records

NUMERIC_EDGE_CASES = [
    *(
        "1",
        "-0",
        "+2.5",
        ".5",
        "5.",
        " 7 ",
        "1.0E-5",
        "4.9e-324",
        "1e-999",
        "1e999",
        "9" * 400,
    ),
    *(
        "0.1234567890123456789",
        "Infinity",
        "-inf",
        "NaN",
        "nan(1)",
        "NA",
        "",
        " ",
        ".",
        "+-1",
    ),
    *(
        "1e",
        "1e+",
        "e5",
        "1d",
        "1f",
        "0x10",
        "1_0",
        "1,5",
        "1 2",
        "\t1",
        "1\n",
        "١",
        None,
    ),
]


def test_score_files_does_not_materialize_feature_columns(spark, tmp_path, monkeypatch):
    materialized_columns = set()

    def materialize_spy(df, purpose):
        materialized_columns.update(df.columns)
        return materialize(df, purpose)

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    (tmp_path / "a.csv").write_text("\ny,x\n1,2\n3,oops\n4,5,6\n7,8\n")
    model = CalibratedModel(((Trees.constant(["x", "y"], 1, 0.5), Sigmoid(0.0, 0.0)),))
    rows = score_files(spark, model, str(tmp_path)).orderBy("applicant_no").collect()
    assert [row.status for row in rows] == [
        "scored",
        "missing_value",
        "malformed",
        "scored",
    ]
    assert [row.probability for row in rows] == [0.5, None, None, 0.5]
    assert materialized_columns and not materialized_columns & {"x", "y"}


def test_header_search_drops_consecutive_duplicates_per_batch():
    lines = pa.record_batch(
        {
            "no": range(8),
            "_uri": list("aaaaaabb"),
            "_block": [9, 9, 0, 0, 0, 0, 0, 0],
            "_line_breaks": [False, False, False, False, True, True, True, True],
        }
    )
    deduplicated = csv_records._drop_consecutive_duplicates(
        [lines, lines[:1], lines[:0]]
    )
    assert [batch["no"].to_pylist() for batch in deduplicated] == [
        [0, 2, 4, 6],
        [0],
        [],
    ]
