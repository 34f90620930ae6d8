import numpy as np
import pytest

from creditloom.domain import TEST_TABLE, SOURCE_TABLES, TRAIN_TABLE
from creditloom.errors import MissingColumnError
from creditloom.models import store
from creditloom.plans import scoring
from creditloom.plans.applicant_model import ApplicantModel
from creditloom.plans.features import build_feature_table, prefilter_history
from creditloom.queries import streams
from creditloom.queries.scoring import (
    backtest_saved_models,
    score_new_applicants,
    score_uploads,
)
from creditloom.sources.tables import read_table, read_tables
from tests import brute_force, lender


def test_csv_rows_without_ids_are_numbered_in_file_order(spark, sample_dir, tmp_path):
    expected = (
        score_uploads(spark, sample_dir).toPandas().set_index("row_id").probability
    )
    uploads = (
        lender.read(sample_dir, "scoring_uploads")
        .set_index("row_id")
        .loc[expected.index]
    )
    matrix = uploads[uploads.columns[:1:-1]].astype(object)
    # Inject a non-numeric value into the second row.
    matrix.iloc[1, matrix.columns.get_loc("credit_term")] = "oops"
    matrix.to_csv(tmp_path / "upload.csv", index=False)

    predictions = scoring.score_batch(
        spark, sample_dir, str(tmp_path), str(tmp_path / "upload.csv")
    )
    predictions = predictions.toPandas()
    assert len(predictions) == len(matrix) - 1
    np.testing.assert_allclose(
        predictions.probability, expected.iloc[predictions.applicant_no - 1]
    )
    [quarantined] = read_table(spark, str(tmp_path), scoring.QUARANTINE_TABLE).collect()
    assert (quarantined.applicant_no, quarantined.missing_features) == (
        2,
        ["credit_term"],
    )


@pytest.fixture(scope="module")
def scorable(spark, sample_dir):
    """Return valid uploaded rows (saved feature columns only) and their expected probabilities."""
    expected = (
        score_uploads(spark, sample_dir).toPandas().set_index("row_id").probability
    )
    uploads = (
        lender.read(sample_dir, "scoring_uploads")
        .set_index("row_id")
        .loc[expected.index]
    )
    return uploads[store.load_features(spark, sample_dir)], expected.to_numpy()


def test_irregular_csv_records_are_scored_or_quarantined(
    spark, sample_dir, scorable, tmp_path
):
    (matrix, expected), csv_dir = scorable, tmp_path / "in"
    csv_dir.mkdir()
    matrix[:4].assign(note='a "quoted",\nnote').to_csv(csv_dir / "a.csv", index=False)
    matrix[:6][matrix.columns[::-1]].rename(columns=str.upper).to_csv(
        csv_dir / "b.csv", index=False
    )
    matrix[:1].drop(columns="credit_term").to_csv(csv_dir / "c.csv", index=False)
    # Inject bad records: a decimal comma, a non-numeric token, an infinity and a truncated line.
    header, *lines = matrix[:5].to_csv(index=False).splitlines()
    rest = lines[0].partition(",")[2]
    corrupt_lines = [
        header,
        f"0,5,{rest}",
        f"7d,{rest}",
        f"Infinity,{rest}",
        "1",
        lines[4],
    ]
    (csv_dir / "d.csv").write_text("\r\n".join(corrupt_lines))
    (csv_dir / "e.csv").write_text(header)

    for _ in range(2):
        records = scoring.score_folder(
            spark, sample_dir, str(csv_dir), str(tmp_path)
        ).toPandas()
    records = records.sort_values(["file_name", "applicant_no"])
    assert records.groupby("file_name").status.agg(list).to_dict() == {
        "a.csv": ["scored"] * 4,
        "b.csv": ["scored"] * 6,
        "c.csv": ["absent_feature"],
        "d.csv": ["malformed", *["missing_value"] * 3, "scored"],
    }
    scored = records.dropna()
    assert (
        len(scored) == 11 and len(lender.read(tmp_path, scoring.QUARANTINE_TABLE)) == 5
    )
    np.testing.assert_allclose(scored.probability, expected[scored.applicant_no - 1])

    predictions = scoring.score_batch(
        spark, sample_dir, str(tmp_path), str(csv_dir)
    ).toPandas()
    assert (
        len(predictions.merge(scored))
        == len(predictions)
        == predictions.row_id.nunique()
        == 11
    )


def test_record_numbers_are_preserved_across_input_splits(
    spark, configure, sample_dir, scorable, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    matrix, expected = scorable
    matrix.to_csv(tmp_path / "large.csv", index=False)
    actual = scoring.score_folder(
        spark, sample_dir, str(tmp_path / "large.csv"), str(tmp_path)
    )
    actual = actual.toPandas().sort_values("applicant_no")
    assert actual.applicant_no.tolist() == list(range(1, len(matrix) + 1))
    np.testing.assert_allclose(actual.probability, expected)


def test_backtest_and_risk_stream_match_batch_scoring(spark, sample_dir):
    tables = read_tables(spark, sample_dir, SOURCE_TABLES)
    forest = scoring.load_saved_forest(spark, sample_dir)
    model = ApplicantModel.around(forest, tables[TRAIN_TABLE], tables)
    train_df = tables[TRAIN_TABLE]
    scored = model.score(train_df, tables).join(train_df, "sk_id_curr").toPandas()
    forest_metrics, logistic_metrics = sorted(
        backtest_saved_models(spark, sample_dir).collect()
    )
    outcomes = [(1, 1), (0, 1), (1, 0), (0, 0)]
    assert forest_metrics[1:] == pytest.approx(
        (
            *(
                ((scored.target == y) & (scored.predicted == pred)).sum()
                for y, pred in outcomes
            ),
            100 * (scored.target != scored.predicted).mean(),
            brute_force.auc(scored.target, scored.probability),
            scored.probability.mean(),
            scored.target.mean(),
        )
    )
    assert sum(logistic_metrics[1:5]) == len(scored) and logistic_metrics.auc > 0.5

    streamed = streams.stream_applicant_risk(spark, sample_dir)[
        "sk_id_curr", "probability"
    ]
    expected = model.score(tables[TEST_TABLE], tables)["sk_id_curr", "probability"]
    assert dict(streamed.collect()) == pytest.approx(dict(expected.collect()))


def test_history_is_semi_joined_to_applicants_before_aggregation(
    spark, lender_dir, capsys
):
    tables = read_tables(spark, lender_dir, SOURCE_TABLES)
    build_feature_table(
        tables[TEST_TABLE], prefilter_history(tables[TEST_TABLE], tables), ()
    ).rows.explain()
    aggregate_subplans = capsys.readouterr().out.split("partial_avg")[1:]
    assert (
        sum("LeftSemi" in plan.split("FileScan")[0] for plan in aggregate_subplans) == 5
    )


def test_matrix_missing_required_feature_is_rejected(spark, sample_dir, tmp_path):
    uploads, trees = read_tables(
        spark, sample_dir, [scoring.UPLOADS_TABLE, store.TREES_TABLE]
    ).values()
    incomplete_df = uploads.drop("ext_score_2")
    incomplete_df.write.parquet(str(tmp_path / "matrix"))
    with pytest.raises(MissingColumnError, match="ext_score_2"):
        scoring.score_batch(spark, sample_dir, str(tmp_path), str(tmp_path / "matrix"))
    with pytest.raises(MissingColumnError, match="ext_score_2"):
        scoring.select_features(incomplete_df, trees, str(tmp_path))


def test_reloaded_model_gives_same_scores_on_subset(spark, lender_dir, tmp_path):
    tables = read_tables(spark, lender_dir, SOURCE_TABLES)
    model = ApplicantModel.fit(tables[TRAIN_TABLE], tables, trees=6, depth=4)
    model.save(spark, str(tmp_path))
    all_scores = (
        model.score(tables[TEST_TABLE], tables).toPandas().set_index("sk_id_curr")
    )
    subset_df = tables[TEST_TABLE].where("days_birth < -20000")
    rescored = (
        ApplicantModel.load(spark, str(tmp_path)).score(subset_df, tables).toPandas()
    )
    assert 0 < len(rescored) < len(all_scores)
    np.testing.assert_array_equal(
        rescored.probability, all_scores.probability[rescored.sk_id_curr]
    )


def test_new_applicants_get_calibrated_probabilities(spark, lender_dir):
    scores = (
        score_new_applicants(spark, lender_dir).toPandas().sort_values("sk_id_curr")
    )
    assert scores.applicant_no.tolist() == list(range(1, 201))
    default_rate = lender.read(lender_dir, TRAIN_TABLE).target.mean()
    assert scores.probability.mean() == pytest.approx(default_rate, abs=0.05)
    joined = scores.merge(lender.read(lender_dir, TEST_TABLE))
    assert (
        joined.probability.between(0, 1).all()
        and joined.probability.corr(joined.ext_score_1) > 0.6
    )
