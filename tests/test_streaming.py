"""Tests that streaming matches batch results regardless of file order, batching and restarts."""

from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from creditloom.domain import HISTORY_TABLES, TEST_TABLE, SOURCE_TABLES, TRAIN_TABLE
from creditloom.plans.applicant_model import ApplicantModel
from creditloom.queries import sql
from creditloom.sources.streams import read_parquet_stream
from creditloom.sources.tables import read_table, read_tables
from creditloom.streaming import applications, features, risk, scoring
from creditloom.streaming.job import StreamJob
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def shuffle_into_three_batches(data_dir: str, table_name: str) -> list[pa.Table]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    permutation = np.random.default_rng(8).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(permutation, 3)]


def run_with_crash_recovery(
    make_job: Callable[[], StreamJob], write_input: Callable[[int], None]
) -> DataFrame:
    """Process three input batches with a simulated crash and restart, and return the result.

    The job fails after writing the second batch but before Spark commits it to the checkpoint.
    """
    write_input(0)
    make_job().run_once()
    write_input(1)
    job = make_job()

    def store_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.store_batch(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, store_batch=store_then_fail).run_once()
    write_input(2)
    return make_job().catch_up()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            features.installment_means,
            "installments_payments",
            "stream_installment_means",
        ),
        (features.bureau_debt_profile, "bureau", "stream_bureau_debt_profile"),
        (features.pos_status_shares, "pos_cash_balance", "stream_pos_status_shares"),
        (scoring.daily_verdicts, "scoring_uploads", "stream_daily_verdicts"),
    ],
)
def test_aggregates_count_every_row_once(
    spark, roughened_dir, landing, job, table, statement
):
    batches = shuffle_into_three_batches(roughened_dir, table)
    stream = read_parquet_stream(
        spark, str(landing), read_table(spark, roughened_dir, table).schema, 1
    )
    model_args = [roughened_dir] if table == "scoring_uploads" else []
    result = run_with_crash_recovery(
        lambda: job(stream, *model_args, str(landing.parent / "out")),
        lambda i: pq.write_table(batches[i], landing / f"{i}.parquet"),
    )
    assert_same_rows(result, run_sql(sql.statement(statement), roughened_dir))


def test_late_and_replayed_files_do_not_overwrite_newer_records(
    spark, roughened_dir, landing
):
    batches = shuffle_into_three_batches(roughened_dir, "application_files")
    batches[2] = pa.concat_tables([batches[2], batches[0], batches[2]])
    schema = read_table(spark, roughened_dir, "application_files").schema
    stream = read_parquet_stream(spark, str(landing), schema)
    output = str(landing.parent / "out")
    result = run_with_crash_recovery(
        lambda: applications.application_upsert(stream, output),
        lambda i: pq.write_table(batches[i], landing / f"{i}.parquet"),
    )
    expected = run_sql(sql.statement("stream_application_upsert"), roughened_dir)
    assert_same_rows(result.drop("exported_at"), expected)
    quarantined = applications.quarantine_table(spark, output).read().toPandas()
    assert (
        len(quarantined)
        and quarantined.reason.notna().all()
        and not quarantined.duplicated().any()
    )


def test_incoming_csv_matrices_are_scored_exactly_once(spark, roughened_dir, landing):
    batches = shuffle_into_three_batches(roughened_dir, "scoring_uploads")
    landing_zone = scoring.Landing(spark, str(landing))
    output = str(landing.parent / "out")
    batches[1] = (
        batches[1].select(batches[1].column_names[::-1]).drop_columns("cnt_children")
    )
    batches[2] = batches[2].add_column(
        0, "note", pa.repeat("two,\nlines", len(batches[2]))
    )
    result = run_with_crash_recovery(
        lambda: scoring.score_arrivals(landing_zone, roughened_dir, output),
        lambda i: batches[i].to_pandas().to_csv(landing / f"{i}.csv", index=False),
    )
    expected = run_sql(sql.statement("score_uploads"), roughened_dir).select(
        result.columns
    )
    assert_same_rows(result, expected)
    invalid_count = sum(map(len, batches)) - expected.num_rows
    assert read_table(spark, output, "quarantine").count() == invalid_count > 0


def test_invalid_file_is_quarantined_and_later_files_are_scored(
    spark, sample_dir, landing
):
    matrix = (
        pq.read_table(f"{sample_dir}/scoring_uploads.parquet").to_pandas().iloc[:, 3:]
    )
    matrix = matrix.drop(columns=["cnt_children", "own_car_age"]).dropna()[:4]
    batches = [matrix.drop(columns="ext_score_1"), matrix, matrix[matrix.columns[::-1]]]
    (landing / "empty.csv").touch()
    landing_zone = scoring.Landing(spark, str(landing))
    output = str(landing.parent / "out")
    predictions = run_with_crash_recovery(
        lambda: scoring.score_arriving_files(landing_zone, sample_dir, output),
        lambda i: batches[i].to_csv(landing / f"day {i}[%20].csv", index=False),
    ).toPandas()
    by_file = predictions.pivot(
        index="applicant_no", columns="file_name", values="probability"
    )
    assert list(by_file) == ["day 1[%20].csv", "day 2[%20].csv"]
    assert (
        by_file.index.tolist() == [1, 2, 3, 4] and (by_file.nunique(axis=1) == 1).all()
    )
    quarantined = (
        read_table(spark, output, "quarantine").groupBy("file_name", "status").count()
    )
    assert quarantined.collect() == [("day 0[%20].csv", "absent_feature", 4)]


def test_streamed_history_converges_to_batch_scores(spark, lender_dir, landing):
    tables = read_tables(spark, lender_dir, SOURCE_TABLES)
    model = ApplicantModel.fit(tables[TRAIN_TABLE], tables, trees=8, depth=6)
    batches = {
        name: shuffle_into_three_batches(lender_dir, name) for name in HISTORY_TABLES
    }
    for name in HISTORY_TABLES:
        (landing / name).mkdir()
    history = {
        t: read_parquet_stream(spark, str(landing / t), tables[t].schema)
        for t in HISTORY_TABLES
    }

    def write_input(i: int) -> None:
        for name in HISTORY_TABLES:
            pq.write_table(batches[name][i], landing / name / f"{i}.parquet")

    test_df = tables[TEST_TABLE]
    output = str(landing.parent / "out")
    actual = run_with_crash_recovery(
        lambda: risk.build_applicant_risk_job(test_df, history, model, output),
        write_input,
    )
    actual = actual.toPandas().set_index("sk_id_curr").sort_index()
    empty_history = {name: tables[name].limit(0) for name in HISTORY_TABLES}
    for column, history_tables in (
        ("probability", tables),
        ("initial_probability", empty_history),
    ):
        expected = (
            model.score(test_df, history_tables).toPandas().sort_values("sk_id_curr")
        )
        np.testing.assert_allclose(actual[column], expected.probability)
    applicant_ids = np.concatenate(
        [b["sk_id_curr"] for group in batches.values() for b in group]
    )
    assert actual.history_rows.tolist() == [
        (applicant_ids == key).sum() for key in actual.index
    ]
    prediction_changed = (actual.probability > 0.5) != (
        actual.initial_probability > 0.5
    )
    assert (
        prediction_changed.any()
        and (actual.verdict_changed == prediction_changed).all()
    )


def test_running_stream_picks_up_new_files(spark, sample_dir, landing):
    schema = read_table(spark, sample_dir, "installments_payments").schema
    payments = read_parquet_stream(spark, str(landing), schema)
    job = features.installment_means(payments, str(landing.parent / "out"))
    query = job.start("100 milliseconds")
    rows_written = 0
    try:
        for i, batch in enumerate(
            shuffle_into_three_batches(sample_dir, "installments_payments")
        ):
            pq.write_table(batch, landing / ".incoming")
            (landing / ".incoming").rename(landing / f"{i}.parquet")
            rows_written += len(batch)
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.read().groupBy().sum("payment_rows").first()[0] == rows_written
    finally:
        query.stop()
