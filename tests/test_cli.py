import shutil

import pytest

from creditloom import cli
from creditloom.domain import SOURCE_TABLES
from creditloom.sources.keyed_table import KeyedTable
from tests import lender

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("command", "tables"),
    [
        ("ingest", "applications quarantine"),
        ("features", "applicant_features"),
        (
            "explore",
            "age_and_tenure class_balance column_profile employment_cohorts histograms "
            "table_shape top_correlations",
        ),
    ],
)
def test_jobs_write_expected_tables(sample_dir, tmp_path, command, tables):
    cli.main([command, sample_dir, str(tmp_path)])
    assert sorted(path.stem for path in tmp_path.iterdir()) == tables.split()
    assert all(len(lender.read(tmp_path, name)) for name in tables.split())


def test_builtin_query_runs_on_loaded_tables(sample_dir, tmp_path):
    for name in SOURCE_TABLES:
        lender.read(sample_dir, name).to_csv(tmp_path / f"{name}.csv", index=False)
    loaded_dir = str(tmp_path / "loaded")
    cli.main(["load", str(tmp_path), loaded_dir, "--split-files"])
    cli.main(["query", loaded_dir, "table_shapes", "--output", str(tmp_path)])
    for shape in lender.read(tmp_path, "table_shapes").itertuples():
        assert shape.cell_count == lender.read(sample_dir, shape.table_name).size


def test_preview_prints_source_rows(sample_dir, capsys):
    cli.main(["preview", sample_dir, "bureau", "--rows", "2"])
    assert (
        str(lender.read(sample_dir, "bureau").sk_id_bureau.min())
        in capsys.readouterr().out
    )


def test_refresh_reports_already_merged_batch(sample_dir, tmp_path, capsys):
    for _ in range(2):
        cli.main(["refresh", sample_dir, str(tmp_path), "2025-03"])
    assert capsys.readouterr().out.count("merged before") == 1


def test_streaming_commands_process_landing_directory(spark, sample_dir, tmp_path):
    for folder in ("reports", "uploads"):
        (tmp_path / folder).mkdir()
    shutil.copy(f"{sample_dir}/bureau.parquet", tmp_path / "reports")
    cli.main(
        ["stream", str(tmp_path / "reports"), str(tmp_path / "debts"), "debt-profile"]
    )
    debt_table = KeyedTable(spark, str(tmp_path / "debts" / "features"), ["sk_id_curr"])
    assert (
        debt_table.read().count()
        == lender.read(sample_dir, "bureau").sk_id_curr.nunique()
    )

    uploads = lender.read(sample_dir, "scoring_uploads")
    for part in range(2):
        uploads[part::2].to_csv(tmp_path / "uploads" / f"{part}.csv", index=False)
    folders = [sample_dir, str(tmp_path / "uploads"), str(tmp_path / "days")]
    cli.main(["stream-scores", *folders, "--keep", "daily", "--files-per-batch", "1"])
    daily_df = KeyedTable(
        spark, str(tmp_path / "days" / "daily_verdicts"), ["upload_day"]
    ).read()
    daily_counts = {
        row.upload_day: row.scored + row.unusable for row in daily_df.collect()
    }
    assert daily_counts == uploads.uploaded_at.dt.date.value_counts().to_dict()
