import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from creditloom.domain import HISTORY_TABLES, SOURCE_TABLES
from creditloom.operators import correlation, profile
from creditloom.queries import preparation, profiling
from creditloom.runtime import create_local_df
from tests import lender


def assert_within_rank_error(values: pd.Series, estimate: float, level: float) -> None:
    assert (values < estimate).sum() <= (level + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (level - 0.001) * len(values) - 1


def test_describe_interpolates_quartiles(spark):
    df = create_local_df(spark, [(1,), (2,), (3,), (10,), (None,)], "x int")
    summary = profile.describe(df, ["x"]).first()
    assert summary[1:] == pytest.approx((4, 4.0, 4.082483, 1.0, 1.75, 2.5, 4.75, 10.0))


def test_empty_table_profile_has_one_row_per_column(spark):
    df = create_local_df(spark, [], "x double, y int, s string")
    assert profile.describe(df, ["x"]).collect() == [("x", 0, *[None] * 7)]
    assert profile.approx_quartiles(df, ["x"]).collect() == [("x", 0, *[None] * 5)]
    assert profile.categorical_cardinality(df).collect() == [("s", 0, 0, 0)]
    assert profile.approx_distinct_counts(df).collect() == [
        (c, 0, 0) for c in df.columns
    ]
    assert profile.table_profile(df).collect() == [(0, 3, 0, 1, 1, 1, 0)]
    assert correlation.correlation_matrix(df, ["x", "y"]).collect() == [
        ("x", "y", 0, None)
    ]
    assert (
        profile.histogram(df, ["x"]).count() == profile.missing_values(df).count() == 0
    )


def test_histogram_expands_range_for_constant_column(spark):
    df = spark.range(4).selectExpr("730 AS days")
    bins = (
        profile.histogram(df, ["days"], units={"days": 365})
        .toPandas()
        .sort_values("bin")
    )
    np.testing.assert_allclose(bins.low_edge, np.linspace(1.5, 2.4, 10))
    assert bins.value_count.tolist() == [0, 0, 0, 0, 0, 4, 0, 0, 0, 0]


def test_missing_percent_is_rounded_half_to_even_after_filtering(spark):
    null_counts = {"rare": 1, "down": 25, "up": 35, "full": 0}
    columns = [
        f"IF(id < {count}, NULL, 1) AS `{name}`" for name, count in null_counts.items()
    ]
    df = spark.range(10_000).selectExpr(*columns)
    actual = sorted(
        profile.missing_values(df).collect(), key=lambda row: row.missing_rank
    )
    assert actual == [("up", 1, 35, 0.4), ("down", 2, 25, 0.2), ("rare", 3, 1, 0.0)]


def test_correlations_are_numerically_stable_with_large_offsets_and_outliers(spark):
    rng = np.random.default_rng(3)
    base, noise = rng.normal(size=(2, 400))
    pdf = pd.DataFrame(
        {
            "far": 1e9 + base,
            "outlier": np.append(1e13, base[1:] + noise[1:]),
            "rest": np.append([np.nan] * 200, noise[200:]),
            "step": np.repeat([0.3, 0.1], 200),
        }
    )
    matrix = correlation.correlation_matrix(
        spark.createDataFrame(pdf), list(pdf)
    ).collect()
    assert len(matrix) == 6
    for a, b, count, actual in matrix:
        pairs = pdf[[a, b]].dropna()
        assert count == len(pairs)
        if (a, b) == ("rest", "step"):
            assert actual is None
        else:
            assert actual == pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=1e-7)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "id", "pow(hash(id) % 30011, 3) AS x"
    )
    pdf = df.toPandas()
    for name, _, estimate in profile.approx_distinct_counts(df).collect():
        assert estimate == pytest.approx(pdf[name].nunique(), rel=0.05)
    for row in profile.approx_quartiles(df, df.columns).collect():
        for name, level in profile.QUARTILES.items():
            assert_within_rank_error(pdf[row.column_name], row[name], level)


def test_approx_distinct_counts_cover_every_source_column(spark, roughened_dir):
    tables = {name: lender.read(roughened_dir, name) for name in SOURCE_TABLES}
    actual = profiling.approx_distinct_counts(spark, roughened_dir).collect()
    assert len(actual) == sum(len(table.columns) for table in tables.values())
    for table, column, count, estimate in actual:
        assert count == tables[table][column].count()
        assert estimate == pytest.approx(
            tables[table][column].nunique(), rel=0.05, abs=2
        )
        assert (estimate == 0) == (count == 0)


def test_approx_history_quartiles_are_within_rank_error(spark, roughened_dir):
    tables = {name: lender.read(roughened_dir, name) for name in HISTORY_TABLES}
    actual = profiling.approx_history_quartiles(spark, roughened_dir).collect()
    assert len(actual) == sum(
        t.select_dtypes("number").shape[1] - 2 for t in tables.values()
    )
    for row in actual:
        values = tables[row.table_name][row.column_name].dropna()
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for name, level in profile.QUARTILES.items():
            assert_within_rank_error(values, row[name], level)


def test_new_applications_are_imputed_with_approx_training_medians(
    spark, roughened_dir
):
    train_pdf, test_pdf = (
        lender.read(roughened_dir, name).replace({"days_employed": {365243: np.nan}})
        for name in ("application_train", "application_test")
    )
    actual = preparation.approx_impute_median(spark, roughened_dir).collect()
    assert len(actual) == test_pdf.select_dtypes("number").shape[1] - 1
    for row in actual:
        train_values = train_pdf[row.column_name].dropna()
        test_values = test_pdf[row.column_name]
        assert (row.train_values, row.cells_filled) == (
            len(train_values),
            test_values.isna().sum(),
        )
        assert_within_rank_error(train_values, row.fill_value, 0.5)
        assert row.filled_mean == pytest.approx(
            test_values.fillna(row.fill_value).mean()
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sketches_of_skewed_partitions_merge_in_parallel(spark, monkeypatch, capsys):
    monkeypatch.setattr("creditloom.operators.reshape.SKETCH_GROUPS", 5)
    df = spark.range(60_000, numPartitions=12).where("id < 10000 OR id % 7 = 0")
    df = df.selectExpr("DOUBLE(id * id) AS square", "DOUBLE(NULL) AS empty")
    values = df.toPandas().square
    quartiles = profile.approx_quartiles(df, df.columns)
    counts = profile.approx_distinct_counts(df)
    for result in (quartiles, counts):
        result.explain()
        assert "SinglePartition" not in capsys.readouterr().out
    empty, square = sorted(quartiles.collect())
    assert empty[1:] == (0, *[None] * 5) and square.value_count == len(values)
    for name, level in profile.QUARTILES.items():
        assert_within_rank_error(values, square[name], level)
    estimate = pytest.approx(len(values), rel=0.05)
    assert sorted(counts.collect()) == [
        ("empty", 0, 0),
        ("square", len(values), estimate),
    ]


def test_previews_show_first_rows_of_every_source(spark, roughened_dir):
    actual = {}
    for table, row_no, column_no, column, *values in profiling.preview_sources(
        spark, roughened_dir
    ).collect():
        actual[table, row_no, column_no, column] = values
    expected = {}
    for name in SOURCE_TABLES:
        table = pq.read_table(f"{roughened_dir}/{name}.parquet")
        rows = [
            [None if v != v else v for v in row.values()] for row in table.to_pylist()
        ]
        rows.sort(key=lambda row: [(value is None, value) for value in row])
        for row_no, row in enumerate(rows[:5], start=1):
            for column_no, (column, value) in enumerate(
                zip(table.column_names, row), start=1
            ):
                cell = [
                    value if isinstance(value, dtype) else None
                    for dtype in (int, float, str)
                ]
                expected[name, row_no, column_no, column] = cell
    assert actual == expected
