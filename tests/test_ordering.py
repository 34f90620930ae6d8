import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from creditloom.operators import ordering
from creditloom.operators.profile import compute_moments
from creditloom.operators.quantiles import exact_quantiles

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_running_sums_are_correct_when_skewed_group_spans_partitions(spark):
    rng = np.random.default_rng(1)
    groups = rng.choice(
        np.array(["big", None, "a", "b"]), 900, p=[0.5, 0.4, 0.09, 0.01]
    )
    pdf = pd.DataFrame(
        {"g": groups, "at": np.arange(900), "x": rng.integers(-5, 9, 900)}
    )
    partitioned = ordering.slice_by_range(spark.createDataFrame(pdf), ["g"], ["at"])
    x = col("x")
    result = ordering.running_sums(
        partitioned, ["g"], ["at"], {"total": x}, ahead={"next": x}
    )
    result = result.toPandas().sort_values("at")

    assert result[ordering.SLICE_COLUMN].value_counts().max() < 200
    by_group = pdf.groupby("g", dropna=False).x
    np.testing.assert_array_equal(result.total, by_group.cumsum())
    np.testing.assert_array_equal(result.next, by_group.shift(-1))


def test_rows_are_numbered_without_groups(spark):
    numbered_df = ordering.number_rows(spark.range(0, 700, 7), [], ["id"], "no")
    assert sorted(numbered_df.collect()) == [(7 * i, i + 1) for i in range(100)]
    assert ordering.number_rows(spark.range(0), [], ["id"], "no").count() == 0


@pytest.mark.parametrize("max_values", [1, 40, 10_000])
def test_quantiles_are_exact_for_any_per_task_value_limit(spark, max_values):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "spread": rng.normal(size=3000),
            "mostly_zero": np.where(rng.random(3000) < 0.7, 0, rng.random(3000)),
            "outliers": np.append(rng.random(2998), [1e15, -1e15]),
            "two_halves": np.repeat([1.0, 10.0], 1500),
            "neighbours": 1 + rng.integers(0, 3, 3000) * np.finfo(float).eps,
            "gappy": np.where(
                rng.random(3000) < 0.5, np.nan, rng.integers(0, 50, 3000)
            ),
            "constant": 0.1,
            "empty": np.nan,
        }
    )
    df = spark.createDataFrame(pdf)
    levels = [0.0, 0.25, 0.5, 0.75]
    actual = exact_quantiles(
        df, compute_moments(df, df.columns).collect(), levels, max_values
    )
    assert actual.pop("empty") == [None] * 4
    for column, quantiles in actual.items():
        np.testing.assert_allclose(quantiles, pdf[column].quantile(levels), rtol=1e-14)
