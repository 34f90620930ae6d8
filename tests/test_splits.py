import numpy as np
import pytest
from pyspark.sql.functions import rand

from creditloom.operators import splits
from creditloom.queries import preparation
from tests import lender


def write_labelled_table(tmp_path, repaid: int, defaults: int) -> str:
    ids = 2**40 + np.arange(repaid + defaults)
    labels = np.repeat([0, 1], [repaid, defaults]).astype("int32")
    lender.write(tmp_path, "application_train", {"sk_id_curr": ids, "target": labels})
    return str(tmp_path)


@pytest.mark.parametrize(
    ("repaid", "defaults", "expected"),
    [
        (90, 10, [(63, 13, 14), (7, 1, 2)]),
        (200_001, 1, [(140_000, 30_000, 30_001), (0, 0, 1)]),
        (2, 0, [(1, 0, 1), (0, 0, 0)]),
        (0, 0, [(0, 0, 0), (0, 0, 0)]),
    ],
)
def test_split_sizes_are_exact_in_each_class(
    spark, tmp_path, repaid, defaults, expected
):
    split_df = preparation.stratified_split(
        spark, write_labelled_table(tmp_path, repaid, defaults)
    )
    sizes = {
        row[:2]: row[2] for row in split_df.groupBy("target", "split").count().collect()
    }
    split_names = ("train", "validation", "test")
    assert [
        tuple(sizes.get((label, s), 0) for s in split_names) for label in (0, 1)
    ] == expected


def test_fold_sizes_differ_by_at_most_one(spark, tmp_path):
    folds = preparation.stratified_folds(
        spark, write_labelled_table(tmp_path, 1003, 3)
    ).toPandas()
    assert sorted(folds.fold[folds.target == 0].value_counts()) == [
        200,
        200,
        201,
        201,
        201,
    ]
    assert folds.fold[folds.target == 1].is_unique and set(folds.fold) == {
        1,
        2,
        3,
        4,
        5,
    }


def test_holdout_split_rounds_size_up_and_ignores_label(spark, tmp_path):
    baseline = sorted(
        preparation.holdout_split(
            spark, write_labelled_table(tmp_path, 91, 10)
        ).collect()
    )
    assert [row.split for row in baseline].count("holdout") == 16
    assert (
        sorted(
            preparation.holdout_split(
                spark, write_labelled_table(tmp_path, 1, 100)
            ).collect()
        )
        == baseline
    )


def test_split_assignment_depends_on_seed_not_partitioning_or_id_order(spark):
    df = spark.range(4000).selectExpr("id", "INT(id % 10 = 0) AS y")

    def assign_splits(input_df, **kwargs) -> np.ndarray:
        return (
            splits.stratified_split(input_df, "id", "y", **kwargs)
            .orderBy("id")
            .toPandas()
            .split
        )

    baseline = assign_splits(df)
    assert baseline.equals(assign_splits(df.orderBy(rand(1)).repartition(5)))
    assert not baseline.equals(assign_splits(df, seed=43))
    assert abs(np.corrcoef(baseline == "train", np.arange(4000))[0, 1]) < 0.05


def test_fold_assignment_does_not_shuffle(spark, capsys):
    splits.stratified_folds(
        spark.range(50).selectExpr("id", "id % 2 AS y"), "id", "y"
    ).explain()
    assert "Exchange" not in capsys.readouterr().out
