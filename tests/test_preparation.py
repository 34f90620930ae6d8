import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from creditloom.errors import MissingColumnError
from creditloom.models import store
from creditloom.operators.preparation import Preparation
from creditloom.plans import matrices
from creditloom.queries import preparation
from creditloom.queries.features import build_training_features
from creditloom.runtime import create_local_df
from creditloom.sources.tables import read_table
from tests import brute_force, lender

SCHEMA = "id int, x double, same double, none double, kind string"


@pytest.fixture
def fitted(spark) -> Preparation:
    values = [(1.0, "a"), (2.0, "b"), (3.0, None), (10.0, "MISSING"), (None, "a")]
    rows = [(i, x, 0.1, None, kind) for i, (x, kind) in enumerate(values)]
    return Preparation.fit(
        create_local_df(spark, rows, SCHEMA), "table", exclude=["id"]
    )


def test_preparation_matches_hand_computed_values(spark, fitted):
    assert fitted.features == ["x", "same", "none", "kind_MISSING", "kind_a", "kind_b"]
    assert fitted.scalings[0][1:] == pytest.approx((1, 2.5, 3.7, 3.218695))
    assert fitted.scalings[1:] == (("same", 0, 0.1, 0.1, 1), ("none", 5, 0, 0, 1))

    df = create_local_df(
        spark, [(1, float("nan"), 0.1, 4.0, "z"), (2, 3.7, None, None, None)], SCHEMA
    )
    np.testing.assert_allclose(
        fitted.transform(df, keep=["id"]).collect(),
        [(1, -1.2 / 3.218695, 0, 4, 0, 0, 0), (2, 0, 0, 0, 1, 0, 0)],
        atol=1e-6,
    )
    with pytest.raises(MissingColumnError, match="kind"):
        fitted.transform(df.drop("kind"), keep=["id"])


def test_preparation_save_load_round_trip(spark, fitted, tmp_path):
    store.save_preparation(spark, fitted, str(tmp_path))
    assert store.load_preparation(spark, str(tmp_path)) == fitted


def test_export_fits_preparation_on_training_split_only(spark, lender_dir):
    exported = preparation.export_model_matrices(spark, lender_dir).toPandas()
    exported = exported.set_index("sk_id_curr")
    features = (
        build_training_features(spark, lender_dir)
        .rows.toPandas()
        .set_index("sk_id_curr")
    )
    feature_columns = exported.columns[2:-1]
    raw_values = features.loc[exported.index, feature_columns]
    expected = brute_force.impute_and_scale(
        raw_values[exported.split == "train"], raw_values
    )
    np.testing.assert_allclose(exported[feature_columns], expected, atol=1e-9)
    assert len(exported) == len(features) and (exported.indicators_set == 1).all()


def test_export_partitions_by_split_with_same_header(spark, lender_dir, tmp_path):
    applications = read_table(spark, lender_dir, "application_train")
    prepared = matrices.prepare_matrix(
        applications.withColumn("own", expr("sk_id_curr % 2 = 0"))
    )
    for _ in range(2):
        assert matrices.export_matrices(prepared.rows, str(tmp_path)).count() == 1500
    for split in ("train", "validation", "test"):
        [file] = (tmp_path / "matrix.csv" / f"split={split}").glob("*.csv")
        assert list(pd.read_csv(file)) == [
            "sk_id_curr",
            "target",
            *prepared.preparation.features,
        ]


def test_new_applicants_are_prepared_using_saved_feature_list(spark, lender_dir):
    long_pdf = preparation.prepare_new_applicants(spark, lender_dir).toPandas()
    actual = long_pdf.pivot(
        index="sk_id_curr", columns="feature", values="prepared_value"
    )
    saved = lender.read(lender_dir, "saved_features")
    assert set(zip(long_pdf.feature, long_pdf.list_order)) == set(
        zip(saved.feature, saved.list_order)
    )

    train_ids = lender.read(lender_dir, "application_train").sk_id_curr
    expected = lender.saved_feature_matrix(
        lender_dir, "application_test", fit_on=train_ids
    )
    np.testing.assert_allclose(actual, expected[actual.columns], atol=1e-9)
