import re

import pytest
from pyspark.sql.functions import expr, lit

from creditloom.domain import TRAIN_TABLE, TRAINING_TABLES
from creditloom.operators import rollup
from creditloom.plans.features import build_feature_table
from creditloom.plans.refresh import BalanceFeatures
from creditloom.queries.features import build_training_features
from creditloom.runtime import create_local_df
from creditloom.sources.tables import read_tables

BUREAU_ROWS = [
    (1, 10, "car", 100.0, 50.0, 25.0),
    (1, 11, "car", 300.0, None, 0.0),
    (1, 12, "home", float("nan"), 50.0, None),
    (1, 13, None, 400.0, 100.0, 0.0),
    (2, 20, "home", 0.0, 40.0, 0.0),
    (3, 30, None, None, None, 5.0),
    (9, 90, "boat", 1.0, 1.0, 1.0),
]


@pytest.fixture
def tables(spark, lender_dir):
    tables = read_tables(spark, lender_dir, TRAINING_TABLES)
    template_df = tables[TRAIN_TABLE].limit(1)
    tables[TRAIN_TABLE] = template_df.withColumn(
        "sk_id_curr", expr("explode(sequence(1L, 4L))")
    )
    tables["bureau"] = create_local_df(
        spark,
        BUREAU_ROWS,
        "sk_id_curr long, sk_id_bureau long, credit_type string, amt_credit_sum double, "
        "amt_credit_sum_debt double, amt_credit_sum_overdue double",
    )
    return tables


def test_rollups_match_hand_computed_values(tables):
    features_df = build_feature_table(tables[TRAIN_TABLE], tables).rows.orderBy(
        "sk_id_curr"
    )
    result_df = features_df.select(
        "bureau_loan_count",
        "bureau_loan_types",
        "bureau_amt_credit_sum",
        "bureau_credit_type_car",
        "bureau_credit_type_home",
        "bureau_credit_type_boat",
        "debt_credit_ratio",
        "overdue_debt_ratio",
    )
    assert result_df.collect() == [
        (4, 2, 800 / 3, 0.5, 0.25, 0, 0.25, 0.125),
        (1, 1, 0, 0, 1, 0, 0, 0),
        (1, 0, 0, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_ratio_is_zero_when_debts_sum_to_zero_within_rounding_error(spark):
    loans = create_local_df(
        spark, [(0.1, 5.0), (0.2, 0.0), (-0.3, 0.0)], "debt double, overdue double"
    )
    assert loans.agg(rollup.ratio_of_totals("overdue", "debt")).first()[0] == 0


def test_saved_vocabulary_determines_columns_but_not_loan_type_count(tables):
    vocabulary = build_feature_table(tables[TRAIN_TABLE], tables).shares
    car_vocabulary = [entry for entry in vocabulary if entry.category == "car"]
    features_df = build_feature_table(tables[TRAIN_TABLE], tables, car_vocabulary).rows
    assert "bureau_credit_type_home" not in features_df.columns
    assert features_df.where("sk_id_curr = 1").first().bureau_loan_types == 2


def test_new_columns_become_features_by_type_with_sanitized_names(tables):
    tables["bureau"] = tables["bureau"].withColumns(
        {"fee (net.)": lit(2), "loan": lit("count"), "loan_types": lit(7.0)}
    )
    applications = tables[TRAIN_TABLE].withColumn("desk no.", lit(None).cast("int"))
    row = (
        build_feature_table(applications, tables)
        .rows.where("sk_id_curr = 1")
        .first()
        .asDict()
    )
    assert all(re.fullmatch(r"\w+", name, re.ASCII) for name in row)
    assert (row["deskno"], row["bureau_feenet"]) == (None, 2)
    assert (row["bureau_loan_count"], row["bureau_loan_types"]) == (4, 2)
    assert sorted(
        v for name, v in row.items() if re.match("bureau_loan_.+_", name)
    ) == [1, 7]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_table_is_scanned_and_shuffled_once_and_only_if_needed(
    spark, sample_dir, capsys
):
    features_df = build_training_features(spark, sample_dir).rows
    features_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("Exchange") == 6

    features_df.select("sk_id_curr", "pos_sk_dpd").explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 2
        and "struct<sk_id_curr:bigint,sk_dpd:bigint>" in plan
    )


def test_balance_batch_merge_is_idempotent_and_atomic(spark, tmp_path):
    def create_batch(pos_rows, card_rows):
        return {
            "pos_cash_balance": create_local_df(
                spark, pos_rows, "sk_id_curr long, sk_dpd long"
            ),
            "credit_card_balance": create_local_df(
                spark, card_rows, "sk_id_curr long, owed double"
            ),
        }

    feature_store = BalanceFeatures(spark, str(tmp_path))
    feature_store.merge(
        create_batch([(1, 2), (1, None), (2, 5)], [(1, float("nan"))]), "2025-02"
    )
    initial_rows = sorted(feature_store.read().collect())
    march_batch = create_batch([(1, 10), (1, 0)], [(3, 7.0)])

    cards_df = march_batch["credit_card_balance"].repartition(2)
    failing_df = cards_df.withColumn(
        "owed", expr("IF(owed > 0, raise_error('stop'), owed)")
    )
    with pytest.raises(Exception, match="stop"):
        feature_store.merge(
            {**march_batch, "credit_card_balance": failing_df}, "2025-03"
        )
    assert sorted(feature_store.read().collect()) == initial_rows

    assert feature_store.merge(march_batch, "2025-03")
    assert not feature_store.merge(march_batch, "2025-03")
    assert sorted(feature_store.read().collect()) == [
        (1, "updated", 4, 1, 4.0, 0.0),
        (2, "unchanged", 1, 0, 5.0, 0.0),
        (3, "inserted", 0, 1, 0.0, 7.0),
    ]
