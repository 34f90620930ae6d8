import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.errors import MissingColumnError, TooLargeError
from creditloom.functions import scalar, sql
from creditloom.functions.names import clean_name, make_safe_names
from creditloom.operators import categories, columns
from creditloom.queries.features import feature_name_catalog, build_training_features
from creditloom.runtime import create_local_df
from tests import lender

NAN, INF = float("nan"), float("inf")


def test_projection_keeps_order_and_rejects_unknown_names(spark):
    df = create_local_df(
        spark, [(1, "x", True)], "`a.b` int, text string, flag boolean"
    )
    assert columns.project(df, ["flag", "a.b"]).collect() == [(True, 1)]
    assert columns.project(df, drop=["text"]).columns == ["a.b", "flag"]
    assert columns.select_by_type(df, columns.NUMERIC).columns == ["a.b", "flag"]
    with pytest.raises(MissingColumnError, match="absent"):
        columns.project(df, drop=["absent"])


def test_nulls_do_not_match_sentinel(spark):
    df = create_local_df(spark, [(365243,), (-730,), (None,)], "days long")
    assert columns.filter_by_sentinel(df, "days", 365243).count() == 1
    assert columns.filter_by_sentinel(df, "days", 365243, match=False).count() == 2
    flagged_df = columns.add_sentinel_flag(df, "days", 365243, "flag")
    cleaned_df = columns.sentinel_to_null(flagged_df, "days", 365243)
    assert cleaned_df.collect() == [(None, True), (-730, False), (None, False)]


def test_arithmetic_never_yields_nan_or_infinity(spark):
    rows = [(6.0, 3.0), (1.0, 0.0), (NAN, 1.0), (None, 1.0), (1e308, 1e-9), (-INF, 1.0)]
    result_df = create_local_df(spark, rows, "a double, b double").select(
        scalar.safe_divide("a", "b"),
        scalar.exceeds("a", "b"),
        scalar.finite_or_zero("a"),
    )
    assert result_df.collect() == [
        (2.0, True, 6.0),
        (None, True, 1.0),
        (None, False, 0.0),
        (None, False, 0.0),
        (None, True, 1e308),
        (None, False, 0.0),
    ]


def test_sql_literals_round_trip_exactly(spark):
    numbers = [0.1, -1e-300, 5e-324, 1.7976931348623157e308]
    literals = [*map(sql.string, lender.EDGE_CASE_STRINGS), *map(sql.double, numbers)]
    assert list(spark.range(1).selectExpr(*literals).first()) == [
        *lender.EDGE_CASE_STRINGS,
        *numbers,
    ]


@given(st.lists(st.text("aA_ .é1", max_size=3), unique=True), st.randoms())
def test_safe_names_are_distinct_and_independent_of_order(raw_names, rng):
    names = make_safe_names({raw: raw for raw in raw_names}, reserved=["a1"])
    assert len({name.lower() for name in names.values()} - {"a1"}) == len(raw_names)
    for raw, name in names.items():
        assert re.fullmatch(r"\w+", name, re.ASCII) and name.startswith(clean_name(raw))
    rng.shuffle(raw_names)
    assert make_safe_names({raw: raw for raw in raw_names}, reserved=["a1"]) == names


def test_sanitize_names_removes_unsafe_characters(spark):
    df = spark.range(1).toDF("T_Card / misc.")
    assert columns.sanitize_names(df).columns == ["T_Cardmisc"]


def test_name_catalog_flags_collisions_and_matches_feature_names(spark, roughened_dir):
    catalog = feature_name_catalog(spark, roughened_dir).toPandas()
    assert (catalog.clean_name == catalog.raw_name.map(clean_name)).all()
    assert (
        catalog.clashes == catalog.clean_name.str.lower().duplicated(keep=False)
    ).all()
    assert (catalog.final_name == catalog.clean_name)[~catalog.clashes].all()
    assert catalog.clashes.any() and catalog.final_name.str.lower().is_unique

    employers = lender.read(roughened_dir, "application_train").organization_type
    catalog_employers = catalog.category[catalog.column_name == "organization_type"]
    assert sorted(catalog_employers) == sorted(employers.fillna("MISSING").unique())

    history = catalog[catalog.table_name != "application_train"]
    history = history.drop(columns=["clean_name", "clashes"])
    vocabulary = build_training_features(spark, roughened_dir).shares
    assert sorted(history.itertuples(index=False, name=None)) == list(vocabulary)


def test_fit_vocabulary_raises_when_category_limit_is_exceeded(spark):
    values = categories.category_values(
        {"t": spark.range(11).selectExpr("STRING(id) AS s")}, {}
    )
    spark.conf.set(categories.MAX_CATEGORIES_SETTING, 10)
    try:
        with pytest.raises(TooLargeError, match="more than 10 category values"):
            categories.fit_vocabulary(values)
    finally:
        spark.conf.unset(categories.MAX_CATEGORIES_SETTING)
