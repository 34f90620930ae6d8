import pytest

from creditloom.errors import TooLargeError
from creditloom.operators import categories
from creditloom.operators.preparation import fit_indicators
from creditloom.runtime import create_local_df


@pytest.mark.usefixtures("as_on_a_cluster")
def test_long_form_encoding_is_not_limited_by_max_categories(spark):
    num_categories = categories.MAX_CATEGORIES + 50
    train_df = spark.range(num_categories).selectExpr(
        "format_string('firm %05d', id) AS employer"
    )
    holdout_rows = [(1, "firm 10042"), (2, "unseen"), (3, None)]
    holdout_df = create_local_df(spark, holdout_rows, "id int, employer string")
    encoded = categories.one_hot_long(train_df, holdout_df, "id").toPandas()
    assert len(encoded) == 3 * num_categories
    assert (encoded.category_no == encoded.category.str[5:].astype(int) + 1).all()
    assert encoded[encoded.indicator == 1].values.tolist() == [
        [1, "employer", "firm 10042", 10043, 1]
    ]


def test_category_column_limit_is_configurable(spark):
    train_df = spark.range(4).selectExpr("STRING(id) AS employer")
    assert len(fit_indicators(train_df, "train")) == 4
    spark.conf.set(categories.MAX_CATEGORIES_SETTING, 3)
    try:
        with pytest.raises(TooLargeError, match=categories.MAX_CATEGORIES_SETTING):
            fit_indicators(train_df, "train")
    finally:
        spark.conf.unset(categories.MAX_CATEGORIES_SETTING)
