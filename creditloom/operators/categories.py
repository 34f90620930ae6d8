"""Categorical features: vocabulary fitting, feature naming and unseen category detection."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    when,
)

from creditloom.functions import names, sql
from creditloom.operators.columns import CATEGORICAL, columns_of_kind, replace_columns
from creditloom.operators.ordering import number_rows
from creditloom.operators.reshape import melt_strings, lookup_name, union_with_tag
from creditloom.runtime import collect_bounded

MISSING = "MISSING"

# Every category becomes a column, so a vocabulary has to fit in a schema. The Spark config key
# overrides the default limit.
MAX_CATEGORIES = 10_000
MAX_CATEGORIES_SETTING = "spark.creditloom.maxCategories"


class Category(NamedTuple):
    """A distinct value of a string column and the name of the feature derived from it."""

    table_name: str
    column_name: str
    category: str
    raw_name: str
    feature: str

    @property
    def condition(self) -> str:
        """A null-safe SQL equality predicate for this category. Never evaluates to null."""
        return f"{sql.identifier(self.column_name)} <=> {sql.string(self.category)}"


CATEGORY_SCHEMA = ", ".join(f"{field} string" for field in Category._fields)


def impute_constant(
    df: DataFrame, columns: Iterable[str], value: str = MISSING
) -> DataFrame:
    """Replace nulls in the given string columns with a constant category."""
    return replace_columns(
        df, {c: f"coalesce({sql.identifier(c)}, {sql.string(value)})" for c in columns}
    )


def impute_missing_categories(df: DataFrame) -> DataFrame:
    return impute_constant(df, columns_of_kind(df, CATEGORICAL))


def melt_categories(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot all string columns into ``(*keep, column_name, category)`` rows."""
    long_df = melt_strings(df, columns_of_kind(df, CATEGORICAL), keep)
    return long_df.select(*keep, "column_name", col("value").alias("category"))


def category_values(
    tables: Mapping[str, DataFrame], prefixes: Mapping[str, str]
) -> DataFrame:
    """Return the distinct non-null values of all string columns with their raw feature names."""

    def get_distinct_values(table_name: str) -> DataFrame:
        columns = columns_of_kind(tables[table_name], CATEGORICAL)
        long_df = melt_strings(tables[table_name], columns).select("column_no", "value")
        distinct_df = long_df.dropna().distinct()
        column_name = lookup_name("column_no", columns)
        value = col("value")
        # Unlike concat, concat_ws never returns null. A join on a nullable name would push down
        # its null check, evaluating the whole name expression for every cell of the table.
        base_name = concat_ws("", lit(prefixes.get(table_name, "")), column_name)
        return distinct_df.select(
            column_name.alias("column_name"),
            value.alias("category"),
            concat_ws("_", base_name, value).alias("raw_name"),
            concat_ws("/", lit(table_name), column_name, value).alias("origin"),
        )

    return union_with_tag(
        {table_name: get_distinct_values(table_name) for table_name in tables}
    )


def fit_vocabulary(
    values_df: DataFrame, reserved: Iterable[str] = ()
) -> tuple[Category, ...]:
    """Assign safe column names to :func:`category_values`, in code point order per column."""
    limit = int(
        values_df.sparkSession.conf.get(MAX_CATEGORIES_SETTING, str(MAX_CATEGORIES))
    )
    description = f"category values to turn into columns; see {MAX_CATEGORIES_SETTING}"
    rows = sorted(collect_bounded(values_df, limit, description))
    features = names.make_safe_names(
        {row.origin: row.raw_name for row in rows}, reserved
    )
    return tuple(Category(*fields, features[origin]) for *fields, origin in rows)


def build_name_catalog(values_df: DataFrame) -> DataFrame:
    """Report the names that :func:`fit_vocabulary` assigns, with no limit on vocabulary size."""
    clean_name = col("clean_name")
    origin = col("origin")
    candidates_df = values_df.withColumn(
        "clean_name", names.clean_name_column(col("raw_name"))
    ).select(
        "*",
        lower(clean_name).alias("folded_name"),
        names.collision_priority_column(clean_name, col("raw_name"), origin).alias(
            "claim"
        ),
    )
    collisions_df = candidates_df.groupBy("folded_name").agg(
        (count("*") > 1).alias("clashes"), F.min("claim").alias("first_claim")
    )
    final_name = when(col("claim") == col("first_claim"), clean_name).otherwise(
        names.suffixed_name_column(clean_name, origin)
    )
    return candidates_df.join(collisions_df, "folded_name").select(
        "table_name",
        "column_name",
        "category",
        "raw_name",
        "clean_name",
        "clashes",
        final_name.alias("final_name"),
    )


def one_hot_long(train_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """One-hot encode ``new_df`` in long format: a 0/1 ``indicator`` per row and training category.

    The vocabulary is never collected, so it can be any size. Column name is a low-cardinality join
    key, so rows are salted by ``key`` and the vocabulary is replicated for each salt to avoid skew.
    """
    known_df = melt_categories(impute_missing_categories(train_df)).distinct()
    vocab_df = number_rows(known_df, ["column_name"], ["category"], "category_no")
    num_salts = int(new_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vocab_df = vocab_df.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    long_df = melt_categories(
        impute_missing_categories(new_df), [key]
    ).withColumnRenamed("category", "held")
    long_df = long_df.withColumn("salt", pmod(F.hash(key), lit(num_salts)))
    return long_df.join(vocab_df, ["column_name", "salt"]).selectExpr(
        key,
        "column_name",
        "category",
        "INT(category_no) AS category_no",
        "INT(category = held) AS indicator",
    )


def unseen_categories(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the count and share of ``new_df`` categories absent from ``train_df``, per column."""
    join_keys = ["column_name", "category"]
    known_df = melt_categories(impute_missing_categories(train_df)).distinct()
    long_df = melt_categories(impute_missing_categories(new_df))
    counts_df = long_df.groupBy(*join_keys).agg(count("*").alias("applicants"))
    total_rows = new_df.select(count("*")).scalar()
    return counts_df.join(known_df, join_keys, "left_anti").withColumn(
        "share", col("applicants") / total_rows
    )
