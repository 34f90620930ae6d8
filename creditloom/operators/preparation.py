"""Imputation, scaling and encoding, fitted on training data and applied unchanged to other data."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from creditloom.functions import sql
from creditloom.operators import categories
from creditloom.operators.categories import Category
from creditloom.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    columns_of_kind,
    complete_columns,
    project,
    require_columns,
    replace_columns,
    select_by_type,
)
from creditloom.operators.profile import approx_quartiles, compute_moments
from creditloom.operators.quantiles import exact_quantiles
from creditloom.runtime import run_concurrently


class Scaling(NamedTuple):
    """Fitted statistics for one numeric column. Mean and scale describe it after imputation."""

    feature: str
    missing_count: int
    median_value: float
    mean_value: float
    scale: float


SCALING_SCHEMA = "feature string, missing_count bigint, median_value double, mean_value double, scale double"


def fit_scalings(
    train_df: DataFrame, columns: Sequence[str], non_null_cols: Collection[str] = ()
) -> tuple[Scaling, ...]:
    """Compute exact medians, plus means and population standard deviations after median imputation.

    ``non_null_cols`` never need imputation, so their mean replaces the more expensive median.
    """
    summaries = compute_moments(train_df, columns).collect()
    medians = {row.column_name: [row.mean_value] for row in summaries}
    nullable_summaries = [
        row for row in summaries if row.column_name not in non_null_cols
    ]
    medians |= exact_quantiles(train_df, nullable_summaries, [0.5])
    scalings = {
        row.column_name: _build_scaling(row, *medians[row.column_name])
        for row in summaries
    }
    return tuple(scalings[column] for column in columns)


def _build_scaling(summary: Row, median: float | None) -> Scaling:
    """Merge the moments of the observed and imputed values, which avoids another scan."""
    name = summary.column_name
    value_count = summary.value_count
    missing_count = summary.missing_count
    if median is None:
        return Scaling(name, missing_count, 0.0, 0.0, 1.0)
    if not summary.stddev:
        return Scaling(name, missing_count, median, median, 1.0)
    row_count = value_count + missing_count
    delta = median - summary.mean_value
    within_stddev = summary.stddev * math.sqrt((value_count - 1) / row_count)
    between_stddev = delta * math.sqrt(value_count * missing_count) / row_count
    mean = summary.mean_value + delta * missing_count / row_count
    return Scaling(
        name, missing_count, median, mean, math.hypot(within_stddev, between_stddev)
    )


def approx_medians(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count and approximate median (0 if all null) in one scan."""
    return approx_quartiles(train_df, columns).selectExpr(
        "column_name", "value_count AS train_values", "coalesce(q50, 0D) AS fill_value"
    )


def impute(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Cast the given columns to double and fill their missing values."""
    return replace_columns(
        df,
        {
            c: f"coalesce({sql.number(c)}, {sql.double(v)})"
            for c, v in fill_values.items()
        },
    )


def impute_median(df: DataFrame, scalings: Sequence[Scaling]) -> DataFrame:
    return impute(df, {scaling.feature: scaling.median_value for scaling in scalings})


def standardize(df: DataFrame, scalings: Sequence[Scaling]) -> DataFrame:
    """Impute each column with its median, subtract its mean and divide by its scale."""
    scaled_exprs = {
        feature: f"({sql.identifier(feature)} - {sql.double(mean)}) / {sql.double(scale)}"
        for feature, _, _, mean, scale in scalings
    }
    return replace_columns(impute_median(df, scalings), scaled_exprs)


def fit_indicators(
    train_df: DataFrame, table_name: str, reserved: Sequence[str] = ()
) -> tuple[Category, ...]:
    """Fit the vocabulary of all string columns, treating missing values as their own category."""
    categorical_df = categories.impute_missing_categories(
        select_by_type(train_df, CATEGORICAL)
    )
    values = categories.category_values({table_name: categorical_df}, prefixes={})
    return categories.fit_vocabulary(values, reserved=[*train_df.columns, *reserved])


def one_hot(df: DataFrame, indicators: Sequence[Category]) -> DataFrame:
    """Add a 0/1 indicator column per category. Unseen values are encoded as all zeros."""
    imputed_df = categories.impute_constant(
        df, {category.column_name for category in indicators}
    )
    return imputed_df.selectExpr(
        "*",
        *[f"DOUBLE({c.condition}) AS {sql.identifier(c.feature)}" for c in indicators],
    )


@dataclass(frozen=True)
class Preparation:
    """Transforms a feature table into a model matrix: scaled numeric features, then indicators."""

    scalings: tuple[Scaling, ...]
    indicators: tuple[Category, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, table_name: str, exclude: Sequence[str]
    ) -> "Preparation":
        """Fit on all numeric, boolean and string columns of ``train_df`` not in ``exclude``."""
        input_df = project(train_df, drop=exclude)
        numeric_cols = columns_of_kind(input_df, NUMERIC)
        return cls(
            *run_concurrently(
                train_df.sparkSession,
                lambda: fit_scalings(
                    input_df, numeric_cols, complete_columns(input_df)
                ),
                lambda: fit_indicators(input_df, table_name, reserved=exclude),
            )
        )

    @property
    def features(self) -> list[str]:
        return [item.feature for item in (*self.scalings, *self.indicators)]

    @property
    def inputs(self) -> list[str]:
        numeric_cols = [scaling.feature for scaling in self.scalings]
        return [
            *numeric_cols,
            *dict.fromkeys(category.column_name for category in self.indicators),
        ]

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns unchanged, then features computed independently per row."""
        require_columns(df.columns, self.inputs, "the table to prepare")
        scaled_df = standardize(project(df, [*keep, *self.inputs]), self.scalings)
        return project(one_hot(scaled_df, self.indicators), [*keep, *self.features])
