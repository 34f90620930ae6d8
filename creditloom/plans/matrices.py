"""Build model matrices from the feature table: split, preprocess, select features and export."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.domain import APPLICANT_KEY, LABEL, TRAIN_TABLE
from creditloom.functions import sql
from creditloom.functions.names import clean_name
from creditloom.models.matrix import Matrix
from creditloom.operators.categories import Category
from creditloom.operators.columns import CATEGORICAL, columns_of_kind, project
from creditloom.operators.preparation import Preparation
from creditloom.operators.splits import SPLIT, TRAIN, stratified_split
from creditloom.plans.applications import get_numeric_columns
from creditloom.plans.features import FeatureTable
from creditloom.runtime import materialize
from creditloom.sources.tables import write_csv_table

MATRIX_TABLE = "matrix"
NON_FEATURES = (APPLICANT_KEY, LABEL, SPLIT)


@dataclass(frozen=True)
class PreparedTable:
    """A preprocessed table and the fitted preprocessing that produced it."""

    rows: DataFrame
    preparation: Preparation

    def lay_out(self) -> Matrix:
        return Matrix.lay_out(
            self.rows, APPLICANT_KEY, LABEL, self.preparation.features
        )


def prepare_features(
    df: DataFrame, train_df: DataFrame, keep: Sequence[str]
) -> PreparedTable:
    """Fit preprocessing on ``train_df`` and transform ``df``. All but ``keep`` become features."""
    preparation = Preparation.fit(train_df, TRAIN_TABLE, exclude=keep)
    return PreparedTable(preparation.transform(df, keep), preparation)


def prepare_matrix(features_df: DataFrame) -> PreparedTable:
    """Split 70/15/15 and preprocess all rows, fitting on the training split only.

    ``features_df`` is scanned several times, so pass a materialized table rather than a lazy join.
    """
    split_df = stratified_split(features_df, APPLICANT_KEY, LABEL)
    return prepare_features(split_df, split_df.where(col(SPLIT) == TRAIN), NON_FEATURES)


def export_matrices(matrix_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the matrix as CSV partitioned by split, then read it back and return it."""
    return write_csv_table(matrix_df, output_dir, MATRIX_TABLE, partition_by=[SPLIT])


def _resolve_source_columns(
    feature_names: Iterable[str],
    available_cols: Iterable[str],
    categories: Iterable[Category],
) -> dict[str, str]:
    """Map features to source columns. If cleaned names collide, use the raw name that sorts first."""
    sorted_categories = sorted(
        categories, key=lambda category: category.raw_name, reverse=True
    )
    column_lookup = {
        clean_name(category.raw_name): category.feature
        for category in sorted_categories
    }
    column_lookup |= {name: name for name in available_cols}
    return {
        name: column_lookup[name] for name in feature_names if name in column_lookup
    }


def materialize_feature_inputs(
    table: FeatureTable, feature_names: Sequence[str]
) -> DataFrame:
    """Materialize only the source columns of the requested features. Unused rollups are pruned."""
    numeric_cols = _resolve_source_columns(
        feature_names, get_numeric_columns(table.rows), table.shares
    ).values()
    categorical_cols = [
        column
        for column in columns_of_kind(table.rows, CATEGORICAL)
        if any(name.startswith(f"{column}_") for name in feature_names)
    ]
    required_cols = dict.fromkeys(
        [APPLICANT_KEY, LABEL, *numeric_cols, *categorical_cols]
    )
    return materialize(project(table.rows, list(required_cols)), "features")


def align_features(
    prepared: PreparedTable,
    share_categories: Sequence[Category],
    feature_names: Sequence[str],
) -> DataFrame:
    """Select exactly the requested features, in order, filling any not seen in training with 0."""
    fitted_features = prepared.preparation.features
    source_cols = _resolve_source_columns(
        feature_names,
        fitted_features,
        [*share_categories, *prepared.preparation.indicators],
    )
    feature_exprs = {
        name: sql.identifier(source_cols[name]) if name in source_cols else "0D"
        for name in feature_names
    }
    return prepared.rows.selectExpr(
        *[column for column in prepared.rows.columns if column not in fitted_features],
        *[f"{expr} AS {sql.identifier(name)}" for name, expr in feature_exprs.items()],
    )


def build_matrix(table: FeatureTable, feature_names: Sequence[str]) -> Matrix:
    """Build the split and preprocessed matrix for the given features, ready for model fitting."""
    prepared = prepare_matrix(materialize_feature_inputs(table, feature_names))
    return Matrix.lay_out(
        align_features(prepared, table.shares, feature_names),
        APPLICANT_KEY,
        LABEL,
        feature_names,
    )


def export_upload(
    train_table: FeatureTable,
    scoring_table: FeatureTable,
    feature_names: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Fit preprocessing on all training rows and write new applicants as a CSV matrix for scoring."""
    preparation = Preparation.fit(
        materialize_feature_inputs(train_table, feature_names),
        TRAIN_TABLE,
        exclude=(APPLICANT_KEY, LABEL),
    )
    prepared = PreparedTable(
        preparation.transform(scoring_table.rows, [APPLICANT_KEY]), preparation
    )
    return write_csv_table(
        align_features(prepared, train_table.shares, feature_names),
        output_dir,
        "upload",
    )
