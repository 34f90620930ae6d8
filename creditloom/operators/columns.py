"""Column selection, cleaning and renaming. None of these operations triggers a shuffle."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from creditloom.errors import MissingColumnError
from creditloom.functions import scalar, sql
from creditloom.functions.names import make_safe_names

NUMERIC = "numeric"
CATEGORICAL = "categorical"
FLOATING = "floating"

_TYPES_OF_KIND = {
    NUMERIC: (NumericType, BooleanType),
    CATEGORICAL: (StringType,),
    FLOATING: (FloatType, DoubleType),
}

_COMPLETE_METADATA_KEY = "never_missing"


def require_columns(
    available: Collection[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError`` listing any required columns missing from ``source``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(f"{source} lacks the column(s) {', '.join(missing)}")


def columns_of_kind(
    df: DataFrame, kind: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return the numeric (including boolean), categorical or floating-point column names."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_OF_KIND[kind])
        and field.name not in exclude
    ]


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns in order, excluding ``drop``. Raise on unknown column names."""
    keep = df.columns if keep is None else keep
    require_columns(df.columns, [*keep, *drop], "the table")
    return df.selectExpr(*[sql.identifier(name) for name in keep if name not in drop])


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    return project(df, columns_of_kind(df, kind))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    require_columns(df.columns, expressions, "the table")
    quoted = {name: sql.identifier(name) for name in df.columns}
    return df.selectExpr(
        *[f"{expressions.get(name, q)} AS {q}" for name, q in quoted.items()]
    )


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, preserving their types."""
    dtypes = dict(df.dtypes)
    float_cols = columns_of_kind(df, FLOATING)
    return replace_columns(
        df,
        {
            c: f"nanvl({sql.identifier(c)}, CAST(NULL AS {dtypes[c]}))"
            for c in float_cols
        },
    )


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns, preserving their types."""
    dtypes = dict(df.dtypes)
    return replace_columns(
        df,
        {c: f"coalesce({sql.identifier(c)}, CAST(0 AS {dtypes[c]}))" for c in columns},
    )


def mark_complete(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Mark columns as never missing for any input, using schema metadata that Parquet preserves."""
    metadata = {name: {_COMPLETE_METADATA_KEY: True} for name in columns}
    fields = [
        StructField(f.name, f.dataType, f.nullable, metadata.get(f.name))
        for f in df.schema
    ]
    return df.to(StructType(fields))


def complete_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if field.metadata.get(_COMPLETE_METADATA_KEY)
    }


def filter_by_sentinel(
    df: DataFrame, column: str, sentinel: int, match: bool = True
) -> DataFrame:
    """Return rows matching the sentinel or, with ``match=False``, all others, including nulls."""
    is_sentinel = col(column).eqNullSafe(sentinel)
    return df.where(is_sentinel if match else ~is_sentinel)


def add_sentinel_flag(
    df: DataFrame, column: str, sentinel: int, flag_col: str
) -> DataFrame:
    return df.withColumn(flag_col, col(column).eqNullSafe(sentinel))


def sentinel_to_null(df: DataFrame, column: str, sentinel: int) -> DataFrame:
    return df.withColumn(column, when(col(column) != sentinel, col(column)))


def add_ratio_features(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add one ratio column per ``name: (numerator, denominator)``. Undefined ratios are null."""
    return df.withColumns(
        {name: scalar.safe_divide(*operands) for name, operands in ratios.items()}
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Collection[str] = ()) -> DataFrame:
    return df.toDF(*[name if name in keep else prefix + name for name in df.columns])


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename columns to unique names containing only ASCII letters, digits and underscores."""
    safe_names = make_safe_names({name: name for name in df.columns})
    return df.toDF(*[safe_names[name] for name in df.columns])
