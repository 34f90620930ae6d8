"""Load the seven CSV sources into typed tables and compute reconciliation metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from creditloom.domain import ID_COLUMNS
from creditloom.functions import sql
from creditloom.operators.reshape import (
    melt,
    lookup_name,
    union_with_tag,
    summarise_columns,
)
from creditloom.sources.schemas import SOURCE_SCHEMAS
from creditloom.sources.tables import find_sources, read_sources, write_tables


def load_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    schemas: Mapping[str, StructType] = SOURCE_SCHEMAS,
    multiline: bool = True,
) -> DataFrame:
    """Overwrite one Parquet table per CSV source and return their :func:`reconciliation` metrics.

    All files and headers are validated before any table is written.
    """
    paths = find_sources(spark, input_dir, list(schemas), formats=["csv"])
    tables = write_tables(read_sources(spark, paths, schemas, multiline), output_dir)
    return union_with_tag({name: reconciliation(df) for name, df in tables.items()})


def reconciliation(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count and checksum to compare with the source.

    The checksum is the distinct count for IDs, the total length for strings and the sum of
    absolute values for other numeric columns.
    """
    dtypes = dict(df.dtypes)
    id_exprs = {name: sql.identifier(name) for name in dtypes if name in ID_COLUMNS}

    def build_agg_sql(name: str) -> str:
        column = sql.identifier(name)
        magnitude_expr = (
            f"length({column})"
            if dtypes[name] == "string"
            else f"abs(DOUBLE({column}))"
        )
        total_expr = "NULL" if name in id_exprs else f"sum({magnitude_expr})"
        return f"'{dtypes[name]}', count(*), count(*) - count({column}), DOUBLE({total_expr})"

    schema = "data_type string, row_count long, missing_count long, total double"
    summary_df = summarise_columns(df, df.columns, build_agg_sql, schema)
    distinct_ids_df = (
        melt(df, id_exprs, "BIGINT").select("column_no", "value").dropna().distinct()
    )
    id_counts_df = distinct_ids_df.groupBy(
        lookup_name("column_no", list(id_exprs)).alias("column_name")
    ).count()
    return summary_df.join(id_counts_df, "column_name", "left").select(
        *summary_df.columns[:-1], coalesce("total", "count", lit(0.0)).alias("checksum")
    )
