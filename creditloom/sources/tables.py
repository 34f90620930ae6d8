"""Read and write tables stored as ``<name>.parquet`` or ``<name>.csv`` files or directories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.errors import MissingInputError
from creditloom.operators.columns import require_columns
from creditloom.runtime import parallel_map
from creditloom.sources import folders
from creditloom.sources.csv_files import csv_scan, csv_sink, read_written_csv
from creditloom.sources.schemas import SOURCE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return dict(
        zip(
            names,
            parallel_map(spark, lambda name: read_table(spark, data_dir, name), names),
        )
    )


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    path = table_path(output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table like :func:`write_table`, but as CSV files with a header."""
    path = f"{output_dir}/{name}.csv"
    csv_sink(df, path, partition_by, mode="overwrite")
    return read_written_csv(df.sparkSession, path, df.schema)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    written_dfs = parallel_map(
        spark, lambda name: write_table(tables[name], output_dir, name), tables
    )
    return dict(zip(tables, written_dfs))


def find_sources(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    formats: Sequence[str] = ("parquet", "csv"),
) -> dict[str, str]:
    """Return each source's path in the first available format, ignoring file name case."""
    entries = {entry.lower(): entry for entry in folders.list_names(spark, data_dir)}
    paths = {}
    for name in names:
        candidates = [f"{name}.{extension}" for extension in formats]
        matched_name = next(
            (entries[entry] for entry in candidates if entry in entries), None
        )
        if matched_name is None:
            raise MissingInputError(f"{data_dir} has no {' or '.join(candidates)}")
        paths[name] = f"{data_dir}/{matched_name}"
    return paths


def read_sources(
    spark: SparkSession,
    paths: Mapping[str, str],
    schemas: Mapping[str, StructType] = SOURCE_SCHEMAS,
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Read sources with lowercase column names, raising if a declared column is missing."""

    def read_source(name: str) -> DataFrame:
        path = paths[name]
        if path.lower().endswith(".csv"):
            df = csv_scan(spark, path, schemas[name], line_breaks=multiline)
        else:
            df = spark.read.parquet(path)
        df = df.toDF(*[column.lower() for column in df.columns])
        require_columns(df.columns, schemas[name].names, path)
        return df

    return dict(zip(paths, parallel_map(spark, read_source, paths)))
