"""Structured Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from creditloom.sources.csv_records import MAX_FILES
from creditloom.sources.tables import table_path

# Process large backlogs in micro-batches of this size so an interruption loses at most one batch.
_BYTES_PER_BATCH = 1 << 40

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _create_stream_reader(
    spark: SparkSession, schema: StructType, max_files: int | None
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**rate_limit)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(path)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a named table."""
    # Use a glob pattern so the path works for both a single file and a directory.
    return read_parquet_stream(
        spark, table_path(data_dir, f"{{{name}}}"), schema, files_per_batch
    )


def read_path_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file under a directory, recursively, without reading content."""
    max_files = min(files_per_batch or MAX_FILES, MAX_FILES)
    reader = _create_stream_reader(
        spark, StructType.fromDDL(_BINARY_FILE_SCHEMA), max_files
    ).format("binaryFile")
    return reader.load(input_dir, recursiveFileLookup=True).select("path")
