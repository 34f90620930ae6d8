"""Ingestion and schema inference for raw application files from the branches."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.ingestion import FILES_TABLE, ingest_applications
from creditloom.runtime import new_scratch_path
from creditloom.sources.deliveries import infer_schemas
from creditloom.sources.tables import read_table


def ingest_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all files into typed records and quarantine invalid lines with a reason."""
    files = read_table(spark, data_dir, FILES_TABLE)
    return ingest_applications(files, new_scratch_path(spark, "ingestion")).drop(
        "exported_at"
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from its values to detect schema drift."""
    return infer_schemas(read_table(spark, data_dir, FILES_TABLE), "file_id")
