"""Ingest delivered application files into a typed table and quarantine invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.domain import APPLICANT_KEY
from creditloom.runtime import cached
from creditloom.sources.deliveries import parse_lines
from creditloom.sources.schemas import DELIVERED_APPLICATION
from creditloom.sources.tables import write_tables

FILES_TABLE = "application_files"
APPLICATIONS_TABLE = "applications"
QUARANTINE_TABLE = "quarantine"


def parse_applications(files_df: DataFrame) -> DataFrame:
    return parse_lines(
        files_df,
        DELIVERED_APPLICATION,
        [APPLICANT_KEY],
        ["file_id", "file_name", "exported_at"],
    )


def select_valid_lines(parsed_df: DataFrame) -> DataFrame:
    valid_df = parsed_df.where(col("reason").isNull())
    return valid_df.select(
        "file_id", "line_no", *DELIVERED_APPLICATION.names, "exported_at"
    )


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    invalid_df = parsed_df.where(col("reason").isNotNull())
    return invalid_df.select("file_id", "file_name", "line_no", "text", "reason")


def ingest_applications(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse once, overwrite the applications and quarantine tables, and return the applications."""
    with cached(parse_applications(files_df)) as parsed_df:
        outputs = {
            APPLICATIONS_TABLE: select_valid_lines(parsed_df),
            QUARANTINE_TABLE: select_invalid_lines(parsed_df),
        }
        return write_tables(outputs, output_dir)[APPLICATIONS_TABLE]
