"""Maintain the latest record per applicant from late, duplicate or corrected application files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from creditloom.domain import APPLICANT_KEY
from creditloom.plans import ingestion
from creditloom.runtime import cached
from creditloom.sources.keyed_table import KeyedTable
from creditloom.streaming.job import StreamJob

# Keep the latest export, breaking ties by the highest file ID and then line number.
_DEDUP_ORDER_COLUMNS = ("exported_at", "file_id", "line_no")


def quarantine_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/{ingestion.QUARANTINE_TABLE}", ["file_id", "line_no"]
    )


def application_upsert(files: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts valid lines from incoming files and quarantines invalid ones.

    The target table deduplicates rows by export time, so the stream is stateless and the result is
    unaffected by out-of-order or duplicate files.
    """
    spark = files.sparkSession
    applicants = KeyedTable(
        spark,
        f"{output_dir}/{ingestion.APPLICATIONS_TABLE}",
        [APPLICANT_KEY],
        _DEDUP_ORDER_COLUMNS,
    )
    quarantine = quarantine_table(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(ingestion.parse_applications(batch_df)) as lines:
            quarantine.upsert(
                ingestion.select_invalid_lines(lines).distinct(), str(batch_id)
            )
            applicants.upsert(
                _get_latest_records(ingestion.select_valid_lines(lines)), str(batch_id)
            )

    return StreamJob(files, output_dir, upsert_batch, applicants.read)


def _get_latest_records(lines: DataFrame) -> DataFrame:
    payload = struct(*[column for column in lines.columns if column != APPLICANT_KEY])
    latest = max_by(payload, struct(*_DEDUP_ORDER_COLUMNS)).alias("latest")
    return lines.groupBy(APPLICANT_KEY).agg(latest).select(APPLICANT_KEY, "latest.*")
