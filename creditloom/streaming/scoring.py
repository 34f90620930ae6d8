"""Score uploaded feature matrices with the saved forest as they arrive.

The CSV jobs stream the paths of new files and parse each file using its own header. Files and
records that cannot be scored are quarantined and never fail the stream.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, when

from creditloom.domain import ROW_ID, UPLOAD_ID
from creditloom.plans import scoring
from creditloom.plans.scoring import STATUS_SCORED, PREDICTIONS_TABLE
from creditloom.runtime import cached
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.streams import read_path_stream
from creditloom.sources.tables import read_table, table_path
from creditloom.streaming.job import StreamJob, build_upsert_job

SCORES_TABLE = "scores"

_DAY, _DAILY = "upload_day", "daily_verdicts"


@dataclass(frozen=True)
class Landing:
    """An input directory for incoming CSV feature matrices."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None


def score_arriving_files(
    landing: Landing, model_dir: str, output_dir: str
) -> StreamJob:
    """Build a job that appends predictions keyed by file and applicant number.

    Input files only need the saved feature columns.
    """

    def write_results(records: DataFrame, batch_id: int) -> None:
        _write_batch_partition(
            scoring.split_scored_and_quarantined(records), output_dir, batch_id
        )

    def read_results() -> DataFrame:
        return read_table(landing.spark, output_dir, PREDICTIONS_TABLE).drop("batch")

    return _build_file_scoring_job(
        landing, model_dir, {}, output_dir, write_results, read_results
    )


def score_arrivals(landing: Landing, model_dir: str, output_dir: str) -> StreamJob:
    """Build a job that appends scores keyed by ``row_id`` and ``upload_id``.

    Records missing either ID are also quarantined.
    """

    def write_results(records: DataFrame, batch_id: int) -> None:
        is_missing_id = expr(
            f"status = '{STATUS_SCORED}' AND ({ROW_ID} IS NULL OR {UPLOAD_ID} IS NULL)"
        )
        records = records.withColumn(
            "status", when(is_missing_id, "no_id").otherwise(col("status"))
        )
        tables = scoring.split_scored_and_quarantined(records)
        tables[SCORES_TABLE] = tables.pop(PREDICTIONS_TABLE).select(
            ROW_ID, UPLOAD_ID, "probability", "predicted"
        )
        _write_batch_partition(tables, output_dir, batch_id)

    def read_results() -> DataFrame:
        return read_table(landing.spark, output_dir, SCORES_TABLE).drop("batch")

    id_columns = dict.fromkeys([ROW_ID, UPLOAD_ID], "bigint")
    return _build_file_scoring_job(
        landing, model_dir, id_columns, output_dir, write_results, read_results
    )


def daily_file_verdicts(landing: Landing, model_dir: str, output_dir: str) -> StreamJob:
    """Build the CSV variant of :func:`daily_verdicts`, merging each batch into the stored totals."""
    table = KeyedTable(landing.spark, f"{output_dir}/{_DAILY}", [_DAY], buckets=1)

    def write_results(records: DataFrame, batch_id: int) -> None:
        daily_df = _aggregate_by_day(
            records.withColumn("usable", col("status") == STATUS_SCORED)
        )
        if table.exists():
            weighted_mean = expr(
                "try_divide(sum(mean_probability * scored), sum(scored))"
            )
            sums = [
                F.sum(name).alias(name) for name in ("scored", "unusable", "warnings")
            ]
            combined_df = daily_df.unionByName(table.read(among=daily_df.select(_DAY)))
            daily_df = combined_df.groupBy(_DAY).agg(
                *sums, weighted_mean.alias("mean_probability")
            )
        table.upsert(daily_df, str(batch_id))

    extra_columns = {"uploaded_at": "timestamp_ntz"}
    return _build_file_scoring_job(
        landing, model_dir, extra_columns, output_dir, write_results, table.read
    )


def daily_verdicts(uploads: DataFrame, model_dir: str, output_dir: str) -> StreamJob:
    """Build a job that counts scored, unusable and predicted-default rows per upload date.

    Late rows count toward their original upload date.
    """
    forest = scoring.load_saved_forest(uploads.sparkSession, model_dir)
    daily_df = _aggregate_by_day(
        scoring.score_with_forest(uploads, forest, ["uploaded_at"])
    )
    return build_upsert_job(daily_df, _DAY, output_dir, _DAILY)


def _aggregate_by_day(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy(col("uploaded_at").cast("date").alias(_DAY)).agg(
        count_if("usable").alias("scored"),
        count_if(~col("usable")).alias("unusable"),
        count_if(col("predicted") == 1).alias("warnings"),
        avg("probability").alias("mean_probability"),
    )


def _build_file_scoring_job(
    landing: Landing,
    model_dir: str,
    extra_columns: Mapping[str, str],
    output_dir: str,
    write_results: Callable[[DataFrame, int], None],
    read_results: Callable[[], DataFrame],
) -> StreamJob:
    forest = scoring.load_saved_forest(landing.spark, model_dir)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: the stream limits the number of files per batch.
        if paths := [row.path for row in batch_df.collect()]:
            records = scoring.score_files(
                landing.spark, forest, landing.folder, paths, extra_columns
            )
            with cached(records):
                write_results(records, batch_id)

    path_stream = read_path_stream(
        landing.spark, landing.folder, landing.files_per_batch
    )
    return StreamJob(path_stream, output_dir, store_batch, read_results)


def _write_batch_partition(
    tables: Mapping[str, DataFrame], output_dir: str, batch_id: int
) -> None:
    # Each batch overwrites its own partition of each table, so replays add no duplicates.
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(
            f"{table_path(output_dir, name)}/batch={batch_id}"
        )
