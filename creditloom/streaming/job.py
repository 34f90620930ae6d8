"""Shared helpers for checkpointed streaming jobs that write each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write its micro-batches and read the output.

    On restart, Spark resumes from the checkpoint in ``output_dir`` and may replay the last
    batch with the same batch ID, so ``store_batch`` must be idempotent.
    """

    stream: DataFrame
    output_dir: str
    store_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._writer().trigger(processingTime=interval).start()

    def run_once(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self._writer().trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self) -> DataFrame:
        """Call :meth:`run_once` and return the stored result."""
        self.run_once()
        return self.read()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )
        return writer.option("checkpointLocation", f"{self.output_dir}/_checkpoint")


def upsert_changes(table: KeyedTable, updates_df: DataFrame, batch_id: int) -> None:
    """Upsert the rows updated by one micro-batch of a streaming aggregation."""
    if not table.upsert(updates_df, str(batch_id)):
        # The batch was already written, but Spark only commits its state if the batch is consumed.
        updates_df.write.format("noop").mode("append").save()


def build_upsert_job(
    aggregated_df: DataFrame, key: str, output_dir: str, table_name: str
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregation into a table.

    There is no watermark: late rows are always included, and the state holds one row per key.
    """
    table = KeyedTable(aggregated_df.sparkSession, f"{output_dir}/{table_name}", [key])
    return StreamJob(
        aggregated_df,
        output_dir,
        lambda batch_df, batch_id: upsert_changes(table, batch_df, batch_id),
        table.read,
    )
