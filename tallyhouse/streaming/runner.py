"""Helpers for starting streaming queries and processing their micro-batches exactly once."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.columns import Columns, to_ddl
from tallyhouse.sources.csv_files import TEXT_CSV, CsvFormat
from tallyhouse.sources.staging import BINARY_FILE_SCHEMA, as_staged_files
from tallyhouse.tables.catalog import WriterCheckpoint


@dataclass(frozen=True)
class Inbox:
    """A streaming file source that monitors a directory and its subdirectories for new files."""

    spark: SparkSession
    source: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def stream(self, schema: Columns) -> DataFrame:
        """Read the files as a streaming DataFrame with the given schema."""
        reader = self.spark.readStream.schema(to_ddl(schema)).option(
            "recursiveFileLookup", True
        )
        # By default Spark skips files over a week older than the newest one seen, which can drop copied files.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.source, self.file_format)


def read_staged_file_stream(
    spark: SparkSession, folder: str, csv_format: CsvFormat = TEXT_CSV
) -> DataFrame:
    """Stream the CSV files arriving in a staging directory, one row per file."""
    return as_staged_files(
        Inbox(spark, folder, "binaryFile").stream(BINARY_FILE_SCHEMA),
        folder,
        csv_format,
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without ``interval``, the query processes all available data and stops, which suits scheduled runs.
    With an interval, such as ``"30 seconds"``, it runs until stopped.
    """

    progress_folder: str
    interval: str | None = None

    def configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Set this run's checkpoint location and trigger on ``writer``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.option("checkpointLocation", self.progress_folder).trigger(
            **trigger
        )

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, WriterCheckpoint], object],
        mode: str = "append",
    ) -> None:
        """Call ``write_batch`` with each micro-batch and a :class:`WriterCheckpoint` for idempotent writes.

        After a restart Spark replays the last batch with the same writer checkpoint, so tables skip it. The writer
        checkpoint includes the query ID because batch IDs restart from zero in a new checkpoint location.
        """
        query_future: Future[StreamingQuery] = Future()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            write_batch(
                batch, WriterCheckpoint(f"stream {query_future.result().id}", batch_id)
            )

        query_future.set_result(
            self.configure(df.writeStream)
            .outputMode(mode)
            .foreachBatch(process_batch)
            .start()
        )
        query_future.result().awaitTermination()
