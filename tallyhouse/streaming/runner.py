"""Helpers for reading tables as streams and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.schemas import Source
from tallyhouse.sources.scratch import temporary_pins

# Caps the micro-batch size, limiting the work lost if a job is interrupted while processing a backlog.
MAX_FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession,
    source: Source,
    path: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at or under ``path`` using the source's declared schema."""
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(source.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob pattern so the path can be a single file, which the file source otherwise rejects.
    return reader.parquet(f"{parent or '.'}/{{{name}}}", recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming job.

    Without an ``interval`` such as "1 minute", the job processes all available data and stops. Either
    way, restarting it with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def for_each_batch(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` on each micro-batch. The last batch may be replayed on restart."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_pins():
                batch_fn(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(apply_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()
