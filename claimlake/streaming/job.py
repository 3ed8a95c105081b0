"""Base class and shared settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlake.workspace import session_settings

# State is unbounded without a watermark, so keep it in RocksDB rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that checkpoints progress and state in ``folder``; a new job on that folder resumes from it.

    Spark replays a micro-batch if the query stopped before committing it, so :meth:`store` must be
    idempotent. No job sets a watermark: late rows are never dropped, and they update previously
    written results.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``, with state managed by Spark."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with one of Spark's triggers, such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        with session_settings(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
