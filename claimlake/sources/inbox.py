"""Read XML files from the inbox's lot folders as rows of ``file_path``, ``payload`` and ``delivered_at``.

Every ``.xml`` file is treated as a delivery, so in-progress uploads must use a different extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.sources import folders
from claimlake.sources.files import LISTING_SCHEMA, read_file_bytes, list_files
from claimlake.sources.folders import escape_glob
from claimlake.sources.tables import Table
from claimlake.workspace import run_with_metrics, spool

# Naming conventions that partners use for lot folders and declaration files.
LOT_FOLDERS = "lote_*"
DECLARATION_SUFFIX = ".xml"

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
BATCH_FILES_PER_CORE = 10_000


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per micro-batch; any remaining backlog is deferred to later batches."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read every XML file located directly in a lot folder, distributing large lots across multiple tasks."""
    listing, metrics = run_with_metrics(
        spool, _list_inbox_files(spark, folder), size=F.sum("size_bytes")
    )
    num_partitions = max(
        (metrics["size"] or 0) // BATCH_BYTES_PER_CORE,
        spark.sparkContext.defaultParallelism,
    )
    return _read_delivered_files(listing, folder, num_partitions)


class ArrivalJournal:
    """An append-only log of new and modified inbox files, stored at ``journal_path``."""

    def __init__(self, spark: SparkSession, inbox: str, journal_path: str):
        self._spark, self._inbox = spark, inbox
        self._journal = Table(spark, journal_path, LISTING_SCHEMA)
        self._journal.create()

    def look(self) -> ArrivalJournal:
        """Scan the inbox and append files with a new path, size or modification time to the journal."""
        listing = _list_inbox_files(self._spark, self._inbox)
        arrivals = listing.join(self._journal.read(), listing.columns, "left_anti")
        if not arrivals.isEmpty():
            arrivals.write.option("maxRecordsPerFile", BATCH_FILES_PER_CORE).parquet(
                self._journal.path, mode="append"
            )
        return self

    def watch(self, interval: str) -> StreamingQuery:
        """Poll the inbox at the given interval, such as ``"5 minutes"``, until the returned query is stopped."""
        ticks = self._spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        writer = ticks.writeStream.foreachBatch(lambda *_: self.look()).trigger(
            processingTime=interval
        )
        return writer.start(checkpointLocation=f"{self._journal.path}/_ticks")

    def stream(self) -> DataFrame:
        """Return the journaled files and their payloads as a streaming DataFrame."""
        parallelism = self._spark.sparkContext.defaultParallelism
        reader = self._spark.readStream.schema(LISTING_SCHEMA).option(
            "maxFilesPerTrigger", parallelism
        )
        return _read_delivered_files(
            reader.parquet(escape_glob(self._journal.path)), self._inbox, parallelism
        )


def _list_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    lots = folders.list_folder_names(spark, f"{escape_glob(folder)}/{LOT_FOLDERS}")
    return list_files(spark, folder, lots).where(
        F.col("file_path").endswith(DECLARATION_SUFFIX)
    )


def _read_delivered_files(
    listing: DataFrame, folder: str, num_partitions: int
) -> DataFrame:
    missing_file_error = F.raise_error(
        F.format_string("%s was removed before it was read", "file_path")
    )
    payload = F.coalesce(
        read_file_bytes(folder, F.col("file_path")), missing_file_error
    )
    repartitioned = listing.repartition(num_partitions, "file_path")
    return repartitioned.select(
        "file_path",
        payload.alias("payload"),
        F.col("modified_at").alias("delivered_at"),
    )
