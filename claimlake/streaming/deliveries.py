"""Streaming jobs that process delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.dates import add_seconds
from claimlake.operators.declarations import (
    FIELDS_WITHOUT_CONTRIBUTORS,
    read_declarations,
    explode_recordings,
)
from claimlake.operators.deliveries import DELIVERY_KEY, select_deliveries
from claimlake.operators.joins import first_per_key
from claimlake.operators.returns import with_status
from claimlake.operators.sizing import broadcast_if_small, narrowed
from claimlake.plans.ingest import ingest
from claimlake.plans.shadow import create_shadow_lake
from claimlake.sources import schemas
from claimlake.sources.extract import open_extract
from claimlake.sources.lake import Lake
from claimlake.sources.tables import BatchTable, SnapshotTable
from claimlake.streaming.job import StreamJob
from claimlake.workspace import (
    checkpoint,
    run_with_metrics,
    run_concurrently,
    new_work_path,
)

STATUSES_SCHEMA = "file_id string, recording_no int, message_id string, isrc string, status string, reason string"
SESSIONS_SCHEMA = "lot string, first_at timestamp, last_at timestamp, files bigint, total_bytes bigint"


class ContinuousIngest(StreamJob):
    """Runs the ingest stage on each micro-batch. The file index deduplicates redelivered files and replayed batches."""

    def __init__(self, lake: Lake):
        super().__init__(f"{lake.base}/streams/ingest")
        self.lake = lake
        lake.prepare()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        ingest(self.lake, batch)

    def result(self) -> DataFrame:
        return self.lake.file_index.stored().select(
            "file_id", "size_bytes", "file_state", *DELIVERY_KEY
        )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index deliveries as they arrive, deduplicated by content, and return the new index rows."""
    tables = open_extract(spark, data_dir)
    job = ContinuousIngest(create_shadow_lake(tables))
    return job.catch_up(tables.stream("delivered_files"))


class DeclarationStatusJob(StreamJob):
    """Parses each distinct file on first arrival, then writes its recording statuses or quarantines it.

    Deduplication uses only content hashes, so payloads are parsed in the tasks that scan them.
    """

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame):
        super().__init__(folder)
        self.registry = registry
        self.contents = BatchTable(spark, f"{folder}/contents", "file_id string")
        self.statuses = BatchTable(spark, f"{folder}/statuses", STATUSES_SCHEMA)
        self.file_quarantine = BatchTable(
            spark, f"{folder}/file_quarantine", schemas.QUARANTINED_FILES
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = select_deliveries(batch)
        hashes, metrics = run_with_metrics(
            checkpoint, deliveries.select("file_id", *DELIVERY_KEY), files=F.count("*")
        )
        seen_hashes = narrowed(
            self.contents.read_before(batch_id), hashes, ["file_id"], metrics["files"]
        )
        new_hashes = first_per_key(hashes, ["file_id"], DELIVERY_KEY).join(
            seen_hashes, "file_id", "left_anti"
        )
        new_deliveries = deliveries.join(
            broadcast_if_small(new_hashes, metrics["files"]),
            hashes.columns,
            "left_semi",
        )
        parsed = read_declarations(
            new_deliveries.select(*hashes.columns, "payload"),
            FIELDS_WITHOUT_CONTRIBUTORS,
        )
        # A file listed twice under the same path is parsed twice, so deduplicate again.
        files = checkpoint(first_per_key(parsed, ["file_id"], DELIVERY_KEY))
        statuses = with_status(
            explode_recordings(files, "file_id", "message_id"), self.registry
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.contents.write_batch(files, batch_id),
            lambda: self.statuses.write_batch(statuses, batch_id),
            lambda: self.file_quarantine.write_batch(
                files.where(F.col("reason").isNotNull()), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.statuses.read().drop("batch_id")


def stream_declaration_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a status to each delivered recording on arrival, without waiting for the morning batch run."""
    tables = open_extract(spark, data_dir)
    job = DeclarationStatusJob(
        spark, new_work_path(spark, "statuses"), tables["registered_isrcs"]
    )
    return job.catch_up(tables.stream("delivered_files"))


class UploadSessionJob(StreamJob):
    """Sessionizes each lot's deliveries using an inactivity gap of ``gap_sec`` seconds.

    The stream aggregates by lot and tumbling window of that length, so no session can end within a window.
    Partial aggregation before the shuffle handles skewed lots, and the number of windows is bounded by
    the time range. Adjacent windows are then merged into sessions.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, gap_sec: int = 30 * 60):
        super().__init__(folder)
        self.quiet_sec = gap_sec
        self.sessions = SnapshotTable(spark, f"{folder}/sessions", SESSIONS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        windowed = select_deliveries(stream).groupBy(
            "lot", F.window("delivered_at", f"{self.quiet_sec} seconds")
        )
        return windowed.agg(
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lot_window = Window.partitionBy("lot").orderBy("first_at")
        is_new_session = F.col("first_at") > add_seconds(
            F.lag("last_at").over(lot_window), self.quiet_sec
        )
        self.sessions.replace(
            batch.withColumn("after_quiet", is_new_session)
            .withColumn("session_no", F.count_if("after_quiet").over(lot_window))
            .groupBy("lot", "session_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("files").alias("files"),
                F.sum("total_bytes").alias("total_bytes"),
            )
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's upload sessions, which show when a transfer is idle and the lot can be processed."""
    job = UploadSessionJob(spark, new_work_path(spark, "sessions"))
    return job.catch_up(open_extract(spark, data_dir).stream("delivered_files"))
