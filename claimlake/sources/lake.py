"""Data lake layout: all tables under a single base path."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.sources import folders, schemas
from claimlake.sources.tables import (
    ArchiveTable,
    LoadOutputTable,
    LotPartitionedTable,
    SnapshotTable,
    Table,
)


class Lake:
    """The tables under ``base``. Concurrent writers are not supported.

    Keyword arguments map table names to inherited DataFrames: initial rows that are read without being copied.
    """

    def __init__(self, spark: SparkSession, base: str, **inherited: DataFrame):
        self.spark = spark
        self.base = str(base).rstrip("/")
        self.inbox = f"{self.base}/inbox"
        self.partners = f"{self.base}/partners"
        self.tables: dict[str, Table] = {}

        def register(table_cls: type[Table], name: str, folder: str, ddl: str):
            self.tables[name] = table_cls(
                spark, f"{self.base}/{folder}", ddl, inherited.pop(name, None)
            )
            return self.tables[name]

        self.raw_archive = register(
            ArchiveTable, "raw_archive", "bronze/raw_archive", schemas.RAW_ARCHIVE
        )
        self.file_index = register(
            LotPartitionedTable, "file_index", "bronze/file_index", schemas.FILE_INDEX
        )
        self.silver_messages = register(
            LotPartitionedTable, "silver_messages", "silver/messages", schemas.MESSAGES
        )
        self.silver_recordings = register(
            LotPartitionedTable,
            "silver_recordings",
            "silver/recordings",
            schemas.RECORDINGS,
        )
        self.silver_contributors = register(
            LotPartitionedTable,
            "silver_contributors",
            "silver/contributors",
            schemas.CONTRIBUTORS,
        )
        self.file_quarantine = register(
            LotPartitionedTable,
            "file_quarantine",
            "quarantine/files",
            schemas.QUARANTINED_FILES,
        )
        self.record_quarantine = register(
            LotPartitionedTable,
            "record_quarantine",
            "quarantine/records",
            schemas.QUARANTINED_RECORDINGS,
        )
        self.registry_snapshot = register(
            SnapshotTable, "registry_snapshot", "registry/snapshot", schemas.REGISTRY
        )
        self.gold_recordings = register(
            LotPartitionedTable,
            "gold_recordings",
            "gold/recordings",
            schemas.GOLD_RECORDINGS,
        )
        self.gold_contributors = register(
            LotPartitionedTable,
            "gold_contributors",
            "gold/contributors",
            schemas.GOLD_CONTRIBUTORS,
        )
        self.gold_rejections = register(
            LotPartitionedTable,
            "gold_rejections",
            "gold/rejections",
            schemas.REJECTED_RECORDINGS,
        )
        self.ledger = register(LoadOutputTable, "ledger", "gold/ledger", schemas.LEDGER)
        self.target_recordings = register(
            LoadOutputTable,
            "target_recordings",
            "target/recordings",
            schemas.TARGET_RECORDINGS,
        )
        self.target_contributors = register(
            LoadOutputTable,
            "target_contributors",
            "target/contributors",
            schemas.TARGET_CONTRIBUTORS,
        )
        self.target_control = register(
            Table, "target_control", "target/control", schemas.TARGET_CONTROL
        )
        self.return_items = register(
            LotPartitionedTable, "return_items", "returns/items", schemas.RETURN_ITEMS
        )
        self.outbox = register(
            LotPartitionedTable, "outbox", "returns/outbox", schemas.OUTBOX
        )
        if inherited:
            raise ValueError(f"the lake has no tables named {sorted(inherited)}")

    def prepare(self) -> None:
        """Create missing tables and finish any file index partition swap interrupted by a crash.

        Other tables need no recovery: the stage that writes them picks up unfinished work on its next run.
        """
        for table in self.tables.values():
            table.create()
        folders.finish_partition_swaps(self.spark, self.file_index.path)

    def current_returns(self) -> DataFrame:
        """Return the current outbox document for each file, excluding superseded revisions."""
        outbox = self.outbox.read()
        revision = F.col("revision")
        superseded = outbox.where(revision > 1).select(
            "file_id", (revision - 1).alias("revision")
        )
        return outbox.join(superseded, ["file_id", "revision"], "left_anti")

    def new_report_folder(self, report_type: str, generated_at: datetime) -> str:
        """Return a unique report path. Paths for the same report type sort chronologically."""
        return f"{self.base}/reports/{report_type}/{generated_at:%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
