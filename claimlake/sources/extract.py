"""Extracts: the read-only input tables for reports, models and shadow runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimlake.sources import folders, schemas
from claimlake.sources.csv_exports import LEGACY_EXPORT, read_legacy_export
from claimlake.sources.folders import escape_glob
from claimlake.sources.inbox import ArrivalJournal, batch_bytes, read_inbox
from claimlake.sources.lake import Lake
from claimlake.workspace import spool, new_work_path

TABLE_SCHEMAS = {
    "delivered_files": schemas.DELIVERED_FILES,
    "file_index": schemas.FILE_INDEX,
    "raw_archive": schemas.RAW_ARCHIVE,
    "state_changes": schemas.STATE_CHANGES,
    "messages": schemas.MESSAGES,
    "recordings": schemas.RECORDINGS,
    "contributors": schemas.CONTRIBUTORS,
    "registered_isrcs": schemas.REGISTRY,
    "legacy_recordings": schemas.LEGACY_RECORDINGS,
    "target_keys": schemas.TARGET_KEYS,
    "target_values": schemas.TARGET_VALUES,
    "target_contributors": schemas.TARGET_CONTRIBUTOR_VALUES,
    "load_ledger": schemas.LEDGER,
    "sent_returns": schemas.SENT_RETURNS,
}


@dataclass(frozen=True)
class Extract:
    """A snapshot of a lake between two runs, with one Parquet file or folder ``<table>.parquet`` per table."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS[table])
        return reader.parquet(f"{escape_glob(self.folder)}/{table}.parquet")

    def stream(self, table: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        reader = reader.option("maxBytesPerTrigger", batch_bytes(self.spark))
        # The streaming file source rejects a plain path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{table}.parquet}}")


class LiveExtract(Extract):
    """An extract read directly from a lake's base folder and inbox. A lake has no ``state_changes`` log."""

    def __getitem__(self, table: str) -> DataFrame:
        lake = Lake(self.spark, self.folder)
        readers = {
            "delivered_files": lambda: read_inbox(self.spark, lake.inbox),
            "file_index": lake.file_index.read,
            "raw_archive": lake.raw_archive.read,
            "messages": lake.silver_messages.read,
            "recordings": lambda: lake.silver_recordings.read().union(
                lake.record_quarantine.read().drop("reason")
            ),
            "contributors": lake.silver_contributors.read,
            "registered_isrcs": lake.registry_snapshot.read,
            "legacy_recordings": lambda: spool(
                read_legacy_export(self.spark, f"{lake.inbox}/{LEGACY_EXPORT}")
            ),
            "target_keys": lake.target_recordings.read,
            "target_values": lake.target_recordings.read,
            "target_contributors": lake.target_contributors.read,
            "load_ledger": lake.ledger.read,
            "sent_returns": lake.current_returns,
        }
        if table not in readers:
            raise KeyError(
                f"the lake at {self.folder} has no {table}; that table needs an extract"
            )
        return readers[table]().select(*StructType.fromDDL(TABLE_SCHEMAS[table]).names)

    def stream(self, table: str) -> DataFrame:
        if table != "delivered_files":
            raise KeyError(
                f"a lake's {table} is rewritten in place and can't be streamed; use an extract"
            )
        inbox = Lake(self.spark, self.folder).inbox
        return (
            ArrivalJournal(self.spark, inbox, new_work_path(self.spark, "arrivals"))
            .look()
            .stream()
        )


def open_extract(spark: SparkSession, folder: str) -> Extract:
    """Open the tables in ``folder``, which can be either an extract or the base folder of a lake."""
    is_lake = folders.exists(spark, Lake(spark, folder).file_index.path)
    return (LiveExtract if is_lake else Extract)(spark, str(folder))
