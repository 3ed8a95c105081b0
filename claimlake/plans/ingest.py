"""Ingest stage: copy inbox files to the raw archive and register them in the file index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.logic import any_of
from claimlake.operators.deliveries import (
    ARCHIVE_PREFIX,
    DELIVERY_KEY,
    select_deliveries,
    classify_deliveries,
    new_index_rows,
)
from claimlake.operators.sizing import broadcast_if_small, narrowed
from claimlake.plans.stage import StageReport
from claimlake.sources.lake import Lake
from claimlake.workspace import checkpoint, run_with_metrics


def ingest(lake: Lake, files: DataFrame) -> StageReport:
    """Archive and then index the delivered files whose content is not yet in the index.

    Deduplication uses content hashes only. Payloads are read a second time only to archive new files.
    """
    hashed = select_deliveries(files).select(*DELIVERY_KEY, "file_id", "size_bytes")
    deliveries, delivery_metrics = run_with_metrics(
        checkpoint, hashed, files=F.count("*")
    )
    indexed_files = narrowed(
        lake.file_index.read(), deliveries, ["file_id"], delivery_metrics["files"]
    )
    new_rows, new_metrics = run_with_metrics(
        checkpoint,
        new_index_rows(deliveries, indexed_files),
        files=F.count("*"),
        lots=F.collect_set("lot"),
    )
    if new_metrics["files"]:
        _archive_new_files(
            lake, files, new_rows, new_metrics["lots"], new_metrics["files"]
        )
        lake.file_index.append(new_rows)
    counts = {
        "new": new_metrics["files"],
        "repeated": delivery_metrics["files"] - new_metrics["files"],
    }
    return StageReport("ingest", counts, classify_deliveries(deliveries, new_rows))


def _archive_new_files(
    lake: Lake,
    files: DataFrame,
    new_rows: DataFrame,
    lots: list[str],
    new_file_count: int,
) -> None:
    """Archive the payloads of new files, skipping any that an interrupted run already archived."""

    def is_in_lot_folders(column: str, prefix: str) -> Column:
        return any_of([F.col(column).startswith(f"{prefix}{lot}/") for lot in lots])

    archived = lake.raw_archive.covering(lots).where(
        is_in_lot_folders("raw_path", ARCHIVE_PREFIX)
    )
    missing = new_rows.join(archived, "raw_path", "left_anti")
    to_archive = broadcast_if_small(
        missing.select(*DELIVERY_KEY, "raw_path", F.col("file_id").alias("hashed_as")),
        new_file_count,
    )
    payload = F.when(
        F.col("file_id") == F.col("hashed_as"), F.col("payload")
    ).otherwise(
        F.raise_error(
            F.format_string("%s changed while it was being ingested", "file_path")
        )
    )
    deliveries = select_deliveries(files.where(is_in_lot_folders("file_path", "")))
    lake.raw_archive.append(
        deliveries.join(to_archive, DELIVERY_KEY).withColumn("payload", payload)
    )
