"""The files that partners receive: ``<lot>/<stem>.xml`` and ``<lot>/<stem>.manifest.json`` for each message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.manifests import parse_manifest
from claimlake.sources.files import read_file_bytes, write_files
from claimlake.workspace import run_with_metrics, spool

DOCUMENT_SUFFIX = ".xml"
MANIFEST_SUFFIX = ".manifest.json"

CREATED = "CREATED"
REWRITTEN = "REWRITTEN"
UNCHANGED = "UNCHANGED"


def export_path(suffix: str) -> Column:
    """Build the relative export path from ``lot`` and ``stem``, escaping the lot to prevent path traversal."""
    lot_folder = F.regexp_replace(
        F.replace("lot", F.lit("/"), F.lit("%2F")), r"\A\.{0,2}\z", "%$0"
    )
    return F.concat(lot_folder, F.lit("/"), "stem", F.lit(suffix))


def write_returns(documents: DataFrame, folder: str) -> None:
    """Write each row's ``status_xml`` and then its ``manifest``, so that a manifest never precedes its document."""
    paths = {
        "status_xml": export_path(DOCUMENT_SUFFIX),
        "manifest": export_path(MANIFEST_SUFFIX),
    }
    write_files(documents, folder, paths)


def read_returns(messages: DataFrame, folder: str) -> DataFrame:
    """Add ``status_xml`` (bytes) and ``manifest`` (text) from the exported files, or null if a file is missing."""
    # Rows are small but each one opens files, so set parallelism explicitly rather than by data size.
    num_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    manifest = F.try_validate_utf8(
        read_file_bytes(folder, export_path(MANIFEST_SUFFIX)).cast("string")
    )
    file_columns = {
        "status_xml": read_file_bytes(folder, export_path(DOCUMENT_SUFFIX)),
        "manifest": manifest,
    }
    return messages.repartition(num_partitions, "file_id").withColumns(file_columns)


def export_documents(documents: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Sync documents to the folder. Return the ``outcome`` per ``file_id`` and the number of documents written.

    Changes are detected from the exported files themselves, so missing or modified files are restored.
    Up-to-date and unrelated files are left untouched.
    """
    expected = documents.select(
        "file_id",
        "lot",
        "stem",
        "sha256",
        parse_manifest(F.col("manifest")).alias("values"),
    )
    is_up_to_date = (F.sha2("status_xml", 256) == F.col("sha256")) & (
        parse_manifest(F.col("manifest")) == F.col("values")
    )
    outcome = (
        F.when(F.col("status_xml").isNull(), CREATED)
        .when(is_up_to_date, UNCHANGED)
        .otherwise(REWRITTEN)
    )
    needs_write = F.col("outcome") != UNCHANGED
    classified = read_returns(expected, folder).select(
        "file_id", outcome.alias("outcome")
    )
    outcomes, metrics = run_with_metrics(spool, classified, due=F.count_if(needs_write))
    if metrics["due"]:
        write_returns(
            documents.join(outcomes.where(needs_write), "file_id", "left_semi"), folder
        )
    return outcomes, metrics["due"]
