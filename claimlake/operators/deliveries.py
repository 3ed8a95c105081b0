"""Identify and deduplicate delivered files by content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.codes import content_id
from claimlake.functions.logic import any_of
from claimlake.functions.text import full_match
from claimlake.operators.joins import first_per_key
from claimlake.vocabulary import RECEIVED

# A delivery is an XML file directly under a lot folder.
DELIVERY_PATH_PATTERN = r"lote_[^/]*/[^/]*\.xml"
ARCHIVE_PREFIX = "raw/"

NEW = "NEW"
REPEATED = "REPEATED"

DELIVERY_KEY = ["lot", "file_name"]


def select_deliveries(files: DataFrame) -> DataFrame:
    """Filter inbox rows to deliveries and add ``lot``, ``file_name``, ``file_id`` and ``size_bytes``."""
    return files.where(
        full_match(F.col("file_path"), DELIVERY_PATH_PATTERN)
    ).withColumns(
        {
            "lot": F.substring_index("file_path", "/", 1),
            "file_name": F.substring_index("file_path", "/", -1),
            "file_id": content_id("payload"),
            "size_bytes": F.length("payload").cast("bigint"),
        }
    )


def new_index_rows(deliveries: DataFrame, file_index: DataFrame) -> DataFrame:
    """Build an index row for each unindexed ``file_id`` from its first delivery, ordered by lot and file name."""
    file_metadata = deliveries.select(*DELIVERY_KEY, "file_id", "size_bytes")
    return (
        first_per_key(file_metadata, ["file_id"], DELIVERY_KEY)
        .join(file_index, "file_id", "left_anti")
        .withColumn(
            "raw_path", F.format_string(f"{ARCHIVE_PREFIX}%s/%s.xml", "lot", "file_id")
        )
        .withColumn("file_state", F.lit(RECEIVED))
    )


def classify_deliveries(deliveries: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Classify each delivery as NEW if it appears in ``new_rows``, otherwise as REPEATED."""
    outcome = F.coalesce("outcome", F.lit(REPEATED)).alias("outcome")
    new_deliveries = new_rows.select(*DELIVERY_KEY, F.lit(NEW).alias("outcome"))
    return deliveries.join(new_deliveries, DELIVERY_KEY, "left").select(
        *DELIVERY_KEY, "file_id", "size_bytes", outcome
    )


def prune_archive(archive: DataFrame, files: DataFrame) -> DataFrame:
    """Filter the archive to the path ranges that can contain ``files``.

    Paths within a lot share a prefix, so one range predicate per lot lets Parquet min/max statistics skip
    the rest of the archive without reading its payloads.
    """
    path_ranges = files.groupBy("lot").agg(
        F.min("raw_path").alias("low"), F.max("raw_path").alias("high")
    )
    return archive.where(
        any_of(
            [
                F.col("raw_path").between(lot.low, lot.high)
                for lot in path_ranges.collect()
            ]
        )
    )
