"""Reports on partner deliveries in the inbox. These do not modify the lake."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.logic import alias_columns
from claimlake.operators.declarations import (
    HEADER_PATHS,
    FIELDS_WITHOUT_CONTRIBUTORS,
    explode_contributors,
    validate_declarations,
    read_archived,
    read_declarations,
    explode_recordings,
)
from claimlake.operators.deliveries import DELIVERY_KEY, select_deliveries
from claimlake.operators.joins import union_by_name
from claimlake.operators.states import filter_by_state
from claimlake.plans.parse import parse_metrics
from claimlake.sources.extract import Extract, open_extract
from claimlake.vocabulary import GATE_REASONS, RECEIVED, FILE_QUARANTINE_REASONS
from claimlake.workspace import ensure_min_partitions


def _read_inbox(
    tables: Extract,
    columns: Collection[str],
    fields: Collection[str] = (),
    count_paths: bool = False,
) -> DataFrame:
    deliveries = select_deliveries(
        ensure_min_partitions(tables["delivered_files"])
    ).select(*columns, "payload")
    return read_declarations(deliveries, fields, count_paths)


def xml_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that have an unsupported message type or are invalid declarations, with the reason."""
    files = _read_inbox(open_extract(spark, data_dir), ["file_path", "file_id"])
    return files.where(F.col("detail").isNotNull()).select(
        "file_path", "file_id", "reason", "root_tag", "detail"
    )


def xml_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message header and recording count of each valid delivery."""
    files = _read_inbox(open_extract(spark, data_dir), ["file_path", "file_id"])
    recording_count = F.size("recordings").cast("bigint").alias("recording_count")
    return files.where(F.col("detail").isNull()).select(
        "file_path", "file_id", *HEADER_PATHS, recording_count
    )


def xml_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recordings in valid deliveries as declared, numbered in document order."""
    files = _read_inbox(
        open_extract(spark, data_dir), ["file_path"], FIELDS_WITHOUT_CONTRIBUTORS
    )
    recordings = explode_recordings(files, "file_path", "message_id")
    key_columns = ["file_path", "recording_no"]
    return recordings.select(*key_columns, *recordings.drop(*key_columns).columns)


def xml_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributors in valid deliveries, numbered within each recording."""
    files = _read_inbox(
        open_extract(spark, data_dir), ["file_path"], ["resource_ref", "contributors"]
    )
    return explode_contributors(
        explode_recordings(files, "file_path", "message_id")
    ).select(
        "file_path",
        "recording_no",
        "contributor_no",
        "message_id",
        "resource_ref",
        "party_name",
        "party_role",
    )


def xml_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the XML element paths in valid deliveries to help find elements that the parser ignores."""
    files = _read_inbox(open_extract(spark, data_dir), ["lot"], count_paths=True)
    return (
        files.where(F.col("detail").isNull())
        .select("lot", F.explode("path_counts").alias("element_path", "occurrences"))
        .groupBy("element_path")
        .agg(
            F.sum("occurrences").alias("elements"),
            F.count("*").alias("files"),
            F.max("occurrences").alias("max_per_file"),
            F.min("lot").alias("first_lot"),
            F.max("lot").alias("last_lot"),
        )
    )


def parse_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parse metrics for RECEIVED files: valid counts, and quarantined counts by reason."""
    tables = open_extract(spark, data_dir)
    received_files = filter_by_state(tables["file_index"], RECEIVED)
    files = validate_declarations(
        read_archived(
            received_files,
            ensure_min_partitions(tables["raw_archive"]),
            FIELDS_WITHOUT_CONTRIBUTORS,
        )
    )
    counts, metric = parse_metrics(), F.col("metric")
    section = (
        F.when(metric.isin(*FILE_QUARANTINE_REASONS), "FILE_QUARANTINE")
        .when(metric.isin(*GATE_REASONS), "RECORD_QUARANTINE")
        .otherwise("READ")
    )
    return (
        files.agg(*alias_columns(counts))
        .unpivot([], list(counts), "metric", "amount")
        .select(section.alias("section"), "metric", "amount")
        .where((F.col("section") == "READ") | (F.col("amount") > 0))
    )


def find_duplicate_deliveries(files: DataFrame, file_index: DataFrame) -> DataFrame:
    """Find identical files in multiple locations, with the location the lake retains and the wasted bytes."""
    file_columns = ["file_id", *DELIVERY_KEY, "size_bytes"]
    occurrences = union_by_name(
        file_index.select(*file_columns, F.lit(False).alias("in_inbox")),
        select_deliveries(files).select(*file_columns, F.lit(True).alias("in_inbox")),
    )
    per_location = occurrences.groupBy("file_id", *DELIVERY_KEY).agg(
        F.min("in_inbox").alias("is_unindexed"),
        F.max(F.when(F.col("in_inbox"), F.col("size_bytes"))).alias("size_bytes"),
    )
    per_lot = per_location.groupBy("file_id", "lot").agg(
        F.count("*").alias("places"),
        F.min(F.struct("is_unindexed", *DELIVERY_KEY)).alias("kept"),
        F.max("size_bytes").alias("size_bytes"),
    )
    per_file = per_lot.groupBy("file_id").agg(
        F.sum("places").alias("places"),
        F.count("*").alias("lots"),
        F.min("kept")["lot"].alias("kept_lot"),
        F.min("kept")["file_name"].alias("kept_name"),
        (~F.min("kept")["is_unindexed"]).alias("was_indexed"),
        (F.max("size_bytes") * (F.sum("places") - 1)).alias("wasted_bytes"),
    )
    return per_file.where(F.col("places") > 1)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose content was delivered more than once."""
    tables = open_extract(spark, data_dir)
    return find_duplicate_deliveries(tables["delivered_files"], tables["file_index"])
