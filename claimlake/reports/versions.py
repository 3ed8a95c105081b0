"""Reports on resubmitted messages: version diffs and quarantine resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.dates import seconds_between
from claimlake.functions.logic import first_matching_rule
from claimlake.operators.gate import filter_invalid_recordings, filter_valid_recordings
from claimlake.operators.joins import keep_matching, union_by_name
from claimlake.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    sum_preceding,
)
from claimlake.sources.extract import open_extract

# Columns compared to detect whether a recording changed between versions.
CONTENT_COLUMNS = [
    "isrc",
    "title",
    "duration_iso",
    "release_date",
    "creation_date",
    "holder_id",
    "share_pct",
]


def link_message_versions(messages: DataFrame, file_index: DataFrame) -> DataFrame:
    """Return each message version after the first, with ``version_no`` and ``previous_file_id`` by receipt order."""
    received = messages.select("file_id", "message_id").join(
        file_index.select("file_id", "received_at"), "file_id"
    )
    versions = OrderedGroups.of(received, ["message_id"], ["received_at", "file_id"])
    return (
        versions.scan(
            earlier=sum_preceding(F.lit(1)),
            previous_file_id=previous_non_null(F.col("file_id")),
        )
        .rows()
        .where(F.col("earlier") > 0)
        .select(
            "message_id",
            (F.col("earlier") + 1).cast("int").alias("version_no"),
            "file_id",
            "previous_file_id",
        )
    )


def diff_versions(version_pairs: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the resource references ADDED, REMOVED or CHANGED in each version, ignoring duplicate rows.

    ``version_pairs`` is the output of :func:`link_message_versions`.
    """
    files = version_pairs.select(
        "*",
        F.posexplode(F.array("previous_file_id", "file_id")).alias(
            "is_later", "source"
        ),
    )
    contents = recordings.where(F.col("resource_ref").isNotNull()).select(
        F.col("file_id").alias("source"), "resource_ref", *CONTENT_COLUMNS
    )
    variants = (
        contents.join(files, "source")
        .groupBy(*version_pairs.columns, "resource_ref", *CONTENT_COLUMNS)
        .agg(
            (F.min("is_later") == 0).alias("in_earlier"),
            (F.max("is_later") == 1).alias("in_later"),
        )
    )
    change_type = first_matching_rule(
        {
            "ADDED": ~F.bool_or("in_earlier"),
            "REMOVED": ~F.bool_or("in_later"),
            "CHANGED": F.bool_or(F.col("in_earlier") != F.col("in_later")),
        }
    )
    return (
        variants.groupBy(
            "message_id", "version_no", "resource_ref", "file_id", "previous_file_id"
        )
        .agg(change_type.alias("difference"))
        .where(F.col("difference").isNotNull())
    )


def redeclaration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recordings added, removed or changed in each resubmission of a message."""
    tables = open_extract(spark, data_dir)
    return diff_versions(
        link_message_versions(tables["messages"], tables["file_index"]),
        tables["recordings"],
    )


def find_quarantine_repairs(recordings: DataFrame, file_index: DataFrame) -> DataFrame:
    """Match each quarantined recording to the first later file in which it passes the quality gate.

    Failures and passes are sorted into one timeline per message and resource reference. Each failure looks ahead
    to the next pass, which avoids joining it to every pass.
    """
    key = ["message_id", "resource_ref"]
    failures = filter_invalid_recordings(recordings).select("file_id", *key, "reason")
    failures_with_ref = failures.where(F.col("resource_ref").isNotNull())
    passes = keep_matching(
        filter_valid_recordings(recordings).select("file_id", *key),
        failures_with_ref,
        key,
    )
    events = (
        union_by_name(failures, passes)
        .groupBy("file_id", *key, "reason")
        .agg(F.count("*").alias("row_count"))
        .join(file_index.select("file_id", "received_at"), "file_id")
        .withColumn("is_failure", F.col("reason").isNotNull())
    )
    # Passes sort before failures on timestamp ties, so only strictly later passes count as repairs.
    timelines = OrderedGroups.of(events, key, ["received_at", "is_failure", "file_id"])
    return (
        timelines.scan(
            repair=next_non_null(
                F.when(~F.col("is_failure"), F.struct("file_id", "received_at"))
            )
        )
        .rows()
        .where("is_failure")
        .select(
            "file_id",
            *key,
            "reason",
            "row_count",
            F.col("repair.file_id").alias("repair_file_id"),
            seconds_between("received_at", "repair.received_at").alias("wait_sec"),
        )
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a later message version repaired each quarantined recording, and the time to resolution."""
    tables = open_extract(spark, data_dir)
    return find_quarantine_repairs(tables["recordings"], tables["file_index"])
