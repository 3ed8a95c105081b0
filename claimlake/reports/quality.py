"""Data quality reports on declared recordings, by value, column, file, lot and sender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.dates import reference_date, valid_date
from claimlake.functions.durations import floor_to_minute, is_duration, whole_seconds
from claimlake.functions.logic import first_matching_rule, alias_columns, total
from claimlake.operators.gate import (
    filter_silver_contributors,
    gate_reason,
    filter_valid_recordings,
    with_gate_reason,
)
from claimlake.operators.joins import union_by_name
from claimlake.operators.rules import exclusion_reason
from claimlake.sources.extract import open_extract
from claimlake.vocabulary import GATE_REASONS, REJECTION_REASONS

PROFILED_COLUMNS = (
    "resource_ref",
    "isrc",
    "title",
    "duration_iso",
    "release_date",
    "creation_date",
    "holder_id",
    "holder_name",
)


def _reason_counts(reasons: Sequence[str]) -> dict[str, Column]:
    return {
        "declared": F.count("*"),
        **{reason: F.count_if(F.col("reason") == reason) for reason in reasons},
    }


def silver_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributors of recordings that pass the quality gate."""
    tables = open_extract(spark, data_dir)
    return filter_silver_contributors(
        tables["contributors"], filter_valid_recordings(tables["recordings"])
    )


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct duration string with its row count and parsed value in seconds."""
    durations = (
        open_extract(spark, data_dir)["recordings"]
        .groupBy("duration_iso")
        .agg(F.count("*").alias("row_count"))
    )
    duration_iso = F.col("duration_iso")
    parsed = durations.withColumns(
        {
            "is_valid": is_duration(duration_iso),
            "duration_sec": whole_seconds(duration_iso),
        }
    )
    return parsed.withColumn("whole_minute_sec", floor_to_minute(F.col("duration_sec")))


def reference_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct release/creation date pair with its row count and the selected reference date."""
    release = F.col("release_date")
    creation = F.col("creation_date")
    source = first_matching_rule(
        {
            "RELEASE": valid_date(release).isNotNull(),
            "CREATION": valid_date(creation).isNotNull(),
            "NONE": F.lit(True),
        }
    )
    pairs = (
        open_extract(spark, data_dir)["recordings"]
        .groupBy(release, creation)
        .agg(F.count("*").alias("row_count"))
    )
    return pairs.withColumns(
        {"reference_date": reference_date(release, creation), "taken_from": source}
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null counts, distinct counts, length ranges and the mode of string columns in a single pass."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    column_names = F.explode(F.lit(list(columns))).alias("column_name")
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        column_names, F.lit(0).alias("rows")
    )
    counts = (
        union_by_name(unpivoted, placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )

    is_not_null = F.col("value").isNotNull()
    most_frequent = F.min(
        F.when(is_not_null, F.struct(-F.col("rows"), "value", "rows"))
    )
    return counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        total(F.when(~is_not_null, F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(most_frequent["rows"], F.lit(0)).alias("top_count"),
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every declared string column of the silver recordings."""
    return profile_columns(
        filter_valid_recordings(open_extract(spark, data_dir)["recordings"]),
        PROFILED_COLUMNS,
    )


def find_duplicate_keys(recordings: DataFrame) -> DataFrame:
    """Find resource references and ISRCs duplicated within a file; ``variants`` counts their distinct rows."""
    distinct_rows = recordings.groupBy(*recordings.columns).agg(
        F.count("*").alias("copies")
    )
    return (
        distinct_rows.withColumn(
            "passed", F.when(gate_reason().isNull(), F.col("copies")).otherwise(0)
        )
        .unpivot(
            ["file_id", "copies", "passed"],
            ["resource_ref", "isrc"],
            "key_name",
            "key_value",
        )
        .where(F.col("key_value").isNotNull())
        .groupBy("file_id", "key_name", "key_value")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("passed").alias("passed"),
            F.count("*").alias("variants"),
        )
        .where(F.col("row_count") > 1)
    )


def repeated_keys_in_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within a file, which distort the load and the comparison."""
    return find_duplicate_keys(open_extract(spark, data_dir)["recordings"])


def detect_quality_drift(
    recordings: DataFrame, baseline_lots: int = 4, min_failed: int = 10, factor: int = 2
) -> DataFrame:
    """Compute the failure rate per lot and gate reason, and flag spikes.

    An alert requires at least ``min_failed`` failures and a rate above ``factor`` times that of the preceding
    ``baseline_lots`` lots.
    """
    lot_counts = (
        with_gate_reason(recordings)
        .groupBy("lot")
        .agg(*alias_columns(_reason_counts(GATE_REASONS)))
    )
    baseline_window = (
        Window.partitionBy("reason").orderBy("lot").rowsBetween(-baseline_lots, -1)
    )
    failed = F.col("failed")
    declared = F.col("declared")
    baseline_failed = F.sum(failed).over(baseline_window)
    baseline_declared = F.sum(declared).over(baseline_window)
    # Cross-multiply as decimals to avoid the rounding errors of comparing the two ratios directly.
    is_spike = (
        failed.cast("decimal(19)") * baseline_declared
        > baseline_failed.cast("decimal(19)") * declared * factor
    )
    return lot_counts.unpivot(
        ["lot", "declared"], list(GATE_REASONS), "reason", "failed"
    ).select(
        "lot",
        "reason",
        "declared",
        "failed",
        (failed / declared).alias("fail_rate"),
        (baseline_failed / baseline_declared).alias("baseline_rate"),
        F.coalesce((failed >= min_failed) & is_spike, F.lit(False)).alias("is_alert"),
    )


def lot_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarantine rates per lot and reason, flagging spikes relative to the previous four lots."""
    return detect_quality_drift(open_extract(spark, data_dir)["recordings"])


def build_sender_scorecard(messages: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute each sender's acceptance rate and most frequent failure reason."""
    reasons = (*GATE_REASONS, *REJECTION_REASONS)
    counts = _reason_counts(reasons)
    per_file = (
        recordings.withColumn("reason", exclusion_reason())
        .groupBy("file_id")
        .agg(*alias_columns(counts))
    )
    per_sender = (
        messages.join(per_file, "file_id", "left")
        .groupBy("sender_id")
        .agg(
            F.count("*").alias("files"),
            F.count_distinct("message_id").alias("message_ids"),
            *(total(name).alias(name) for name in counts),
        )
    )
    quarantined = sum(map(F.col, GATE_REASONS))
    rejected = sum(map(F.col, REJECTION_REASONS))
    accepted = F.col("declared") - quarantined - rejected
    ranked_reasons = [
        F.struct((-F.col(reason)).alias("rank"), F.lit(reason).alias("reason"))
        for reason in reasons
    ]
    return per_sender.select(
        "sender_id",
        "files",
        "message_ids",
        "declared",
        quarantined.alias("quarantined"),
        rejected.alias("rejected"),
        accepted.alias("accepted"),
        F.try_divide(accepted, "declared").alias("accepted_share"),
        F.when(accepted < F.col("declared"), F.least(*ranked_reasons)["reason"]).alias(
            "top_reason"
        ),
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality scorecard for each sender."""
    tables = open_extract(spark, data_dir)
    return build_sender_scorecard(tables["messages"], tables["recordings"])
