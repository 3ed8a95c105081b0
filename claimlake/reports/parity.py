"""Detailed parity reports comparing gold with the legacy system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.logic import first_matching_rule, total
from claimlake.operators.families import JOIN_KEY
from claimlake.operators.gate import filter_valid_recordings
from claimlake.operators.joins import join_lookup, union_by_name
from claimlake.operators.ordered import OrderedGroups, repeat_rows, sum_preceding
from claimlake.operators.parity import (
    DIFFERENCE_COLUMNS,
    ONLY_LEGACY,
    ParityComparison,
    has_failures,
    prepare_legacy_side,
    prepare_new_side,
)
from claimlake.operators.rules import accepted, exclusion_reason
from claimlake.sources.extract import Extract, open_extract
from claimlake.vocabulary import FINAL_STATES, REJECTION_REASONS, RULED


def build_comparison(tables: Extract) -> ParityComparison:
    """Build the comparison between an extract's legacy rows and its recordings after the quality gate and rules."""
    silver = filter_valid_recordings(tables["recordings"])
    return ParityComparison(
        prepare_new_side(accepted(silver), silver),
        prepare_legacy_side(tables["legacy_recordings"]),
    )


def parity_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that differs between gold and legacy, with the difference family that explains it."""
    cells = build_comparison(open_extract(spark, data_dir)).differing_cells()
    return repeat_rows(cells, "weight").select(*DIFFERENCE_COLUMNS, "family")


def parity_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equal, explained and unexplained cells per compared column, and rank the difference families."""
    comparison = build_comparison(open_extract(spark, data_dir))
    return comparison.family_ranking(comparison.tally())


def with_absence_cause(unmatched_keys: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add a ``cause`` column to ``unmatched_keys`` explaining why each legacy-only key is missing from gold."""
    exclusions = (
        recordings.select(*JOIN_KEY, exclusion_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy(*JOIN_KEY)
        .agg(F.bool_or(F.col("reason").isin(*REJECTION_REASONS)).alias("was_rejected"))
    )
    cause = first_matching_rule(
        {
            "NO_KEY": F.col("message_id").isNull() | F.col("isrc").isNull(),
            "NOT_DECLARED": F.col("was_rejected").isNull(),
            "REJECTED": F.col("was_rejected"),
            "QUARANTINED": ~F.col("was_rejected"),
        }
    )
    keys_with_cause = join_lookup(unmatched_keys, exclusions, JOIN_KEY).withColumn(
        "cause", F.when(F.col("side") == ONLY_LEGACY, cause)
    )
    return keys_with_cause.drop("was_rejected")


def parity_one_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recordings found only in gold or only in legacy, with the cause for those missing from gold."""
    tables = open_extract(spark, data_dir)
    return with_absence_cause(
        build_comparison(tables).one_sided(), tables["recordings"]
    )


def parity_unexplained_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all differences that fail the parity check, with line numbers assigned in sort order."""
    differences = OrderedGroups.of(
        build_comparison(open_extract(spark, data_dir)).unexplained(),
        [],
        DIFFERENCE_COLUMNS,
    )
    lines = repeat_rows(
        differences.scan(earlier=sum_preceding(F.col("weight"))).rows(), "weight"
    )
    return lines.select(
        (F.col("earlier") + F.col("copy_no")).alias("line_no"), *DIFFERENCE_COLUMNS
    )


def build_signoff_report(
    parity_counts: DataFrame, messages: DataFrame, file_index: DataFrame
) -> DataFrame:
    """Return parity counts and a verdict per indexed lot. Lots with files awaiting parsing or rules are INCOMPLETE."""
    aggregations = [
        total(name).alias(name)
        for name in ("common_rows", "unexplained_cells", "only_new", "only_legacy")
    ]
    per_message = parity_counts.groupBy("message_id").agg(*aggregations)
    compared_messages = (
        messages.select("lot", "message_id").distinct().join(per_message, "message_id")
    )
    files = file_index.select(
        "lot",
        (~F.col("file_state").isin(RULED, *FINAL_STATES)).cast("int").alias("is_open"),
    )
    verdict = (
        F.when(F.col("open_files") > 0, "INCOMPLETE")
        .when(has_failures(), "FAILED")
        .otherwise("PASSED")
    )
    return (
        union_by_name(files, compared_messages)
        .groupBy("lot")
        .agg(F.sum("is_open").alias("open_files"), *aggregations)
        .where(F.col("open_files").isNotNull())
        .withColumn("verdict", verdict)
    )


def lot_parity_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each complete lot matches the legacy system."""
    tables = open_extract(spark, data_dir)
    return build_signoff_report(
        build_comparison(tables).tally(), tables["messages"], tables["file_index"]
    )
