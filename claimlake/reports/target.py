"""Reports on the target tables: pending inserts, lineage, unapplied corrections and value drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.logic import null
from claimlake.operators.joins import join_lookup
from claimlake.operators.loading import (
    TARGET_KEY,
    get_load_candidates,
    plan_load,
    violates_target_constraints,
    target_contributors,
    filter_by_outcome,
)
from claimlake.operators.rules import build_gold_contributors, loadable, with_flags
from claimlake.operators.sizing import broadcast_if_small
from claimlake.operators.states import filter_by_state, filter_by_files
from claimlake.operators.target_checks import find_value_drift
from claimlake.sources.extract import open_extract
from claimlake.vocabulary import INSERTED, RULED
from claimlake.workspace import spool

CORRECTABLE_COLUMNS = (
    "title",
    "duration_sec",
    "reference_date",
    "holder_id",
    "share_pct",
)


def load_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributor rows that a load would insert into the target, each with its new recording's ID."""
    tables = open_extract(spark, data_dir)
    files = filter_by_state(tables["file_index"], RULED)
    files = broadcast_if_small(files, files.count())
    gold = loadable(filter_by_files(tables["recordings"], files))
    target = tables["target_keys"].withColumn("file_id", null("string"))
    ledger = tables["load_ledger"]
    outcomes = plan_load(get_load_candidates(gold, files, ledger), target, ledger)
    contributors = build_gold_contributors(
        gold, filter_by_files(tables["contributors"], files)
    )
    return target_contributors(filter_by_outcome(outcomes, INSERTED), contributors)


def build_target_lineage(
    target: DataFrame, ledger: DataFrame, file_index: DataFrame, messages: DataFrame
) -> DataFrame:
    """Join each target row to the file, archive path and sender of its earliest ledger entry."""
    key_columns = ["target_id", *TARGET_KEY]
    per_file = ledger.groupBy(*key_columns, "file_id").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    earliest = F.min(F.struct("loaded_at", "file_id"))
    first_entries = per_file.groupBy(*key_columns).agg(
        F.count("*").alias("source_files"),
        earliest["file_id"].alias("file_id"),
        earliest["loaded_at"].alias("loaded_at"),
    )
    archive_paths = file_index.select("file_id", "lot", "raw_path")
    senders = messages.select("file_id", "sender_id")
    lineage = join_lookup(
        first_entries, archive_paths.join(senders, "file_id", "full"), ["file_id"]
    )
    return (
        target.select(*key_columns)
        .join(lineage, key_columns, "left")
        .fillna(0, ["source_files"])
        .select(
            *key_columns,
            "source_files",
            "file_id",
            "loaded_at",
            "lot",
            "raw_path",
            "sender_id",
        )
    )


def target_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every target row back to the file it was first loaded from."""
    tables = open_extract(spark, data_dir)
    return build_target_lineage(
        tables["target_keys"],
        tables["load_ledger"],
        tables["file_index"],
        tables["messages"],
    )


def find_unapplied_corrections(
    gold: DataFrame, ledger: DataFrame, file_index: DataFrame
) -> DataFrame:
    """Find the values that differ between a key's latest loaded file and the file it was first loaded from.

    Within one load, the first file by name is the one that was inserted. Among files received at the same time, the
    last by lot and name is the latest. Duplicate keys within a file resolve to the first valid row by
    ``resource_ref``, as in a load.
    """
    entries = ledger.join(
        file_index.select("file_id", "received_at", "lot", "file_name"), "file_id"
    )
    file_pairs = entries.groupBy(*TARGET_KEY).agg(
        F.min(F.struct("loaded_at", "file_name", "file_id"))["file_id"].alias(
            "loaded_file_id"
        ),
        F.max(F.struct("received_at", "lot", "file_name", "file_id"))["file_id"].alias(
            "latest_file_id"
        ),
    )
    files_to_compare = file_pairs.where(
        F.col("loaded_file_id") != F.col("latest_file_id")
    ).select(
        "*",
        F.posexplode(F.array("loaded_file_id", "latest_file_id")).alias(
            "is_latest", "file_id"
        ),
    )
    values = F.struct("resource_ref", *CORRECTABLE_COLUMNS)
    loaded, latest = (
        F.min(F.when(F.col("is_latest") == side, values)) for side in (0, 1)
    )

    def build_comparison_struct(column: str) -> Column:
        string_values = [
            F.col(side)[column].cast("string").alias(f"{side}_value")
            for side in ("loaded", "latest")
        ]
        return F.struct(F.lit(column).alias("column_name"), *string_values)

    return (
        gold.where(~violates_target_constraints())
        .join(files_to_compare, [*TARGET_KEY, "file_id"])
        .groupBy(*file_pairs.columns)
        .agg(loaded.alias("loaded"), latest.alias("latest"))
        .select(
            *file_pairs.columns,
            F.inline(F.array(*map(build_comparison_struct, CORRECTABLE_COLUMNS))),
        )
        .where(F.col("loaded_value") != F.col("latest_value"))
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partner corrections that were never applied because target rows are immutable once loaded."""
    tables = open_extract(spark, data_dir)
    return find_unapplied_corrections(
        loadable(tables["recordings"]), tables["load_ledger"], tables["file_index"]
    )


def target_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report target values and contributors that no longer match gold, such as flags from an older registry."""
    tables = open_extract(spark, data_dir)
    gold = spool(with_flags(loadable(tables["recordings"]), tables["registered_isrcs"]))
    contributors = build_gold_contributors(gold, tables["contributors"])
    return find_value_drift(
        tables["target_values"], tables["target_contributors"], gold, contributors
    )
