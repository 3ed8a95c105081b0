"""Reconciliation and integrity checks across the layers of an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.logic import any_of, first_matching_rule, total
from claimlake.operators.declarations import (
    explode_contributors,
    read_declarations,
    explode_recordings,
)
from claimlake.operators.gate import filter_valid_recordings
from claimlake.operators.joins import union_by_name
from claimlake.operators.reconciliation import (
    ReconciliationInputs,
    find_all_discrepancies,
    find_archive_discrepancies,
    find_ledger_discrepancies,
    find_return_discrepancies,
    count_unmatched_rows,
)
from claimlake.operators.returns import get_loaded_messages
from claimlake.operators.rules import loadable
from claimlake.operators.states import filter_by_state
from claimlake.sources.extract import open_extract
from claimlake.vocabulary import LOADED, RULED
from claimlake.workspace import spool, ensure_min_partitions


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all discrepancies between the raw archive, index, silver, gold, ledger, target and returns.

    An extract has no gold tables, so RULED and LOADED files are treated as already processed into gold.
    """
    tables = open_extract(spark, data_dir)
    index = tables["file_index"]
    recordings = tables["recordings"]
    gold_files = filter_by_state(index, RULED, LOADED).select("file_id", "file_state")
    is_unmatched = F.col("resource_ref").isNull() | F.col("file_state").isNull()
    unmatched_silver = (
        filter_valid_recordings(recordings)
        .join(gold_files, "file_id", "left")
        .where(is_unmatched)
    )
    layers = ReconciliationInputs(
        file_index=index,
        archive=tables["raw_archive"],
        messages=tables["messages"],
        declared=recordings,
        unanswered_silver=unmatched_silver.withColumn("row_count", F.lit(1)),
        gold=loadable(recordings),
        ledger=tables["load_ledger"],
        target=tables["target_keys"],
        returns=tables["sent_returns"],
    )
    return find_all_discrepancies(layers)


def raw_archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived files that are missing, modified since receipt, or not indexed."""
    tables = open_extract(spark, data_dir)
    return find_archive_discrepancies(tables["file_index"], tables["raw_archive"])


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are inconsistent across gold, the ledger and the target, so they can be repaired."""
    tables = open_extract(spark, data_dir)
    gold = loadable(tables["recordings"])
    return find_ledger_discrepancies(
        gold, tables["file_index"], tables["load_ledger"], tables["target_keys"]
    )


def return_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded messages whose status document is missing, modified, or does not have one item per recording."""
    tables = open_extract(spark, data_dir)
    messages = get_loaded_messages(tables["messages"], tables["file_index"])
    return find_return_discrepancies(
        messages, tables["recordings"], tables["sent_returns"]
    ).drop("actual_sha256", "actual_bytes")


def verify_silver_against_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each parsed file's header, recordings and contributors can be reproduced from its archived copy."""
    tables = open_extract(spark, data_dir)
    stored_tables = {
        name: tables[name] for name in ("messages", "recordings", "contributors")
    }
    parsed_file_ids = union_by_name(
        *(df.select("file_id") for df in stored_tables.values())
    ).distinct()
    files = parsed_file_ids.join(
        tables["file_index"].select("file_id", "lot", "raw_path"), "file_id", "left"
    )
    parsed_archive = read_declarations(
        ensure_min_partitions(tables["raw_archive"]).select("raw_path", "payload")
    )
    files = spool(files.join(parsed_archive, "raw_path", "left"))

    recordings = explode_recordings(files, "file_id", "message_id")
    reparsed_tables = (
        files.where(F.col("message_id").isNotNull()),
        recordings,
        explode_contributors(recordings),
    )
    unmatched = union_by_name(
        *(
            count_unmatched_rows(stored, reparsed, name)
            for (name, stored), reparsed in zip(stored_tables.items(), reparsed_tables)
        )
    )
    count_columns = unmatched.columns[1:]
    per_file = unmatched.groupBy("file_id").agg(
        *(total(name).alias(name) for name in count_columns)
    )
    verdict_rules = {
        "NO_COPY": F.col("reason").isNull() & F.col("message_id").isNull(),
        "REFUSED": F.col("reason").isNotNull(),
        "DIFFERS": any_of([F.col(name) > 0 for name in count_columns]),
        "MATCHES": F.lit(True),
    }
    files_with_counts = files.join(per_file, "file_id", "left").fillna(0, count_columns)
    return files_with_counts.select(
        "file_id",
        "lot",
        first_matching_rule(verdict_rules).alias("verdict"),
        *count_columns,
    )
