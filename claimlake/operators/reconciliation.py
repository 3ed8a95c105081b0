"""Reconciliation checks across layers, from the raw archive to the returns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.codes import content_id, rows_digest
from claimlake.functions.logic import first_matching_rule, alias_columns
from claimlake.functions.manifests import parse_manifest
from claimlake.operators.gate import LABEL_KEY
from claimlake.operators.joins import drop_matching, union_by_name, count_unmatched_keys
from claimlake.operators.loading import LEDGER_KEY, TARGET_KEY
from claimlake.operators.returns import get_loaded_messages
from claimlake.operators.states import filter_by_state, filter_by_files
from claimlake.vocabulary import FINAL_STATES, LOADED

RAW_MISSING = "RAW_MISSING"
RAW_ALTERED = "RAW_ALTERED"
NOT_INDEXED = "NOT_INDEXED"
STUCK = "STUCK"
NO_DESTINATION = "NO_DESTINATION"
NOT_IN_LEDGER = "NOT_IN_LEDGER"
ONLY_IN_LEDGER = "ONLY_IN_LEDGER"
ONLY_IN_TARGET = "ONLY_IN_TARGET"
WRONG_KEY = "WRONG_KEY"
RETURN_MISSING = "RETURN_MISSING"
RETURN_ALTERED = "RETURN_ALTERED"
RETURN_COUNT = "RETURN_COUNT"


def find_archive_discrepancies(file_index: DataFrame, archive: DataFrame) -> DataFrame:
    """Find archived files that are missing, altered or not indexed. Hashes are shuffled instead of payloads."""
    expected_df = file_index.select(
        "raw_path", "file_id", "file_state", F.col("size_bytes").alias("expected_bytes")
    )
    actual_df = archive.select(
        "raw_path",
        F.length("payload").cast("bigint").alias("actual_bytes"),
        content_id("payload").alias("actual_sha256"),
    )
    problem = first_matching_rule(
        {
            RAW_MISSING: F.col("actual_sha256").isNull(),
            NOT_INDEXED: F.col("file_id").isNull(),
            RAW_ALTERED: F.col("actual_sha256") != F.col("file_id"),
        }
    )
    return (
        expected_df.join(actual_df, "raw_path", "full")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "raw_path",
            "file_id",
            "problem",
            "file_state",
            "expected_bytes",
            "actual_bytes",
            "actual_sha256",
        )
    )


def find_unmatched_silver(
    silver: DataFrame, gold: DataFrame, rejections: DataFrame
) -> DataFrame:
    """Find silver keys that are missing from both gold and the rejections, each with its ``row_count``.

    Recordings with a null ``resource_ref`` can't be traced, so they are always reported.
    """
    processed_keys_df = gold.select(*LABEL_KEY).union(rejections.select(*LABEL_KEY))
    return count_unmatched_keys(
        silver, processed_keys_df.where(F.col("resource_ref").isNotNull()), LABEL_KEY
    )


def find_changed_lots(new_df: DataFrame, stored_df: DataFrame) -> list[str]:
    """Find the lots whose rows differ between the two sides, including duplicate counts. Only digests are shuffled."""
    digest_dfs = (
        df.groupBy("lot").agg(rows_digest(*new_df.columns).alias("digest"))
        for df in (new_df, stored_df)
    )
    unmatched_df = (
        union_by_name(*digest_dfs)
        .groupBy("lot", "digest")
        .count()
        .where(F.col("count") == 1)
    )
    return sorted({row.lot for row in unmatched_df.collect()})


def find_unmatched_silver_by_lot(
    silver: DataFrame, gold: DataFrame, rejections: DataFrame
) -> DataFrame:
    """Run :func:`find_unmatched_silver` on tables that store a recording and its gold or rejection row in the same lot.

    All keys are scanned, but lots whose silver keys exactly match their gold and rejection keys are then skipped without a shuffle.
    """
    has_resource_ref = F.col("resource_ref").isNotNull()
    key_dfs = (
        df.where(has_resource_ref).select("lot", *LABEL_KEY)
        for df in (silver, union_by_name(gold, rejections))
    )
    mismatched_lots = find_changed_lots(*key_dfs)
    candidates_df = silver.where(F.col("lot").isin(mismatched_lots) | ~has_resource_ref)
    return find_unmatched_silver(
        candidates_df,
        *(df if mismatched_lots else df.limit(0) for df in (gold, rejections)),
    )


def find_missing_ledger_entries(
    gold: DataFrame, file_index: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find gold recordings from LOADED files that have no ledger entry."""
    return drop_matching(
        filter_by_files(gold, filter_by_state(file_index, LOADED)), ledger, LEDGER_KEY
    )


def find_ledger_discrepancies(
    gold: DataFrame, file_index: DataFrame, ledger: DataFrame, target: DataFrame
) -> DataFrame:
    """Find discrepancies between gold, ledger and target, each with its ``gap`` code and ``row_count``."""
    entry_columns = ["file_id", *TARGET_KEY, "target_id"]
    missing_entries_df = find_missing_ledger_entries(gold, file_index, ledger).select(
        F.lit(NOT_IN_LEDGER).alias("gap"), "file_id", *TARGET_KEY
    )
    key_in_target = F.col("key_in_target")
    gap_code = first_matching_rule(
        {
            ONLY_IN_LEDGER: key_in_target.isNull(),
            WRONG_KEY: key_in_target != F.struct(*TARGET_KEY),
        }
    )
    invalid_entries_df = (
        ledger.join(
            target.select("target_id", F.struct(*TARGET_KEY).alias("key_in_target")),
            "target_id",
            "left",
        )
        .select(gap_code.alias("gap"), *entry_columns)
        .where(F.col("gap").isNotNull())
    )
    target_only_df = drop_matching(target, ledger, ["target_id"]).select(
        F.lit(ONLY_IN_TARGET).alias("gap"), *TARGET_KEY, "target_id"
    )
    return (
        union_by_name(invalid_entries_df, missing_entries_df, target_only_df)
        .groupBy("gap", *entry_columns)
        .agg(F.count("*").alias("row_count"))
    )


def find_return_discrepancies(
    messages: DataFrame, declared: DataFrame, returns: DataFrame
) -> DataFrame:
    """Find messages whose return is missing, altered or has the wrong item count, with one row per ``problem``."""
    expected_df = declared.groupBy("file_id").agg(F.count("*").alias("expected_items"))
    actual_df = returns.select(
        "file_id",
        content_id("status_xml").alias("actual_sha256"),
        F.octet_length("status_xml").cast("bigint").alias("actual_bytes"),
        parse_manifest(F.col("manifest")).alias("stated"),
    )
    is_present = F.col("actual_sha256").isNotNull() & F.col("stated").isNotNull()
    problems = F.array(
        F.when(~is_present, RETURN_MISSING),
        F.when(
            is_present & ~F.col("stated.sha256").eqNullSafe(F.col("actual_sha256")),
            RETURN_ALTERED,
        ),
        F.when(
            is_present & ~F.col("stated.items").eqNullSafe(F.col("expected_items")),
            RETURN_COUNT,
        ),
    )
    return (
        messages.join(expected_df, "file_id", "left")
        .fillna(0, ["expected_items"])
        .join(actual_df, "file_id", "left")
        .select(
            "file_id",
            F.explode(problems).alias("problem"),
            *messages.drop("file_id").columns,
            "actual_sha256",
            "actual_bytes",
            "expected_items",
            F.when(is_present, F.col("stated.items")).alias("manifest_items"),
        )
        .where(F.col("problem").isNotNull())
    )


def count_unmatched_rows(
    stored_df: DataFrame, reread_df: DataFrame, prefix: str
) -> DataFrame:
    """Count unmatched rows, including duplicates, as ``<prefix>_only_stored`` and ``<prefix>_only_reread``, with their ``file_id``."""
    columns = stored_df.drop("lot").columns
    count_diff = F.col("surplus")
    signed_df = stored_df.select(*columns, F.lit(1).alias("sign")).union(
        reread_df.select(*columns, F.lit(-1))
    )
    unmatched_df = (
        signed_df.groupBy(*columns)
        .agg(F.sum("sign").alias("surplus"))
        .where(count_diff != 0)
    )
    diffs_by_side = {
        f"{prefix}_only_stored": count_diff,
        f"{prefix}_only_reread": -count_diff,
    }
    return unmatched_df.select(
        "file_id",
        *alias_columns(
            {side: F.greatest(diff, F.lit(0)) for side, diff in diffs_by_side.items()}
        ),
    )


@dataclass(frozen=True)
class ReconciliationInputs:
    """Input tables for reconciliation. ``declared`` has every recording, valid or not; ``returns`` has every stored copy.

    Each row of ``unanswered_silver`` represents ``row_count`` recordings.
    """

    file_index: DataFrame
    archive: DataFrame
    messages: DataFrame
    declared: DataFrame
    unanswered_silver: DataFrame
    gold: DataFrame
    ledger: DataFrame
    target: DataFrame
    returns: DataFrame


def find_all_discrepancies(inputs: ReconciliationInputs) -> DataFrame:
    """Return each discrepancy's ``gap`` code, ``subject`` (a file id or ALL) and ``amount``. Empty if all checks pass."""

    def report_per_file(df: DataFrame, gap_code: Column) -> DataFrame:
        return df.select(
            gap_code.alias("gap"),
            F.col("file_id").alias("subject"),
            F.lit(1).cast("bigint").alias("amount"),
        )

    def report_totals(df: DataFrame, agg_exprs: dict[str, Column]) -> DataFrame:
        totals_df = df.agg(F.lit("ALL").alias("subject"), *alias_columns(agg_exprs))
        return totals_df.unpivot("subject", list(agg_exprs), "gap", "amount").where(
            F.col("amount") > 0
        )

    file_index = inputs.file_index
    id_counts_df = (
        union_by_name(
            inputs.ledger.select("target_id", F.lit(True).alias("in_ledger")),
            inputs.target.select("target_id", F.lit(True).alias("in_target")),
        )
        .groupBy("target_id")
        .agg(
            F.count("in_ledger").alias("in_ledger"),
            F.count("in_target").alias("in_target"),
        )
    )
    unmatched_id_counts = {
        ONLY_IN_LEDGER: F.count_if(F.col("in_target") == 0),
        ONLY_IN_TARGET: F.count_if(F.col("in_ledger") == 0),
    }
    missing_entries_df = filter_by_files(
        count_unmatched_keys(inputs.gold, inputs.ledger, LEDGER_KEY),
        filter_by_state(file_index, LOADED),
    )
    problem = F.col("problem")
    invalid_returns_df = find_return_discrepancies(
        get_loaded_messages(inputs.messages, file_index),
        inputs.declared,
        inputs.returns,
    )
    return union_by_name(
        report_per_file(
            find_archive_discrepancies(file_index, inputs.archive).where(
                problem != NOT_INDEXED
            ),
            problem,
        ),
        report_per_file(
            file_index.where(~F.col("file_state").isin(*FINAL_STATES)), F.lit(STUCK)
        ),
        report_totals(inputs.unanswered_silver, {NO_DESTINATION: F.sum("row_count")}),
        report_totals(missing_entries_df, {NOT_IN_LEDGER: F.sum("row_count")}),
        report_totals(id_counts_df, unmatched_id_counts),
        report_per_file(invalid_returns_df, problem).distinct(),
    )
