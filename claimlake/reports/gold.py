"""Gold layer and catalog reports, derived by applying the business rules to all declared recordings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.codes import OTHER_ROLES, role_class
from claimlake.functions.logic import total
from claimlake.operators.gate import LABEL_KEY, filter_valid_recordings
from claimlake.operators.joins import flag_matching, join_in_blocks
from claimlake.operators.loading import LEDGER_KEY
from claimlake.operators.rules import (
    build_gold_contributors,
    count_rule_decisions,
    loadable,
    exclusion_reason,
    rejected,
    rejection_reason,
    with_flags,
)
from claimlake.operators.sizing import broadcast_if_small
from claimlake.operators.states import filter_by_state, filter_by_files
from claimlake.sources.extract import open_extract
from claimlake.vocabulary import GATE_REASONS, PARSED, REJECTION_REASONS
from claimlake.workspace import checkpoint

# Maps each credit sheet column to the contributor role class it lists.
CREDIT_LISTS = {
    "authors": "AUTHOR",
    "performers": "PERFORMER",
    "producers": "PRODUCER",
    "other_names": OTHER_ROLES,
}


def gold_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadable recordings with duration in seconds, reference date and a flag for already registered ISRCs."""
    tables = open_extract(spark, data_dir)
    return with_flags(loadable(tables["recordings"]), tables["registered_isrcs"]).drop(
        "passed_over_date"
    )


def gold_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver recordings rejected by the business rules, with the reason."""
    return rejected(
        filter_valid_recordings(open_extract(spark, data_dir)["recordings"])
    )


def gold_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributors of loadable recordings, with their roles mapped to role classes."""
    tables = open_extract(spark, data_dir)
    return build_gold_contributors(
        loadable(tables["recordings"]), tables["contributors"]
    )


def gold_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loadable, rejected and flagged recordings in PARSED files."""
    tables = open_extract(spark, data_dir)
    files = filter_by_state(tables["file_index"], PARSED)
    pending_recordings = filter_by_files(
        tables["recordings"], broadcast_if_small(files, files.count())
    )
    decisions = filter_valid_recordings(pending_recordings).withColumn(
        "reason", rejection_reason()
    )
    return count_rule_decisions(with_flags(decisions, tables["registered_isrcs"]))


def build_recording_funnel(
    recordings: DataFrame, registry: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count the recordings per lot that were declared, quarantined, rejected, accepted, flagged and in the ledger."""
    decisions = recordings.select(
        "lot", *LEDGER_KEY, exclusion_reason().alias("reason")
    )
    reason = F.col("reason")
    per_lot = (
        flag_matching(with_flags(decisions, registry), ledger, LEDGER_KEY, "in_ledger")
        .groupBy("lot")
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count("*").alias("declared"),
            F.count_if(reason.isin(*GATE_REASONS)).alias("quarantined"),
            F.count_if(reason.isin(*REJECTION_REASONS)).alias("rejected"),
            F.count_if(reason.isNull()).alias("accepted"),
            F.count_if(reason.isNull() & F.col("flags").isNotNull()).alias("flagged"),
            F.count_if(reason.isNull() & F.col("in_ledger")).alias("ledgered"),
        )
    )
    return per_lot.withColumn("ledgered_share", F.try_divide("ledgered", "accepted"))


def lot_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's recording funnel, from declaration through the quality gate and rules to the ledger."""
    tables = open_extract(spark, data_dir)
    return build_recording_funnel(
        tables["recordings"], tables["registered_isrcs"], tables["load_ledger"]
    )


def compute_catalog_totals(gold: DataFrame) -> DataFrame:
    """Roll up gold by holder and year, by holder, and overall. ``grain`` identifies the aggregation level."""
    grain = F.when(F.grouping("holder_id") == 1, "ALL").when(
        F.grouping("reference_year") == 1, "HOLDER"
    )
    return (
        gold.withColumn(
            "reference_year", F.substring("reference_date", 1, 4).cast("int")
        )
        .rollup("holder_id", "reference_year")
        .agg(
            grain.otherwise("YEAR").alias("grain"),
            F.count("*").alias("row_count"),
            F.count_distinct("isrc").alias("isrcs"),
            F.count("flags").alias("flagged"),
            total("duration_sec").alias("total_sec"),
        )
        .select(
            "grain",
            "holder_id",
            "reference_year",
            "row_count",
            "isrcs",
            "flagged",
            "total_sec",
        )
    )


def holder_catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for each rights holder's accepted catalog."""
    return compute_catalog_totals(gold_recordings(spark, data_dir))


def build_credit_sheets(gold: DataFrame, contributors: DataFrame) -> DataFrame:
    """Build one credit sheet per ISRC, with sorted names per role class from all files that declare it.

    Names are deduplicated before ``collect_list``, so memory use per ISRC is bounded by the size of its sheet.
    """
    recordings = checkpoint(gold.select(*LABEL_KEY, "isrc").distinct())
    named_contributors = contributors.where(F.col("party_name") != "").select(
        *LABEL_KEY, "party_name", role_class(F.col("party_role")).alias("role_class")
    )
    distinct_names = (
        join_in_blocks(recordings, named_contributors, LABEL_KEY)
        .select("isrc", "party_name", "role_class")
        .distinct()
    )
    credits = distinct_names.groupBy("isrc").agg(
        F.collect_list(F.struct("role_class", "party_name")).alias("credits")
    )

    def get_names_for_role(role: str) -> Column:
        role_credits = F.filter("credits", lambda credit: credit["role_class"] == role)
        return F.coalesce(F.sort_array(role_credits["party_name"]), F.array())

    sheets = (
        recordings.groupBy("isrc")
        .agg(F.count_distinct("file_id").alias("files"))
        .join(credits, "isrc", "left")
        .select(
            "isrc",
            "files",
            *(
                get_names_for_role(role).alias(column)
                for column, role in CREDIT_LISTS.items()
            ),
        )
    )
    return sheets.withColumn(
        "is_complete", (F.size("authors") > 0) & (F.size("performers") > 0)
    )


def recording_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit sheet for each accepted ISRC. A sheet is complete if it lists an author and a performer."""
    tables = open_extract(spark, data_dir)
    return build_credit_sheets(loadable(tables["recordings"]), tables["contributors"])
