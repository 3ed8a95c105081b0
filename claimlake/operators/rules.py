"""Business rules applied between the silver and gold layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.codes import role_class
from claimlake.functions.dates import reference_date
from claimlake.functions.durations import parse_valid_duration
from claimlake.functions.logic import first_matching_rule
from claimlake.operators.gate import (
    ID_COLUMNS,
    LABEL_KEY,
    gate_reason,
    filter_valid_recordings,
)
from claimlake.operators.joins import join_in_blocks, join_lookup
from claimlake.vocabulary import ISRC_ALREADY_REGISTERED, NO_DATE, TEST_RESOURCE

# Holder ids that partners use for test declarations.
TEST_HOLDERS = ("PA-9999",)


def _reference_date() -> Column:
    return reference_date(F.col("release_date"), F.col("creation_date"))


def rejection_reason() -> Column:
    """Return the first rule that rejects a silver recording, or null if it is accepted."""
    return first_matching_rule(
        {
            TEST_RESOURCE: F.col("holder_id").isin(*TEST_HOLDERS),
            NO_DATE: _reference_date().isNull(),
        }
    )


def exclusion_reason() -> Column:
    """Return why a declared recording is excluded from gold, or null. The quality gate takes precedence."""
    return F.coalesce(gate_reason(), rejection_reason())


def registry_snapshot(export: DataFrame) -> DataFrame:
    """Return the distinct ISRCs of a registry export without normalizing them, dropping null and empty values."""
    return export.select("isrc").where(F.col("isrc") != "").distinct()


def rejected(silver: DataFrame) -> DataFrame:
    """Return the silver recordings that the rules reject, with their ``reason``."""
    return silver.select(*ID_COLUMNS, rejection_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def accepted(silver: DataFrame) -> DataFrame:
    """Return the silver recordings that the rules accept, as gold rows without flags.

    ``passed_over_date`` holds the creation date when the release date is used unchanged as the reference date.
    """
    return silver.where(rejection_reason().isNull()).select(
        *ID_COLUMNS,
        "title",
        parse_valid_duration(F.col("duration_iso")).alias("duration_sec"),
        _reference_date().alias("reference_date"),
        "holder_id",
        "share_pct",
        F.when(
            F.col("release_date") == _reference_date(), F.col("creation_date")
        ).alias("passed_over_date"),
    )


def loadable(recordings: DataFrame) -> DataFrame:
    """Return the declared recordings that pass both the quality gate and the rules, as gold rows without flags."""
    return accepted(filter_valid_recordings(recordings))


def with_flags(recordings: DataFrame, registry: DataFrame) -> DataFrame:
    """Apply :func:`with_snapshot_flags` using a raw registry export, which may contain duplicates and blanks."""
    return with_snapshot_flags(recordings, registry_snapshot(registry))


def with_snapshot_flags(recordings: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``flags``: comma-separated warnings that don't block a load, or null if there are none."""
    warnings = F.concat_ws(",", F.when(F.col("is_registered"), ISRC_ALREADY_REGISTERED))
    return (
        join_lookup(
            recordings, snapshot.withColumn("is_registered", F.lit(True)), ["isrc"]
        )
        .withColumn("flags", F.nullif(warnings, F.lit("")))
        .drop("is_registered")
    )


def build_gold_contributors(gold: DataFrame, contributors: DataFrame) -> DataFrame:
    """Join gold recordings to contributors on ``LABEL_KEY``, returning one row per recording and contributor."""
    classified = contributors.select(
        *LABEL_KEY, "party_name", role_class(F.col("party_role")).alias("role_class")
    )
    return join_in_blocks(gold.select(*ID_COLUMNS), classified, LABEL_KEY).drop(
        "resource_ref"
    )


def count_rule_decisions(decisions: DataFrame) -> DataFrame:
    """Count the loadable, rejected and flagged silver rows based on their ``reason`` and ``flags``."""

    def build_metric_key(section: str, metric: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), metric.alias("metric"))

    reason = F.col("reason")
    flag_keys = F.transform(
        F.coalesce(F.split("flags", ","), F.array()),
        lambda flag: build_metric_key("FLAGGED", flag),
    )
    loadable_key = build_metric_key("ACCEPTED", F.lit("loadable"))
    metric_keys = F.when(
        reason.isNull(), F.array_append(flag_keys, loadable_key)
    ).otherwise(F.array(build_metric_key("REJECTED", reason)))
    default_row = decisions.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.array(loadable_key)), F.lit(0)
    )
    return (
        decisions.groupBy("reason", "flags")
        .agg(F.count("*").alias("amount"))
        .select(F.inline(metric_keys), "amount")
        .union(default_row)
        .groupBy("section", "metric")
        .agg(F.sum("amount").alias("amount"))
    )
