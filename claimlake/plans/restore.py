"""Restore stage: backfill contributors that are missing from the target."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimlake.functions.logic import total
from claimlake.operators.loading import TARGET_KEY
from claimlake.operators.ordered import repeat_rows
from claimlake.operators.sizing import narrowed
from claimlake.operators.target_checks import (
    CONTRIBUTOR_KEY,
    get_expected_contributors,
    with_stored_count,
)
from claimlake.plans.stage import StageReport
from claimlake.sources.lake import Lake
from claimlake.workspace import run_with_metrics, spool


def restore_contributors(lake: Lake) -> StageReport:
    """Append missing contributor rows to the target. Existing rows are never updated or deleted.

    Only the missing rows are written, so it is safe to rerun after a partial failure.
    """
    table = lake.target_contributors
    missing_count = F.col("owed") - F.col("stored_before")
    expected = get_expected_contributors(
        lake.target_recordings.read(),
        lake.gold_recordings.read(),
        lake.gold_contributors.read(),
    )
    missing = (
        with_stored_count(expected, table.read(), "stored_before")
        .withColumn("lacking", missing_count)
        .where(missing_count > 0)
    )
    missing, counts = run_with_metrics(
        spool, missing, people=F.count("*"), added=total("lacking")
    )
    if counts["added"]:
        table.append(repeat_rows(missing, "lacking"))
    restored = with_stored_count(
        missing,
        narrowed(table.read(), missing, ["target_id"], counts["people"]),
        "stored_after",
    )
    details = restored.select(
        "target_id", *CONTRIBUTOR_KEY, *TARGET_KEY, "stored_before", "stored_after"
    )
    return StageReport(
        "restore",
        {"recordings": missing.select("target_id").distinct().count(), **counts},
        details,
    )
