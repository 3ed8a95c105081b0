"""Parse stage: convert archived XML into the silver tables and the file and record quarantines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.logic import total
from claimlake.operators.declarations import (
    validate_declarations,
    read_archived,
    explode_recordings,
    recordings_with_reason,
    explode_silver_contributors,
)
from claimlake.plans.stage import StageScope, StageReport
from claimlake.sources.lake import Lake
from claimlake.vocabulary import (
    GATE_REASONS,
    PARSED,
    QUARANTINED,
    RECEIVED,
    FILE_QUARANTINE_REASONS,
)
from claimlake.workspace import run_with_metrics, run_concurrently, spool

TABLES = (
    "silver_messages",
    "silver_recordings",
    "silver_contributors",
    "file_quarantine",
    "record_quarantine",
)

_LINEAGE_COLUMNS = ("lot", "file_id", "message_id")


def parse_metrics() -> dict[str, Column]:
    """Return aggregates over validated files that count newly received files and exclude reprocessed ones."""
    count_exprs = {
        "files": F.col("reason").isNull().cast("int"),
        "recordings": F.size(
            F.array_distinct(recordings_with_reason(None)["resource_ref"])
        ),
        **{
            reason: (F.col("reason") == reason).cast("int")
            for reason in FILE_QUARANTINE_REASONS
        },
        **{reason: F.size(recordings_with_reason(reason)) for reason in GATE_REASONS},
    }
    return {
        name: total(F.when(F.col("file_state") == RECEIVED, expr))
        for name, expr in count_exprs.items()
    }


class ParseRun:
    """A single pass over every lot that contains a RECEIVED file. Each file is parsed once for all tables."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self.scope = StageScope.awaiting(lake, RECEIVED)
        declarations = read_archived(
            self.scope.files, lake.raw_archive.covering(self.scope.lots)
        )
        self.files, self.counts = run_with_metrics(
            spool, validate_declarations(declarations), **parse_metrics()
        )

    def write(self, *tables: str) -> None:
        """Overwrite the in-scope lots in the given tables."""
        is_valid = F.col("reason").isNull()
        recordings = explode_recordings(self.files, *_LINEAGE_COLUMNS)
        outputs = {
            "silver_messages": self.files.where(is_valid),
            "silver_recordings": recordings.where(is_valid),
            "silver_contributors": explode_silver_contributors(
                self.files, *_LINEAGE_COLUMNS
            ),
            "file_quarantine": self.files.where(~is_valid),
            "record_quarantine": recordings.where(~is_valid),
        }
        writes = [
            partial(self.lake.tables[name].replace_lots, outputs[name], self.scope.lots)
            for name in tables
        ]
        run_concurrently(self.lake.spark, *writes)

    def finish(self) -> StageReport:
        """Mark invalid files as QUARANTINED, even if previously loaded, and the remaining new files as PARSED."""
        new_state = F.when(F.col("reason").isNotNull(), QUARANTINED).when(
            F.col("file_state") == RECEIVED, PARSED
        )
        self.scope.advance(self.files.withColumn("new_state", new_state))
        passed_count = F.size(recordings_with_reason(None)).cast("bigint")
        outcomes = self.files.select(
            "file_id",
            "lot",
            F.coalesce(new_state, "file_state").alias("new_state"),
            "reason",
            "message_id",
            passed_count.alias("passed"),
            (F.size("recordings") - passed_count).alias("quarantined"),
        )
        contributors = self.lake.silver_contributors.read_lots(self.scope.lots)
        contributor_counts = contributors.groupBy("file_id").agg(
            F.count("*").alias("credits")
        )
        return StageReport(
            "parse",
            self.counts,
            outcomes.join(contributor_counts, "file_id", "left").fillna(0, ["credits"]),
        )


def parse(lake: Lake) -> StageReport:
    """Rebuild the silver and quarantine tables for every lot that contains a RECEIVED file."""
    run = ParseRun(lake)
    run.write(*TABLES)
    return run.finish()
