"""Reconcile stage: report all discrepancies between the layers without modifying any table."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import functions as F

from claimlake.operators.joins import union_by_name
from claimlake.operators.reconciliation import (
    ReconciliationInputs,
    find_all_discrepancies,
    find_unmatched_silver_by_lot,
)
from claimlake.operators.returns import get_messages_with_file_stem
from claimlake.plans.stage import MAX_DISPLAYED_FINDINGS, StageReport
from claimlake.sources.folders import escape_glob
from claimlake.sources.lake import Lake
from claimlake.sources.outbox import read_returns
from claimlake.workspace import run_with_metrics


def read_reconciliation_inputs(
    lake: Lake, lots: Collection[str] | None = None
) -> ReconciliationInputs:
    """Read the tables to reconcile. The ledger and target have no lot column, so ``lots`` doesn't filter them."""
    in_scope = F.lit(True) if lots is None else F.col("lot").isin(*lots)
    silver = lake.silver_recordings.read().where(in_scope)
    gold = lake.gold_recordings.read().where(in_scope)
    return ReconciliationInputs(
        file_index=lake.file_index.read().where(in_scope),
        archive=lake.raw_archive.read().where(in_scope),
        messages=lake.silver_messages.read().where(in_scope),
        declared=union_by_name(silver, lake.record_quarantine.read().where(in_scope)),
        unanswered_silver=find_unmatched_silver_by_lot(
            silver, gold, lake.gold_rejections.read().where(in_scope)
        ),
        gold=gold,
        ledger=lake.ledger.read(),
        target=lake.target_recordings.read(),
        returns=lake.current_returns().where(in_scope),
    )


def with_exported_files(
    inputs: ReconciliationInputs, folder: str
) -> ReconciliationInputs:
    """Add a second copy of each status return to ``inputs``, read from the exported partner files in ``folder``."""
    messages = get_messages_with_file_stem(inputs.messages, inputs.file_index)
    outbox_returns = messages.select("file_id").join(inputs.returns, "file_id", "left")
    copies = (outbox_returns, read_returns(messages, folder))
    columns = "file_id", F.col("status_xml").cast("binary"), "manifest"
    return replace(
        inputs, returns=union_by_name(*(df.select(*columns) for df in copies))
    )


def reconcile(
    lake: Lake, lots: Collection[str] | None = None, export_folder: str | None = None
) -> StageReport:
    """Write all discrepancies to a new JSON report. The stage fails if there are any.

    A full run hashes the whole archive, plus the partner files in ``export_folder`` if given. Pass ``lots``
    for a cheap daily check between full runs.
    """
    folder = lake.new_report_folder("reconciliation", datetime.now(timezone.utc))
    inputs = read_reconciliation_inputs(lake, lots)
    discrepancies = find_all_discrepancies(
        inputs if export_folder is None else with_exported_files(inputs, export_folder)
    )
    _, counts = run_with_metrics(
        lambda df: df.write.json(folder),
        discrepancies.hint("rebalance"),
        gaps=F.count("*"),
    )
    report = lake.spark.read.json(escape_glob(folder), schema=discrepancies.schema)

    def iter_findings() -> Iterator[str]:
        if counts["gaps"]:
            for row in report.orderBy("gap", "subject").take(MAX_DISPLAYED_FINDINGS):
                yield f"{row.gap} {row.subject}: {row.amount}"
            yield f"all gaps are listed in {folder}"

    return StageReport(
        "reconcile", counts, report, ok=not counts["gaps"], findings=iter_findings
    )
