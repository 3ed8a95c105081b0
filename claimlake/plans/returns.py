"""Returns stage: generate a status document and a manifest for every loaded message."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.reconciliation import find_changed_lots
from claimlake.operators.returns import (
    get_messages_with_file_stem,
    find_changed_documents,
    build_return_items,
    build_status_documents,
    get_stored_statuses,
)
from claimlake.operators.sizing import broadcast_if_small
from claimlake.plans.stage import StageReport
from claimlake.sources.lake import Lake
from claimlake.sources.outbox import export_documents
from claimlake.workspace import checkpoint, run_with_metrics


def generate_returns(lake: Lake, export_dir: str | None = None) -> StageReport:
    """Generate returns for the messages in LOADED files from gold, the rejections and the record quarantine.

    Every document is regenerated and compared with the outbox, and then with the partner files in ``export_dir``
    if provided. Only missing or changed documents are written, which also repairs deleted or modified copies.
    """
    messages = get_messages_with_file_stem(
        lake.silver_messages.read(), lake.file_index.read()
    )
    statuses = get_stored_statuses(
        lake.gold_recordings.read(),
        lake.gold_rejections.read(),
        lake.record_quarantine.read(),
    )
    report = publish_returns(lake, messages, statuses)
    if export_dir is None:
        return report
    _, exported_count = export_documents(
        report.rows.join(messages.select("file_id", "stem"), "file_id"), export_dir
    )
    return replace(report, counts={**report.counts, "exported": exported_count})


def publish_returns(
    lake: Lake, messages: DataFrame, statuses: DataFrame
) -> StageReport:
    """Append a new outbox revision for each message in ``messages`` whose status document has changed.

    Return items are overwritten only in lots that changed. A document and its manifest are stored in the same row,
    so they are published atomically.
    """
    messages, metrics = run_with_metrics(
        checkpoint, messages, messages=F.count("*"), lots=F.collect_set("lot")
    )
    items = build_return_items(
        broadcast_if_small(messages, metrics["messages"]), statuses
    )
    table = lake.return_items
    changed_lots = (
        find_changed_lots(items, table.read())
        if table.stored_lots()
        else metrics["lots"]
    )
    if changed_lots:
        table.replace_lots(items.where(F.col("lot").isin(changed_lots)), changed_lots)
    documents = build_status_documents(messages, table.read())
    written_count = 0
    if metrics["messages"]:
        written_count = lake.outbox.append(
            find_changed_documents(documents, lake.outbox.read())
        )
    return StageReport(
        "returns",
        {"messages": metrics["messages"], "written": written_count},
        lake.current_returns(),
    )
