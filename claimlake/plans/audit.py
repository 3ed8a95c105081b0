"""Audit stage: compute data quality metrics on silver and write a report. Findings never fail a run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from claimlake.operators.audit import audit_metrics
from claimlake.plans.stage import StageReport
from claimlake.sources.folders import escape_glob
from claimlake.sources.lake import Lake


def audit(lake: Lake) -> StageReport:
    """Write the audit metrics to a new JSON report, one line per metric, with a UTC timestamp."""
    now = datetime.now(timezone.utc)
    folder = lake.new_report_folder("audit", now)
    metrics = audit_metrics(
        lake.silver_recordings.read(), lake.record_quarantine.read()
    )
    timestamped = metrics.withColumn("generated_at", F.lit(now.isoformat()))
    timestamped.repartition(1).write.json(folder, ignoreNullFields=False)
    report = lake.spark.read.json(escape_glob(folder), schema=metrics.schema)
    return StageReport(
        "audit", {row.metric: row.amount for row in report.collect()}, report
    )
