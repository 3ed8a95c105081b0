"""Rules stage: apply the business rules to split silver into gold and rejections."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimlake.operators.joins import union_by_name
from claimlake.operators.rules import (
    accepted,
    build_gold_contributors,
    count_rule_decisions,
    rejected,
    with_snapshot_flags,
)
from claimlake.operators.states import filter_by_files
from claimlake.plans.stage import StageScope, StageReport
from claimlake.sources.lake import Lake
from claimlake.vocabulary import PARSED, RULED
from claimlake.workspace import checkpoint, run_concurrently


def apply_rules(lake: Lake) -> StageReport:
    """Rebuild gold for every lot that contains a PARSED file, using the current registry snapshot.

    The report covers only the files that transition to RULED, not other files in the same lots.
    """
    scope = StageScope.awaiting(lake, PARSED)
    silver = lake.silver_recordings.read_lots(scope.lots)
    contributors = lake.silver_contributors.covering(scope.lots)
    snapshot = lake.registry_snapshot.read()

    gold = accepted(silver)
    run_concurrently(
        lake.spark,
        lambda: lake.gold_recordings.replace_lots(
            with_snapshot_flags(gold, snapshot), scope.lots
        ),
        lambda: lake.gold_contributors.replace_lots(
            build_gold_contributors(gold, contributors), scope.lots
        ),
        lambda: lake.gold_rejections.replace_lots(rejected(silver), scope.lots),
    )
    decisions = union_by_name(
        lake.gold_recordings.read_lots(scope.lots),
        lake.gold_rejections.read_lots(scope.lots),
    )
    summary = checkpoint(
        count_rule_decisions(filter_by_files(decisions, scope.waiting))
    )
    scope.advance(scope.waiting.withColumn("new_state", F.lit(RULED)))
    return StageReport(
        "rules", {row.metric: row.amount for row in sorted(summary.collect())}, summary
    )
