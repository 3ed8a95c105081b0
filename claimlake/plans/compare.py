"""Compare stage: check gold against the legacy system's output. Passes only if all differences are explained."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimlake.functions.logic import total
from claimlake.operators.families import JOIN_KEY
from claimlake.operators.parity import (
    ParityComparison,
    prepare_legacy_side,
    prepare_new_side,
    summarize_parity,
)
from claimlake.plans.stage import MAX_DISPLAYED_FINDINGS, StageReport
from claimlake.sources.lake import Lake
from claimlake.workspace import checkpoint


def compare(lake: Lake, legacy: DataFrame) -> StageReport:
    """Count equal, explained and unexplained cells. Findings rank difference families and list unexplained cells."""
    new_side = prepare_new_side(
        lake.gold_recordings.read(), lake.silver_recordings.read()
    )
    comparison = ParityComparison(new_side, prepare_legacy_side(legacy))
    cell_counts = comparison.tally().drop(*JOIN_KEY)
    totals = checkpoint(
        cell_counts.agg(*(total(name).alias(name) for name in cell_counts.columns))
    )
    summary = summarize_parity(totals)
    counts = summary.first().asDict()
    ok = counts.pop("ok")

    def iter_findings() -> Iterator[str]:
        families = comparison.family_ranking(totals).where(
            F.col("family_rank").isNotNull()
        )
        for family in families.orderBy("family_rank").collect():
            yield f"{family.cells} x {family.verdict}: {family.description}"
        if not ok:
            unexplained = comparison.first_unexplained(MAX_DISPLAYED_FINDINGS).collect()
            yield from islice(
                (
                    _format_difference(row)
                    for row in unexplained
                    for _ in range(row.weight)
                ),
                MAX_DISPLAYED_FINDINGS,
            )

    return StageReport("compare", counts, summary, ok, iter_findings)


def _format_difference(difference: Row) -> str:
    prefix = f"unexplained {difference.message_id} {difference.isrc} {difference.column_name}"
    return f"{prefix}: new {difference.new_value!r}, legacy {difference.legacy_value!r}"
