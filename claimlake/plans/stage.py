"""Shared stage utilities: lot selection, file state transitions and reporting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.sizing import broadcast_if_small
from claimlake.operators.states import (
    filter_by_state,
    filter_by_files,
    apply_change_log,
    apply_state_changes,
)
from claimlake.sources.lake import Lake
from claimlake.vocabulary import RECEIVED
from claimlake.workspace import checkpoint, run_with_metrics

# Display limit only: a stage's counts, and any report it writes, include all findings.
MAX_DISPLAYED_FINDINGS = 10


@dataclass(frozen=True)
class StageReport:
    """Result of a stage run. ``rows`` holds the details, and ``findings()`` returns human-readable messages."""

    stage: str
    counts: Mapping[str, int | None]
    rows: DataFrame
    ok: bool = True
    findings: Callable[[], Iterable[str]] = tuple

    def __str__(self) -> str:
        counts = ", ".join(f"{name} {count}" for name, count in self.counts.items())
        return f"{self.stage}: {'ok' if self.ok else 'FAILED'} ({counts})"


@dataclass(frozen=True)
class StageScope:
    """A stage's pending files (``waiting``), their ``lots``, and all ``files`` in those lots.

    ``waiting`` is broadcast if small. Both DataFrames read the index lazily, so they are invalid after ``advance()``.
    """

    lake: Lake
    lots: list[str]
    files: DataFrame
    waiting: DataFrame

    @classmethod
    def awaiting(cls, lake: Lake, state: str) -> StageScope:
        """Build the scope for the files in ``state``."""
        return cls.around(lake, lambda index: filter_by_state(index, state))

    @classmethod
    def around(
        cls, lake: Lake, file_filter: Callable[[DataFrame], DataFrame]
    ) -> StageScope:
        """Build the scope for the filtered index rows. Only lots are collected: one per week, regardless of volume."""
        index = lake.file_index.read()
        files_per_lot = dict(file_filter(index).groupBy("lot").count().collect())
        lots = sorted(files_per_lot)
        files = index.where(F.col("lot").isin(lots))
        return cls(
            lake,
            lots,
            files,
            broadcast_if_small(file_filter(files), sum(files_per_lot.values())),
        )

    def advance(self, changes: DataFrame) -> None:
        """Write each file's ``new_state`` to the index. This must be the last step of a stage."""
        self.lake.file_index.replace_lots(
            apply_state_changes(self.files, changes), self.lots
        )


def send_back(lake: Lake, file_ids: DataFrame) -> StageReport:
    """Reset files to RECEIVED so that the next run reprocesses their lots. Unknown IDs are ignored."""
    scope = StageScope.around(lake, lambda index: filter_by_files(index, file_ids))
    files, counts = run_with_metrics(
        checkpoint, filter_by_files(scope.files, file_ids), files=F.count("*")
    )
    scope.advance(files.withColumn("new_state", F.lit(RECEIVED)))
    return StageReport("send-back", {**counts, "lots": len(scope.lots)}, files)


def merge_state_log(lake: Lake, change_log: DataFrame) -> StageReport:
    """Merge a state change log into the file index, rewriting only lots that contain a changed file."""
    index, metrics = run_with_metrics(
        checkpoint,
        apply_change_log(lake.file_index.read(), change_log),
        merged=F.count_if("merged"),
        lots=F.collect_set(F.when(F.col("merged"), F.col("lot"))),
    )
    lake.file_index.replace_lots(
        index.where(F.col("lot").isin(metrics["lots"])), metrics["lots"]
    )
    return StageReport("merge-states", {"merged": metrics["merged"]}, index)
