"""Load stage: write gold rows to the target exactly once.

Writes happen in a fixed order: recordings, their contributors, control rows, the ledger, then file
states. Each write is idempotent and adds only missing rows, so a load that is interrupted between or
during writes is completed by the next run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators.loading import (
    TARGET_KEY,
    summarize_file_completion,
    outcome_counts,
    get_load_candidates,
    plan_load,
    target_contributors,
    filter_by_outcome,
)
from claimlake.operators.sizing import narrowed
from claimlake.operators.states import filter_by_state, filter_by_files
from claimlake.plans.stage import StageScope, StageReport
from claimlake.sources.lake import Lake
from claimlake.vocabulary import INSERTED, LOADED, RECOVERED, RULED
from claimlake.workspace import checkpoint, run_with_metrics


class LoadRun:
    """A single load of all RULED files, fully planned before anything is written."""

    def __init__(self, lake: Lake, held_back: Column | None = None):
        self.lake = lake
        self.scope = StageScope.awaiting(lake, RULED)
        lots, ledger = self.scope.lots, lake.ledger.read()
        candidates = get_load_candidates(
            lake.gold_recordings.covering(lots), self.scope.waiting, ledger
        )
        self.outcomes, row_metrics = run_with_metrics(
            checkpoint,
            plan_load(candidates, lake.target_recordings.read(), ledger, held_back),
            **outcome_counts(),
            resumed=F.count_if(_is_partially_loaded()),
        )
        self.files, file_metrics = run_with_metrics(
            checkpoint,
            summarize_file_completion(
                filter_by_state(self.scope.files, RULED),
                self.outcomes,
                lake.silver_messages.covering(lots),
            ),
            files=F.count_if(F.col("new_state") == LOADED),
        )
        self.counts = {**file_metrics, **row_metrics}

    def commit_target(self) -> None:
        """Write the new recordings, then their contributors, then the control rows."""
        if self.counts["inserted"]:
            self.lake.target_recordings.append(
                filter_by_outcome(self.outcomes, INSERTED)
            )
        self._write_contributors()
        self.write_control_rows()

    def write_control_rows(self) -> None:
        """Append a control row for each completed file that doesn't already have one."""
        if self.counts["files"]:
            control_table = self.lake.target_control
            control_rows = self._completed().select(
                "file_id", F.col("control_message_id").alias("message_id")
            )
            control_table.append(
                control_rows.join(control_table.read(), "file_id", "left_anti")
            )

    def finish(self) -> StageReport:
        """Record the committed rows in the ledger, then mark the completed files as LOADED."""
        if self.counts["inserted"] or self.counts["recovered"]:
            self.lake.ledger.append(
                filter_by_outcome(self.outcomes, INSERTED, RECOVERED)
            )
        if self.counts["files"]:
            self.scope.advance(self._completed())
        return StageReport(
            "load", self.counts, self.outcomes, ok=not self.counts["failed"]
        )

    def _completed(self) -> DataFrame:
        return self.files.where(F.col("new_state") == LOADED)

    def _write_contributors(self) -> None:
        if not (self.counts["inserted"] or self.counts["resumed"]):
            return
        key_columns = ["target_id", "file_id", *TARGET_KEY]
        contributors = filter_by_files(
            self.lake.gold_contributors.covering(self.scope.lots), self.scope.waiting
        )
        to_insert = target_contributors(
            filter_by_outcome(self.outcomes, INSERTED).select(*key_columns),
            contributors,
        )
        if self.counts["resumed"]:
            partially_loaded = (
                self.outcomes.where(_is_partially_loaded())
                .select(*key_columns)
                .distinct()
            )
            existing = narrowed(
                self.lake.target_contributors.read(),
                partially_loaded,
                ["target_id"],
                self.counts["resumed"],
            )
            to_insert = to_insert.union(
                target_contributors(partially_loaded, contributors).exceptAll(
                    existing.select(*to_insert.columns)
                )
            )
        self.lake.target_contributors.append(to_insert)


def _is_partially_loaded() -> Column:
    """Match rows that an earlier load of the same file inserted but never recorded in the ledger."""
    return (F.col("outcome") == RECOVERED) & (
        F.col("prior_file_id") == F.col("file_id")
    )


def load(lake: Lake, held_back: Column | None = None) -> StageReport:
    """Load the gold recordings of all RULED files. Rows that match ``held_back`` are deferred to a later run."""
    run = LoadRun(lake, held_back)
    run.commit_target()
    return run.finish()
