"""Streaming jobs that process declared recordings and recordings exported by the legacy system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.logic import total
from claimlake.operators.families import JOIN_KEY
from claimlake.operators.joins import flag_matching, keep_matching, union_by_name
from claimlake.operators.loading import (
    plan_load,
    violates_target_constraints,
    filter_by_outcome,
)
from claimlake.operators.parity import (
    DIFFERENCE_COLUMNS,
    ParityComparison,
    prepare_legacy_side,
)
from claimlake.operators.rules import loadable, with_snapshot_flags
from claimlake.operators.sizing import narrowed
from claimlake.plans.shadow import create_scratch_lake
from claimlake.reports.parity import build_comparison
from claimlake.sources.extract import open_extract
from claimlake.sources.lake import Lake
from claimlake.sources.tables import BatchTable
from claimlake.streaming.job import StreamJob
from claimlake.vocabulary import INSERTED, RECOVERED
from claimlake.workspace import (
    checkpoint,
    run_with_metrics,
    run_concurrently,
    spool,
    new_work_path,
)

PARITY_METRICS = (
    "legacy_rows",
    "only_legacy",
    "common_rows",
    "equal_cells",
    "explained_cells",
    "unexplained_cells",
)


class ContinuousLoad(StreamJob):
    """Inserts each micro-batch's accepted recordings whose keys are not in the target, then updates the ledger.

    Replays are idempotent because the batch's keys are already in the target and the ledger. The registry,
    ledger and target are filtered by the batch's keys at scan time.
    """

    def __init__(self, lake: Lake):
        super().__init__(f"{lake.base}/streams/load")
        self.lake = lake

    def store(self, batch: DataFrame, batch_id: int) -> None:
        gold, metrics = run_with_metrics(
            checkpoint,
            loadable(batch).where(~violates_target_constraints()),
            rows=F.count("*"),
        )
        ledger = self.lake.ledger.read()
        ledger_key = ["file_id", *JOIN_KEY]
        registered = narrowed(
            self.lake.registry_snapshot.read(), gold, ["isrc"], metrics["rows"]
        )
        flagged = with_snapshot_flags(gold, registered).withColumn(
            "file_name", F.lit("")
        )
        candidates = flag_matching(
            flagged,
            narrowed(ledger, gold, ledger_key, metrics["rows"]),
            ledger_key,
            "in_ledger",
        )
        outcomes = checkpoint(
            plan_load(candidates, self.lake.target_recordings.read(), ledger)
        )
        self.lake.target_recordings.append(filter_by_outcome(outcomes, INSERTED))
        self.lake.ledger.append(filter_by_outcome(outcomes, INSERTED, RECOVERED))

    def result(self) -> DataFrame:
        inserted = self.lake.target_recordings.stored()
        return inserted.select(
            *JOIN_KEY,
            "target_id",
            "file_id",
            "title",
            "duration_sec",
            "reference_date",
            "holder_id",
        )


def stream_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted recordings as they arrive, deduplicated by message and ISRC, and return the inserted rows."""
    tables = open_extract(spark, data_dir)
    job = ContinuousLoad(
        create_scratch_lake(spark, target_recordings=tables["target_keys"])
    )
    return job.catch_up(tables.stream("recordings"))


class ShadowParityJob(StreamJob):
    """Compares each micro-batch of legacy rows with the static ``new`` DataFrame, accumulating counts across batches.

    Unexplained differences are written with each batch, with their occurrence count in ``weight``.
    """

    def __init__(self, spark: SparkSession, folder: str, new: DataFrame):
        super().__init__(folder)
        self.new = spool(new)
        metrics_ddl = ", ".join(f"{name} bigint" for name in PARITY_METRICS)
        self.tallies = BatchTable(
            spark, f"{folder}/tallies", f"message_id string, {metrics_ddl}"
        )
        differences_ddl = ", ".join(f"{name} string" for name in DIFFERENCE_COLUMNS)
        self.unexplained = BatchTable(
            spark, f"{folder}/unexplained", f"{differences_ddl}, weight bigint"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        legacy, metrics = run_with_metrics(
            checkpoint, prepare_legacy_side(batch), rows=F.count("*")
        )
        matched_new = keep_matching(
            narrowed(self.new, legacy, JOIN_KEY, metrics["rows"]), legacy, JOIN_KEY
        )
        comparison = ParityComparison(checkpoint(matched_new), legacy)
        parity_counts = union_by_name(
            comparison.tally(),
            legacy.select("message_id", F.lit(1).alias("legacy_rows")),
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.tallies.write_batch(
                _aggregate_by_message(parity_counts), batch_id
            ),
            lambda: self.unexplained.write_batch(comparison.unexplained(), batch_id),
        )

    def result(self) -> DataFrame:
        return _aggregate_by_message(self.tallies.read())


def _aggregate_by_message(parity_counts: DataFrame) -> DataFrame:
    return parity_counts.groupBy("message_id").agg(
        *(total(name).alias(name) for name in PARITY_METRICS)
    )


def stream_shadow_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy rows with the gold layer as they are exported, and return running counts per message."""
    tables = open_extract(spark, data_dir)
    job = ShadowParityJob(
        spark, new_work_path(spark, "parity"), build_comparison(tables).new
    )
    return job.catch_up(tables.stream("legacy_recordings"))
