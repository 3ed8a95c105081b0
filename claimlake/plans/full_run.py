"""Daily pipeline: run all nine stages in order and summarize the resulting tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.logic import alias_columns
from claimlake.operators.joins import union_by_name
from claimlake.plans.audit import audit
from claimlake.plans.compare import compare
from claimlake.plans.ingest import ingest
from claimlake.plans.load import load
from claimlake.plans.parse import parse
from claimlake.plans.reconcile import reconcile
from claimlake.plans.registry import refresh_registry
from claimlake.plans.returns import generate_returns
from claimlake.plans.rules import apply_rules
from claimlake.plans.stage import StageReport
from claimlake.session import use_stage_settings
from claimlake.sources.csv_exports import (
    LEGACY_EXPORT,
    REGISTRY_EXPORT,
    read_legacy_export,
    read_registry_export,
)
from claimlake.sources.extract import Extract
from claimlake.sources.inbox import read_inbox
from claimlake.sources.lake import Lake
from claimlake.workspace import checkpoint, spool

# Tables whose row counts show whether a run added data. Status returns are counted separately.
COUNTED_TABLES = (
    "file_index",
    "silver_messages",
    "silver_recordings",
    "silver_contributors",
    "file_quarantine",
    "record_quarantine",
    "registry_snapshot",
    "gold_recordings",
    "gold_contributors",
    "gold_rejections",
    "ledger",
    "target_recordings",
    "return_items",
)


@dataclass(frozen=True)
class PipelineInputs:
    """The pipeline's three external inputs. Each is read lazily by the stage that needs it.

    If ``export_folder`` is set, status returns are also exported there as files, and those files are reconciled.
    """

    deliveries: Callable[[], DataFrame]
    registry: Callable[[], DataFrame]
    legacy: Callable[[], DataFrame]
    export_folder: str | None = None

    @classmethod
    def from_inbox(
        cls,
        spark: SparkSession,
        inbox: str,
        registry_path: str | None = None,
        legacy_path: str | None = None,
    ) -> PipelineInputs:
        """Create inputs from lot folders of XML files and the two CSV exports, which default to the inbox root."""
        return cls(
            partial(read_inbox, spark, inbox),
            partial(
                read_registry_export,
                spark,
                registry_path or f"{inbox}/{REGISTRY_EXPORT}",
            ),
            lambda: spool(
                read_legacy_export(spark, legacy_path or f"{inbox}/{LEGACY_EXPORT}")
            ),
        )

    @classmethod
    def from_extract(cls, tables: Extract) -> PipelineInputs:
        """Create inputs from the tables of an extract."""
        return cls(
            lambda: tables["delivered_files"],
            lambda: tables["registered_isrcs"],
            lambda: tables["legacy_recordings"],
        )


STAGES: dict[str, Callable[[Lake, PipelineInputs], StageReport]] = {
    "ingest": lambda lake, inputs: ingest(lake, inputs.deliveries()),
    "parse": lambda lake, _: parse(lake),
    "audit": lambda lake, _: audit(lake),
    "registry": lambda lake, inputs: refresh_registry(lake, inputs.registry()),
    "rules": lambda lake, _: apply_rules(lake),
    "load": lambda lake, _: load(lake),
    "returns": lambda lake, inputs: generate_returns(lake, inputs.export_folder),
    "reconcile": lambda lake, inputs: reconcile(
        lake, export_folder=inputs.export_folder
    ),
    "compare": lambda lake, inputs: compare(lake, inputs.legacy()),
}


def iter_stage_reports(
    lake: Lake, inputs: PipelineInputs, stages: Iterable[str] = STAGES
) -> Iterator[StageReport]:
    """Run stages in order and yield each report. A report that isn't ok doesn't stop later stages."""
    lake.prepare()
    for stage in stages:
        with use_stage_settings(lake.spark):
            report = STAGES[stage](lake, inputs)
        yield report


def run_stages(
    lake: Lake, inputs: PipelineInputs, stages: Iterable[str] = STAGES
) -> dict[str, StageReport]:
    """Run stages in order and return their reports by name."""
    return {report.stage: report for report in iter_stage_reports(lake, inputs, stages)}


def count_rows_by_layer(group_keys: list[str], **layers: DataFrame) -> DataFrame:
    """Count each layer's rows by ``group_keys`` in a single shuffle, returning one column per layer."""
    tagged = union_by_name(
        *(
            df.select(*group_keys, F.lit(name).alias("layer"))
            for name, df in layers.items()
        )
    )
    return tagged.groupBy(*group_keys).agg(
        *alias_columns({name: F.count_if(F.col("layer") == name) for name in layers})
    )


def get_layer_totals(lake: Lake) -> DataFrame:
    """Return a snapshot of the current ``row_count`` of each ``layer``."""
    layers = {name: lake.tables[name].read() for name in COUNTED_TABLES}
    layers["returns"] = lake.outbox.read().where(F.col("revision") == 1)
    return checkpoint(
        count_rows_by_layer([], **layers).unpivot(
            [], list(layers), "layer", "row_count"
        )
    )


def rerun(lake: Lake, inputs: PipelineInputs) -> StageReport:
    """Check idempotency by rerunning all stages on an up-to-date lake. No layer's row count may change."""
    totals_before = get_layer_totals(lake).withColumnRenamed("row_count", "after_first")
    reports = run_stages(lake, inputs)
    totals = totals_before.join(
        get_layer_totals(lake).withColumnRenamed("row_count", "after_second"), "layer"
    )
    changed_layers = totals.where(
        F.col("after_first") != F.col("after_second")
    ).collect()
    counts = {
        "changed_layers": len(changed_layers),
        "indexed": reports["ingest"].counts["new"],
        "inserted": reports["load"].counts["inserted"],
        "rewritten": reports["returns"].counts["written"],
    }
    lines = [
        f"{row.layer}: {row.after_first} rows before, {row.after_second} after"
        for row in changed_layers
    ]
    return StageReport(
        "rerun", counts, totals, ok=not any(counts.values()), findings=lambda: lines
    )


def get_file_outcomes(lake: Lake) -> DataFrame:
    """Summarize the outcome of each indexed file and its recordings from the stored tables."""
    counts = count_rows_by_layer(
        ["file_id"],
        quarantined=lake.record_quarantine.read(),
        rejected=lake.gold_rejections.read(),
        accepted=lake.gold_recordings.read(),
        inserted=lake.target_recordings.read(),
    )
    returns = lake.current_returns().select(
        "file_id", F.col("sha256").alias("return_sha256")
    )
    return (
        lake.file_index.read()
        .select("file_id", "lot", "file_name", F.col("file_state").alias("final_state"))
        .join(
            lake.file_quarantine.read().select("file_id", "reason"), "file_id", "left"
        )
        .join(
            lake.silver_messages.read().select("file_id", "message_id"),
            "file_id",
            "left",
        )
        .join(counts, "file_id", "left")
        .fillna(0)
        .join(returns, "file_id", "left")
    )
