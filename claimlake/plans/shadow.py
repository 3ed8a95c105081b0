"""Shadow runs: run a stage in full against an extract without modifying the extract.

The stage reads the extract's tables in place and writes to a new lake in the shared work directory. Each
entry point takes a SparkSession and the extract directory, and returns the stage's results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.gate import (
    ID_COLUMNS,
    LABEL_KEY,
    filter_invalid_recordings,
    filter_valid_recordings,
)
from claimlake.operators.joins import join_lookup, union_by_name
from claimlake.operators.returns import (
    MESSAGE_COLUMNS,
    get_messages_with_file_stem,
    with_status,
)
from claimlake.operators.rules import (
    build_gold_contributors,
    loadable,
    registry_snapshot,
    with_flags,
)
from claimlake.operators.sizing import broadcast_if_small
from claimlake.operators.states import filter_by_state, filter_by_files
from claimlake.plans.audit import audit
from claimlake.plans.compare import compare
from claimlake.plans.full_run import (
    PipelineInputs,
    get_file_outcomes,
    rerun,
    run_stages,
)
from claimlake.plans.ingest import ingest
from claimlake.plans.load import LoadRun, load
from claimlake.plans.parse import parse
from claimlake.plans.restore import restore_contributors
from claimlake.plans.returns import publish_returns
from claimlake.plans.rules import apply_rules
from claimlake.plans.stage import merge_state_log
from claimlake.sources.extract import Extract, open_extract
from claimlake.sources.lake import Lake
from claimlake.vocabulary import RULED
from claimlake.workspace import (
    run_concurrently,
    spool,
    ensure_min_partitions,
    new_work_path,
)


def create_scratch_lake(spark: SparkSession, **base_tables: DataFrame) -> Lake:
    """Create a lake in the shared work directory that contains only the rows of ``base_tables``."""
    return Lake(spark, new_work_path(spark, "lake"), **base_tables)


def create_shadow_lake(tables: Extract, **base_tables: DataFrame) -> Lake:
    """Create a scratch lake backed by the extract's file index. Only lots with state changes are written."""
    return create_scratch_lake(
        tables.spark, file_index=tables["file_index"], **base_tables
    )


def _create_lake_with_index_copy(tables: Extract, **base_tables: DataFrame) -> Lake:
    lake = create_scratch_lake(tables.spark, **base_tables)
    lake.file_index.append(tables["file_index"])
    return lake


def create_lake_for_parse(tables: Extract) -> Lake:
    """Create a shadow lake with the parse stage's inputs."""
    return create_shadow_lake(
        tables, raw_archive=ensure_min_partitions(tables["raw_archive"])
    )


def create_lake_for_load(tables: Extract) -> Lake:
    """Create a shadow lake with the load stage's inputs, deriving gold for RULED files on the fly."""
    ruled_files = filter_by_state(tables["file_index"], RULED)
    ruled_files = broadcast_if_small(ruled_files, ruled_files.count())
    gold = loadable(filter_by_files(tables["recordings"], ruled_files))
    return create_shadow_lake(
        tables,
        silver_messages=tables["messages"],
        gold_recordings=with_flags(gold, tables["registered_isrcs"]),
        gold_contributors=build_gold_contributors(
            gold, filter_by_files(tables["contributors"], ruled_files)
        ),
        ledger=tables["load_ledger"],
        target_recordings=tables["target_keys"],
    )


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index the delivered files, and return each file's outcome (NEW or REPEATED)."""
    tables = open_extract(spark, data_dir)
    return ingest(
        _create_lake_with_index_copy(tables, raw_archive=tables["raw_archive"]),
        tables["delivered_files"],
    ).rows


def parse_received_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and quarantine for lots with a RECEIVED file, and return per-file results for those lots."""
    return parse(create_lake_for_parse(open_extract(spark, data_dir))).rows


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the declared recordings into silver and the record quarantine. ``reason`` is null for silver rows."""
    recordings = open_extract(spark, data_dir)["recordings"]
    lake = create_scratch_lake(spark)
    run_concurrently(
        spark,
        lambda: lake.silver_recordings.append(filter_valid_recordings(recordings)),
        lambda: lake.record_quarantine.append(filter_invalid_recordings(recordings)),
    )
    return union_by_name(
        lake.record_quarantine.read(), lake.silver_recordings.read()
    ).select(*ID_COLUMNS, "reason")


def audit_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for silver and the record quarantine, and write the audit report."""
    recordings = open_extract(spark, data_dir)["recordings"]
    return audit(
        create_scratch_lake(
            spark,
            silver_recordings=filter_valid_recordings(recordings),
            record_quarantine=filter_invalid_recordings(recordings),
        )
    ).rows


def apply_gold_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold for lots with a PARSED file, and return the decision for each silver recording in those lots."""
    tables = open_extract(spark, data_dir)
    contributors = tables["contributors"]
    lake = create_shadow_lake(
        tables,
        silver_recordings=filter_valid_recordings(tables["recordings"]),
        silver_contributors=contributors,
        registry_snapshot=registry_snapshot(tables["registered_isrcs"]),
    )
    apply_rules(lake)

    decisions = union_by_name(lake.gold_recordings.read(), lake.gold_rejections.read())
    credit_counts = contributors.groupBy(*LABEL_KEY).agg(F.count("*").alias("credits"))
    states = lake.file_index.read().select(
        "file_id", F.col("file_state").alias("new_state")
    )
    return (
        join_lookup(decisions, credit_counts, LABEL_KEY)
        .join(states, "file_id", "left")
        .select(
            *ID_COLUMNS,
            F.coalesce("reason", F.lit("ACCEPTED")).alias("decision"),
            "duration_sec",
            "reference_date",
            "flags",
            F.coalesce(
                F.when(F.col("reason").isNull(), F.col("credits")), F.lit(0)
            ).alias("credits"),
            "new_state",
        )
    )


def load_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold recordings of RULED files into the target, and return each row's outcome and target ID."""
    outcomes = load(create_lake_for_load(open_extract(spark, data_dir))).rows
    return outcomes.select(
        "file_id",
        "message_id",
        "resource_ref",
        "isrc",
        "outcome",
        "prior_target_id",
        "target_id",
    )


def load_file_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the load per RULED file, and write control rows for the files it completes."""
    tables = open_extract(spark, data_dir)
    lake = create_shadow_lake(
        tables,
        silver_messages=tables["messages"],
        gold_recordings=loadable(tables["recordings"]),
        ledger=tables["load_ledger"],
        target_recordings=tables["target_keys"],
    )
    run = LoadRun(lake)
    run.write_control_rows()
    return run.files


def restore_target_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill contributors missing after partial loads, and return each one's row count before and after."""
    tables = open_extract(spark, data_dir)
    gold = spool(loadable(tables["recordings"]))
    lake = create_scratch_lake(
        spark,
        gold_recordings=gold,
        gold_contributors=build_gold_contributors(gold, tables["contributors"]),
        target_recordings=tables["target_keys"],
        target_contributors=tables["target_contributors"],
    )
    return restore_contributors(lake).rows


def generate_status_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status document and manifest of every loaded message, and return the documents."""
    tables = open_extract(spark, data_dir)
    messages = get_messages_with_file_stem(tables["messages"], tables["file_index"])
    statuses = with_status(tables["recordings"], tables["registered_isrcs"])
    documents = publish_returns(create_scratch_lake(spark), messages, statuses).rows
    return documents.select(
        *MESSAGE_COLUMNS,
        "status_xml",
        "sha256",
        "item_count",
        "accepted",
        "conflicts",
        "rejected",
    )


def compare_with_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold with the legacy output cell by cell, and return the verdict as a single row."""
    tables = open_extract(spark, data_dir)
    recordings = tables["recordings"]
    lake = create_scratch_lake(
        spark,
        silver_recordings=filter_valid_recordings(recordings),
        gold_recordings=loadable(recordings),
    )
    return compare(lake, tables["legacy_recordings"]).rows


def merge_file_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the state change log into the file index, and return the updated index."""
    tables = open_extract(spark, data_dir)
    index = merge_state_log(
        _create_lake_with_index_copy(tables), tables["state_changes"]
    ).rows
    return index.select(
        "file_id", "lot", "file_state", "received_at", "updated_at", "merged"
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine stages on the delivered files in an empty lake, and return each file's outcome."""
    lake = create_scratch_lake(spark)
    run_stages(lake, PipelineInputs.from_extract(open_extract(spark, data_dir)))
    return get_file_outcomes(lake)


def rerun_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages twice on the same input and return per-layer totals. Raise if the rerun is not idempotent."""
    lake = create_scratch_lake(spark)
    inputs = PipelineInputs.from_extract(open_extract(spark, data_dir))
    run_stages(lake, inputs)
    report = rerun(lake, inputs)
    if not report.ok:
        raise RuntimeError(
            f"the second run changed the lake: {report}; {'; '.join(report.findings())}"
        )
    return report.rows
