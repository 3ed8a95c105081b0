"""Recovery drills: interrupt a stage in a shadow lake, rerun it, and show that no data is lost or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.loading import filter_by_outcome
from claimlake.operators.states import filter_by_state, filter_by_files
from claimlake.plans.full_run import count_rows_by_layer
from claimlake.plans.load import LoadRun, load
from claimlake.plans.parse import ParseRun, parse
from claimlake.plans.shadow import create_lake_for_load, create_lake_for_parse
from claimlake.sources.extract import open_extract
from claimlake.vocabulary import INSERTED, RECEIVED, RECOVERED
from claimlake.workspace import checkpoint


def parse_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the parse stage after writing two of its five tables, rerun it, and count the stored rows per lot."""
    lake = create_lake_for_parse(open_extract(spark, data_dir))
    ParseRun(lake).write("silver_messages", "silver_recordings")
    pending_at_stop = checkpoint(
        filter_by_state(lake.file_index.read(), RECEIVED).select("lot")
    )
    parse(lake)
    return count_rows_by_layer(
        ["lot"],
        received_at_stop=pending_at_stop,
        received_at_end=filter_by_state(lake.file_index.read(), RECEIVED),
        message_rows=lake.silver_messages.read(),
        silver_rows=lake.silver_recordings.read(),
        contributor_rows=lake.silver_contributors.read(),
        refused_files=lake.file_quarantine.read(),
        quarantined_rows=lake.record_quarantine.read(),
    )


def load_recover_lost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between the target and ledger writes, rerun it, and report ledger recovery per file."""
    lake = create_lake_for_load(open_extract(spark, data_dir))
    interrupted_run = LoadRun(lake)
    interrupted_run.commit_target()
    rerun_outcomes = load(lake).rows
    counts = count_rows_by_layer(
        ["file_id"],
        first_inserted=filter_by_outcome(interrupted_run.outcomes, INSERTED),
        second_inserted=filter_by_outcome(rerun_outcomes, INSERTED),
        recovered=filter_by_outcome(rerun_outcomes, RECOVERED),
        ledger_rows=lake.ledger.read(),
    )
    files = filter_by_files(lake.file_index.read(), interrupted_run.files)
    final_state = F.col("file_state").alias("final_state")
    return (
        files.join(counts, "file_id", "left")
        .select(*counts.columns, final_state)
        .fillna(0)
    )
