"""Streaming jobs over file state change events, which can arrive late or be duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.dates import SECONDS_PER_DAY, epoch_day, add_seconds
from claimlake.operators.joins import join_lookup
from claimlake.sources.extract import open_extract
from claimlake.sources.tables import BatchTable, KeyedTable, SnapshotTable
from claimlake.streaming.job import StreamJob
from claimlake.vocabulary import FINAL_STATES, RECEIVED
from claimlake.workspace import run_concurrently, new_work_path

# Window offset from midnight UTC: each run day starts with the morning run.
RUN_DAY_START = "6 hours"
LATE_AFTER_SEC = 3600

FILE_STATES_SCHEMA = (
    "file_id string, file_state string, change_id bigint, changed_at timestamp, first_changed_at timestamp, "
    "changes bigint, receipts bigint"
)
THROUGHPUT_SCHEMA = "day_start timestamp, file_state string, changes bigint, late_changes bigint, last_changed_at timestamp"
RECEIPTS_SCHEMA = (
    "change_id bigint, file_id string, received_at timestamp, due_at timestamp"
)
COMPLETIONS_SCHEMA = "file_id string, day int, first_at timestamp, last_at timestamp"


class FileStateJob(StreamJob):
    """Upserts the latest state of each file. Out-of-order events are counted but never overwrite a newer state."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.states = KeyedTable(
            spark, f"{folder}/states", FILE_STATES_SCHEMA, ["file_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_change = F.max(F.struct("changed_at", "change_id", "file_state"))
        return (
            stream_df.dropDuplicates(["change_id"])
            .groupBy("file_id")
            .agg(
                *(
                    latest_change[name].alias(name)
                    for name in ("file_state", "change_id", "changed_at")
                ),
                F.min("changed_at").alias("first_changed_at"),
                F.count("*").alias("changes"),
                F.count_if(F.col("file_state") == RECEIVED).alias("receipts"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.states.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.states.read()


def stream_file_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the change stream and return the current state of each file."""
    job = FileStateJob(spark, new_work_path(spark, "states"))
    return job.catch_up(open_extract(spark, data_dir).stream("state_changes"))


class StageThroughputJob(StreamJob):
    """Counts transitions into each state per run day. The table has few rows per day and is fully overwritten."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.counts = SnapshotTable(spark, f"{folder}/counts", THROUGHPUT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.col("logged_at") > add_seconds("changed_at", LATE_AFTER_SEC)
        return (
            stream_df.dropDuplicates(["change_id"])
            .groupBy(
                F.window("changed_at", "24 hours", startTime=RUN_DAY_START),
                "file_state",
            )
            .agg(
                F.count("*").alias("changes"),
                F.count_if(is_late).alias("late_changes"),
                F.max("changed_at").alias("last_changed_at"),
            )
            .withColumn("day_start", F.col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.replace(batch_df)

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_stage_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and late-arriving transition counts for each state and run day."""
    job = StageThroughputJob(spark, new_work_path(spark, "throughput"))
    return job.catch_up(open_extract(spark, data_dir).stream("state_changes"))


def find_sla_breaches(receipts_df: DataFrame, completions_df: DataFrame) -> DataFrame:
    """Return receipts whose file does not reach a final state between ``received_at`` and ``due_at``.

    The 24-hour SLA window spans two consecutive UTC days, so only a file's last completion on the
    first day and first completion on the second need to be checked. This avoids joining each receipt
    to every completion of its file.
    """
    boundary_times = F.stack(
        F.lit(2),
        "day",
        "last_at",
        F.lit(None),
        F.col("day") - 1,
        F.lit(None),
        "first_at",
    )
    daily_bounds_df = (
        completions_df.select(
            "file_id", boundary_times.alias("day", "same_day", "next_day")
        )
        .groupBy("file_id", "day")
        .agg(F.max("same_day").alias("same_day"), F.min("next_day").alias("next_day"))
    )
    is_sla_met = (F.col("same_day") >= F.col("received_at")) | (
        F.col("next_day") <= F.col("due_at")
    )
    dated_receipts_df = receipts_df.withColumn("day", epoch_day("received_at"))
    return (
        join_lookup(dated_receipts_df, daily_bounds_df, ["file_id", "day"])
        .where(~is_sla_met.eqNullSafe(True))
        .select(*receipts_df.columns)
    )


class OverdueFileJob(StreamJob):
    """Maintains alerts for receipts with no final state within a day. A late-arriving completion can retract one.

    The maximum event time in the log serves as the current time. Each micro-batch checks its new receipts
    against the stored completions for the relevant days, and previously open receipts against its new completions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.endings = BatchTable(spark, f"{folder}/endings", COMPLETIONS_SCHEMA)
        self.clock = BatchTable(spark, f"{folder}/clock", "latest_at timestamp")
        # Alternate between two tables so a replayed batch can still read the previous batch's open receipts.
        self.open_receipts = [
            SnapshotTable(spark, f"{folder}/open_receipts_{index}", RECEIPTS_SCHEMA)
            for index in (0, 1)
        ]
        self.alerts = SnapshotTable(spark, f"{folder}/alerts", RECEIPTS_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.withColumn("day", epoch_day("changed_at"))
        completions_df = (
            changes_df.where(F.col("file_state").isin(*FINAL_STATES))
            .groupBy("file_id", "day")
            .agg(
                F.min("changed_at").alias("first_at"),
                F.max("changed_at").alias("last_at"),
            )
        )
        (min_day,), *_ = run_concurrently(
            batch_df.sparkSession,
            changes_df.agg(F.min("day")).first,
            lambda: self.endings.write_batch(completions_df, batch_id),
            lambda: self.clock.write_batch(
                changes_df.agg(F.max("changed_at").alias("latest_at")).dropna(),
                batch_id,
            ),
        )
        receipts_df = changes_df.where(F.col("file_state") == RECEIVED).select(
            "change_id",
            "file_id",
            F.col("changed_at").alias("received_at"),
            add_seconds("changed_at", SECONDS_PER_DAY).alias("due_at"),
        )
        newly_open_df = find_sla_breaches(
            receipts_df, self.endings.read().where(F.col("day") >= F.lit(min_day))
        )
        previous_snapshot = self.open_receipts[(batch_id - 1) % 2]
        current_snapshot = self.open_receipts[batch_id % 2]
        still_open_df = find_sla_breaches(
            previous_snapshot.read(), self.endings.read_batch(batch_id)
        )
        current_snapshot.replace(newly_open_df.unionByName(still_open_df).distinct())

        max_event_time = self.clock.read().agg(F.max("latest_at")).scalar()
        self.alerts.replace(
            current_snapshot.read().where(F.col("due_at") < max_event_time)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_overdue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for files that do not reach a final state within a day of being received."""
    job = OverdueFileJob(spark, new_work_path(spark, "overdue"))
    return job.catch_up(open_extract(spark, data_dir).stream("state_changes"))
