"""Operational reports: pending work, state transition times and backlog history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.dates import epoch_day, seconds_between
from claimlake.functions.logic import any_of, first_matching_rule
from claimlake.operators.joins import first_per_key
from claimlake.operators.ordered import (
    OrderedGroups,
    previous_non_null,
    sum_following,
    sum_preceding,
)
from claimlake.sources.extract import open_extract
from claimlake.vocabulary import (
    FINAL_STATES,
    LOADED,
    PARSED,
    QUARANTINED,
    RECEIVED,
    RULED,
)

# Maps each stage to its (input, output) file states.
STAGE_TRANSITIONS = {
    "PARSE": (RECEIVED, PARSED),
    "RULES": (PARSED, RULED),
    "LOAD": (RULED, LOADED),
}

_TRANSITION_KEY = ["from_state", "to_state"]


def file_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and lots per state. After a successful run, only final states remain."""
    by_state = open_extract(spark, data_dir)["file_index"].groupBy("file_state")
    return by_state.agg(
        F.count("*").alias("files"), F.count_distinct("lot").alias("lots")
    )


def summarize_work_queue(file_index: DataFrame) -> DataFrame:
    """Return file counts and total bytes per lot and state, with the next stage to run."""
    state = F.col("file_state")
    next_stage = first_matching_rule(
        {
            stage: state == from_state
            for stage, (from_state, _) in STAGE_TRANSITIONS.items()
        }
    )
    lot_done = F.bool_and(state.isin(*FINAL_STATES)).over(Window.partitionBy("lot"))
    return (
        file_index.groupBy("lot", "file_state")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("updated_at").alias("oldest_update"),
        )
        .withColumns({"next_stage": next_stage, "lot_done": lot_done})
    )


def lot_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pending work in each lot."""
    return summarize_work_queue(open_extract(spark, data_dir)["file_index"])


def transitions(change_log: DataFrame) -> DataFrame:
    """Return ``from_state``, ``to_state`` and ``wait_sec`` for each pair of consecutive state changes of a file."""
    changes = change_log.select(
        "file_id", "changed_at", "change_id", "file_state"
    ).distinct()
    ordered_changes = OrderedGroups.of(
        changes, ["file_id"], ["changed_at", "change_id"]
    )
    return (
        ordered_changes.scan(
            before=previous_non_null(F.struct("file_state", "changed_at"))
        )
        .rows()
        .where(F.col("before").isNotNull())
        .select(
            "file_id",
            F.col("before.file_state").alias("from_state"),
            F.col("file_state").alias("to_state"),
            seconds_between("before.changed_at", "changed_at").alias("wait_sec"),
        )
    )


def compute_transition_times(state_transitions: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum wait time per transition type.

    Percentiles use cumulative counts over a histogram, so no single task holds all wait times of a transition type.
    """
    histogram = state_transitions.groupBy(*_TRANSITION_KEY, "wait_sec").agg(
        F.count("*").alias("waits")
    )
    frequency = F.col("waits")
    ordered_histogram = OrderedGroups.of(histogram, _TRANSITION_KEY, ["wait_sec"])
    cumulative_histogram = ordered_histogram.scan(
        shorter=sum_preceding(frequency), longer=sum_following(frequency)
    )

    def percentile(percent: int) -> Column:
        cumulative_count = F.col("shorter") + frequency
        return F.min(
            F.when(
                cumulative_count * 100
                >= (cumulative_count + F.col("longer")) * percent,
                F.col("wait_sec"),
            )
        )

    wait_stats = (
        cumulative_histogram.rows()
        .groupBy(*_TRANSITION_KEY)
        .agg(
            F.sum(frequency).alias("transitions"),
            percentile(50).alias("median_sec"),
            percentile(95).alias("p95_sec"),
            F.max("wait_sec").alias("max_sec"),
        )
    )
    file_counts = state_transitions.groupBy(*_TRANSITION_KEY).agg(
        F.count_distinct("file_id").alias("files")
    )
    forward_conditions = [
        (F.col("from_state") == from_state) & (F.col("to_state") == to_state)
        for from_state, to_state in STAGE_TRANSITIONS.values()
    ]
    is_expected = any_of(
        [*forward_conditions, F.col("to_state").isin(QUARANTINED, RECEIVED)]
    )
    return wait_stats.join(file_counts, _TRANSITION_KEY).select(
        *_TRANSITION_KEY,
        "transitions",
        "files",
        "median_sec",
        "p95_sec",
        "max_sec",
        is_expected.alias("is_expected"),
    )


def stage_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wait times between file states, and flag transitions that violate the file lifecycle."""
    return compute_transition_times(
        transitions(open_extract(spark, data_dir)["state_changes"])
    )


def compute_daily_backlog(change_log: DataFrame) -> DataFrame:
    """Count the files in each state at the end of every UTC day.

    A file contributes +1 to its end-of-day state and -1 to its previous state. Summing these deltas
    avoids generating a row for every file on every day. Each window partition has at most one row per day.
    """
    changes = change_log.select(
        "file_id",
        epoch_day("changed_at").alias("day"),
        "changed_at",
        "change_id",
        "file_state",
    )
    end_of_day_states = first_per_key(
        changes, ["file_id", "day"], [F.desc("changed_at"), F.desc("change_id")]
    )
    previous_state = F.lag("file_state").over(
        Window.partitionBy("file_id").orderBy("day")
    )
    daily_deltas = (
        end_of_day_states.withColumn("left_state", previous_state)
        .select(
            "day",
            F.stack(F.lit(2), "file_state", F.lit(1), "left_state", F.lit(-1)).alias(
                "file_state", "step"
            ),
        )
        .where(F.col("file_state").isNotNull())
        .groupBy("file_state", "day")
        .agg(F.sum("step").alias("step"))
    )
    state_window = Window.partitionBy("file_state").orderBy("day")
    last_day = change_log.agg(epoch_day(F.max("changed_at"))).scalar()
    running_totals = daily_deltas.withColumns(
        {
            "files": F.sum("step").over(state_window),
            "next_day": F.lead("day").over(state_window),
        }
    )
    days = F.sequence("day", F.coalesce(F.col("next_day") - 1, last_day))
    return (
        running_totals.where(F.col("files") > 0)
        .withColumn("days", days)
        .select(F.explode("days").alias("day"), "file_state", "files")
        .select(
            F.date_from_unix_date("day").alias("backlog_date"), "file_state", "files"
        )
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily backlog from the change log."""
    return compute_daily_backlog(open_extract(spark, data_dir)["state_changes"])
