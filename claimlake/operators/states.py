"""Filters and state transitions for the file index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import first_per_key


def filter_by_state(file_index: DataFrame, *states: str) -> DataFrame:
    """Return the index rows whose state is one of ``states``."""
    return file_index.where(F.col("file_state").isin(*states))


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose ``file_id`` is in ``files``, which is expected to have one row per file."""
    return df.join(files.select("file_id"), "file_id", "left_semi")


def apply_state_changes(file_index: DataFrame, changes: DataFrame) -> DataFrame:
    """Set each file in ``changes`` to its ``new_state`` and refresh ``updated_at``. Unknown ids are ignored."""
    is_changed = F.col("new_state").isNotNull()
    return (
        file_index.join(changes.select("file_id", "new_state"), "file_id", "left")
        .withColumn("file_state", F.coalesce("new_state", "file_state"))
        .withColumn(
            "updated_at",
            F.when(is_changed, F.current_timestamp()).otherwise(F.col("updated_at")),
        )
        .drop("new_state")
    )


def apply_change_log(file_index: DataFrame, change_log: DataFrame) -> DataFrame:
    """Merge a change log into the index, marking the updated rows in a ``merged`` column.

    Each file's latest change is applied only if it is strictly newer than the file's index row.
    """
    changes = change_log.select(
        "file_id", F.col("file_state").alias("logged_state"), "changed_at", "change_id"
    )
    latest_changes = first_per_key(
        changes, ["file_id"], [F.desc("changed_at"), F.desc("change_id")]
    )
    is_newer = F.coalesce(F.col("changed_at") > F.col("updated_at"), F.lit(False))
    return (
        file_index.join(latest_changes, "file_id", "left")
        .withColumns(
            {
                "merged": is_newer,
                "file_state": F.when(is_newer, F.col("logged_state")).otherwise(
                    F.col("file_state")
                ),
                "updated_at": F.greatest("updated_at", "changed_at"),
            }
        )
        .select(*file_index.columns, "merged")
    )
