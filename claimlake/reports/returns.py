"""Reports on current recording statuses and how they differ from the returns already sent to partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.logic import alias_columns, pushdown_barrier
from claimlake.functions.manifests import STATUS_COUNTS, parse_manifest
from claimlake.operators.returns import (
    build_return_items,
    get_loaded_messages,
    with_item_numbers,
    status_counts,
    with_status,
)
from claimlake.sources.extract import Extract, open_extract


def _get_messages_and_statuses(tables: Extract) -> tuple[DataFrame, DataFrame]:
    messages = get_loaded_messages(tables["messages"], tables["file_index"])
    return messages, with_status(tables["recordings"], tables["registered_isrcs"])


def status_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every recording in a loaded message, numbered as in its status document."""
    return with_item_numbers(
        build_return_items(*_get_messages_and_statuses(open_extract(spark, data_dir)))
    )


def find_outdated_returns(
    messages: DataFrame, statuses: DataFrame, sent_returns: DataFrame
) -> DataFrame:
    """Find messages whose manifest has all three status counts and differs from the current counts in at least one."""
    current_columns = list(STATUS_COUNTS.values())
    sent_columns = [f"sent_{column}" for column in current_columns]
    manifests = sent_returns.withColumn(
        "stated", pushdown_barrier(parse_manifest(F.col("manifest")))
    )
    sent_counts = manifests.select("file_id", "stated.by_status.*")
    return (
        messages.join(sent_counts.toDF("file_id", *sent_columns).dropna(), "file_id")
        .join(
            statuses.groupBy("file_id").agg(*alias_columns(status_counts())),
            "file_id",
            "left",
        )
        .fillna(0, current_columns)
        .where(F.array(*sent_columns) != F.array(*current_columns))
    )


def stale_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sent returns whose status counts are stale under the current registry and rules."""
    tables = open_extract(spark, data_dir)
    return find_outdated_returns(
        *_get_messages_and_statuses(tables), tables["sent_returns"]
    )
