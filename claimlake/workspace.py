"""Intermediate results that outlive executors, kept in the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimlake.functions.logic import alias_columns
from claimlake.sources.folders import TemporaryFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="claimlake-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage so the result survives the loss of executors or inputs."""
    get_shared_folder(rows.sparkSession)
    # A checkpoint preserves column expression IDs, which can make a join back to its source fail.
    return rows.toDF(*rows.columns).checkpoint()


def spool(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize like :func:`checkpoint`, but as Parquet for column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = f"{folder or TemporaryFolder(spark, get_shared_folder(spark)).path}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`spool` function whose tables are deleted on exit.

    Within the context, a job's shuffle files are cleaned up as soon as its table is written, so peak disk
    usage for a chain of large steps is that of the largest step rather than their sum.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark), "scratch")
    try:
        with session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
            yield partial(spool, folder=folder.path)
    finally:
        folder.remove()


def run_with_metrics(
    action: Callable[[DataFrame], Any], rows: DataFrame, /, **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Run ``action(rows)`` and return its result along with the metrics observed in the same pass."""
    observation = Observation()
    result = action(rows.observe(observation, *alias_columns(metrics)))
    return result, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan up to the default parallelism. Scans with enough partitions are not shuffled."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
