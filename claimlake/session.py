"""Spark session configuration for the lake's jobs."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from claimlake.workspace import session_settings

# Settings that the pipeline stages also apply to externally created sessions.
STAGE_SETTINGS = {
    # Prefer a shuffled hash join to a sort-merge join when one side's runtime partition sizes are within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The tables are highly compressed, so the default split size yields a few long tasks and leaves cores idle.
    "spark.sql.files.maxPartitionBytes": "16m",
}

SETTINGS = {
    **STAGE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split partitions skewed by hot join keys or large lots, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have one partition per week; listing a few years of them on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The stages reuse the same expressions many times; the default codegen cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("claimlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_stage_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that temporarily applies any ``STAGE_SETTINGS`` not already set on the session."""
    missing_settings = {
        key: value
        for key, value in STAGE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_settings)
