"""Folder utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they don't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A randomly named temporary folder in ``parent``, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "spool"):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def keep(self) -> None:
        """Prevent the folder from being deleted on application exit."""
        self._file_system.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def is_non_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return True if the folder exists and is not empty."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    )


def list_folder_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of folders matching a glob pattern. Intended for small listings, such as lots."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(match.getPath().getName() for match in matches if match.isDirectory())


def finish_partition_swaps(spark: SparkSession, table_path: str) -> None:
    """Recover staged partitions left behind when Spark crashed during a partition overwrite.

    Spark deletes the old partition and then renames the staged one, so neither is visible in between.
    If the old partition was deleted, the staged one is guaranteed to be complete. A partition that did not
    exist before the overwrite may be recovered with only some of its rows, so that write must be retried.
    """
    file_system, pattern = _get_filesystem_and_path(
        spark, f"{escape_glob(table_path)}/.spark-staging-*/*=*"
    )
    for staged in sorted(
        file_system.globStatus(pattern) or [],
        key=lambda status: -status.getModificationTime(),
    ):
        _, partition_path = _get_filesystem_and_path(
            spark, f"{table_path}/{staged.getPath().getName()}"
        )
        if not file_system.exists(partition_path) and not file_system.rename(
            staged.getPath(), partition_path
        ):
            raise OSError(f"could not restore {partition_path.toString()}")
