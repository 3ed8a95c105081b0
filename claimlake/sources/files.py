"""List, read and write individual files on the executors.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, and fail on names
containing a colon. These helpers use Arrow instead, so a folder must be a path mounted on every executor or an
HDFS, S3, GCS or Azure URI. File paths are relative to that folder.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"

# Concurrent file operations per task, to hide remote storage latency.
MAX_CONCURRENT_FILES = 16


def list_files(
    spark: SparkSession, folder: str, subfolders: Sequence[str]
) -> DataFrame:
    """List the files in the given subfolders non-recursively, using one task per subfolder."""
    location = _location(folder)
    names = list(subfolders)

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open(location)
        for name in (
            names[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            files = [
                info
                for info in file_system.get_file_info(fs.FileSelector(f"{root}/{name}"))
                if info.is_file
            ]
            paths = pa.array(
                [f"{name}/{info.base_name}" for info in files], pa.string()
            )
            sizes = pa.array([info.size for info in files], pa.int64())
            mtimes = pa.array(
                [info.mtime_ns // 1000 for info in files], pa.timestamp("us", "UTC")
            )
            yield from pa.table(
                [paths, sizes, mtimes], ["file_path", "size_bytes", "modified_at"]
            ).to_batches(10_000)

    return spark.range(0, len(names), 1, max(len(names), 1)).mapInArrow(
        list_batches, LISTING_SCHEMA
    )


def read_file_bytes(folder: str, path: Column) -> Column:
    """Return the bytes of the file at ``path``, or null if it is missing. Files are read only for rows that need them."""
    location = _location(folder)

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root = _open(location)
        with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
            for paths in batches:
                for start in range(0, len(paths), MAX_CONCURRENT_FILES):
                    chunk = paths[start : start + MAX_CONCURRENT_FILES].to_pylist()
                    yield pa.array(
                        pool.map(
                            lambda name: _read(file_system, f"{root}/{name}"), chunk
                        ),
                        pa.binary(),
                    )

    return F.arrow_udf(read_batches, "binary")(path)


def write_files(df: DataFrame, folder: str, paths: Mapping[str, Column]) -> None:
    """For each row, write each column named in ``paths`` to its mapped path, in order. Null values are skipped.

    Each file is written under a hidden temporary name and then renamed, so readers never see a partial file and
    tasks are safe to retry.
    """
    location = _location(folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open(location)

        def write_row(files: list[dict]) -> None:
            for file in files:
                _write(file_system, f"{root}/{file['path']}", file["content"])

        with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "rows": [
                            len(list(pool.map(write_row, batch["files"].to_pylist())))
                        ]
                    }
                )

    files = [
        F.struct(path.alias("path"), F.col(name).cast("binary").alias("content"))
        for name, path in paths.items()
    ]
    non_null_files = F.filter(F.array(*files), lambda file: file["content"].isNotNull())
    df.select(non_null_files.alias("files")).mapInArrow(
        write_batches, "rows bigint"
    ).count()


def _location(folder: str) -> str:
    """Normalize ``folder`` to an absolute path or an Arrow-compatible URI."""
    folder = re.sub("^s3[an]:", "s3:", re.sub("^file:(//)?", "", folder))
    return folder if "://" in folder else os.path.abspath(folder)


def _open(location: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(location)
        if "://" in location
        else (fs.LocalFileSystem(), location)
    )


def _read(file_system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression=None) as source:
            return source.read()
    except OSError:
        if file_system.get_file_info(path).is_file:
            raise
        return None


def _write(file_system: fs.FileSystem, path: str, content: bytes) -> None:
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        sink.write(content)
    file_system.move(temp_path, path)
