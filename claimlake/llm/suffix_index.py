"""An incremental index of document batches, stored as a logarithmic number of sparse suffix arrays.

Each batch gets its own suffix array, which is merge-joined against every existing level to find suffixes
that share a prefix. It then becomes a level, and levels with equal batch counts are merged like carries in a
binary counter (Bentley and Saxe, 1980). After ``n`` batches there are at most ``log2(n) + 1`` levels, and each
suffix has been rewritten at most that many times.

The arrays are sparse: they store only suffixes at anchors, and every long match contains an anchor. An entry holds
a location in the text and the suffix's prefix, ``head``, so scans and merges never read the
documents. Suffixes with the same head are *ties*. An array stores them as a single entry with a count, which avoids
hot keys. Their locations are stored separately, to be sorted later by the subsequent bytes of the text.

Each level is a table bucketed and sorted by head. All levels use the same bucketing, so scans and merges are
sort-merge joins without a shuffle or a sort.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.common.anchors import LOCATION_COLUMNS, LOCATION_SCHEMA, winnow
from claimlake.llm.common.arrays import gram_hashes, mix64
from claimlake.llm.common.inputs import prepare_texts
from claimlake.llm.common.texts import Texts, iter_chunks
from claimlake.operators.joins import keep_matching, union_by_name
from claimlake.sources.folders import TemporaryFolder, escape_glob
from claimlake.sources.tables import Table, empty_dataframe
from claimlake.workspace import scratch, session_settings

HEAD_BYTES = 32

_ENTRY_SCHEMA = f"head binary, suffixes long, {LOCATION_SCHEMA}"
_MANIFEST_SCHEMA = (
    "batches int, min_bytes int, buckets int, levels array<string>, ties array<string>"
)
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class _Level(NamedTuple):
    table: str
    path: str
    made_here: TemporaryFolder | None


class SuffixIndex:
    """A suffix index in ``folder`` for matches of at least ``min_bytes``. Use as a context manager, with a single writer.

    An existing index keeps its original settings. An addition is committed when its manifest row is written;
    a failure before then leaves the index unchanged. Levels created and then compacted by the same instance
    are deleted. Superseded levels from earlier runs remain on disk, but the manifest no longer references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 200,
        buckets: int | None = None,
    ):
        self._spark, self._folder = spark, folder
        self._manifest = Table(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)
        initial_state = (
            0,
            min_bytes,
            buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            [],
            [],
        )
        latest_commit = self._manifest.read().orderBy(F.desc("batches")).first()
        self.batches, self.min_bytes, self._buckets, level_paths, self._ties = (
            latest_commit or initial_state
        )
        self._levels = [self._open(path) for path in level_paths]

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_) -> None:
        for level in self._levels:
            self._spark.sql(f"DROP TABLE {level.table}")

    def levels(self) -> list[DataFrame]:
        """Return the suffix arrays, largest first: each ``head``, its ``suffixes`` count, and its location if unique."""
        return [self._spark.table(level.table) for level in self._levels]

    def ties(self) -> DataFrame:
        """Return the location of every suffix that shares its head with another, and the head's hash as ``seed``."""
        schema = f"seed long, {LOCATION_SCHEMA}"
        if not self._ties:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*map(escape_glob, self._ties))

    def add(self, docs: DataFrame, n_batches: int = 1) -> None:
        """Index documents, hash-partitioned into ``n_batches`` batches. Their ids must not already be indexed."""
        levels = list(self._levels)
        total_batches = self.batches
        superseded = []
        ties_folder = TemporaryFolder(self._spark, self._folder, "ties")
        with scratch(self._spark) as materialize, session_settings(
            self._spark, _SORTED_BUCKET_SCAN_CONF
        ):
            sampled = materialize(_sample_suffixes(prepare_texts(docs), self.min_bytes))
            for batch in range(n_batches):
                suffixes = sampled.where(
                    F.pmod(F.xxhash64("doc_id"), n_batches) == batch
                )
                new_level = self._write(_entries(suffixes))
                self._scan(suffixes, new_level, levels).write.parquet(
                    ties_folder.path, mode="append"
                )
                total_batches += 1
                while len(levels) >= total_batches.bit_count():
                    merge_inputs = levels.pop(), new_level
                    new_level = self._write(
                        _merge_levels(*map(self._read, merge_inputs))
                    )
                    superseded += [
                        level for level in merge_inputs if level in self._levels
                    ]
                    self._discard(
                        [level for level in merge_inputs if level not in self._levels]
                    )
                levels.append(new_level)
        self._commit(total_batches, levels, ties_folder)
        self._discard(superseded)

    def _scan(
        self, suffixes: DataFrame, new_level: _Level, levels: list[_Level]
    ) -> DataFrame:
        """Find ties within a batch and against each level. Ties of entries with a count above 1 are already recorded."""
        new_entries = self._read(new_level)
        tie_dfs = [
            keep_matching(suffixes, new_entries.where(F.col("suffixes") > 1), ["head"])
        ]
        for level in levels:
            pairs = _sort_merge_join(new_entries, self._read(level), "inner")
            tie_dfs.append(
                pairs.select("head", F.inline(F.array("left", "right"))).where(
                    F.col("suffixes") == 1
                )
            )
        return union_by_name(*tie_dfs).select(
            F.xxhash64("head").alias("seed"), *LOCATION_COLUMNS
        )

    def _commit(
        self, total_batches: int, levels: list[_Level], ties_folder: TemporaryFolder
    ) -> None:
        for folder in filter(
            None, [ties_folder, *(level.made_here for level in levels)]
        ):
            folder.keep()
        row = (
            total_batches,
            self.min_bytes,
            self._buckets,
            [level.path for level in levels],
            [*self._ties, ties_folder.path],
        )
        manifest_entry = (
            self._spark.range(0, 1, 1, 1)
            .select(*map(F.lit, row))
            .toDF(*self._manifest.schema.names)
        )
        manifest_entry.write.parquet(self._manifest.path, mode="append")
        self.batches, self._levels, self._ties = total_batches, levels, row[-1]

    def _read(self, level: _Level) -> DataFrame:
        return self._spark.table(level.table)

    def _write(self, entries: DataFrame) -> _Level:
        folder = TemporaryFolder(self._spark, self._folder, "level")
        table = _unique_table_name()
        entries.write.bucketBy(self._buckets, "head").sortBy("head").saveAsTable(
            table, "parquet", path=folder.path
        )
        return _Level(table, folder.path, folder)

    def _open(self, path: str) -> _Level:
        table = _unique_table_name()
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = (
            f"CLUSTERED BY (head) SORTED BY (head) INTO {self._buckets} BUCKETS"
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return _Level(table, path, None)

    def _discard(self, levels: list[_Level]) -> None:
        for level in levels:
            self._spark.sql(f"DROP TABLE {level.table}")
            if level.made_here:
                level.made_here.remove()


def _unique_table_name() -> str:
    return f"suffix_level_{uuid.uuid4().hex}"


def _sample_suffixes(texts: DataFrame, min_bytes: int) -> DataFrame:
    head_bytes = min(HEAD_BYTES, (min_bytes + 1) // 2)

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_hashes = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
        for chunk in iter_chunks(batches):
            data, bounds = Texts.of(chunk["text"])
            head_hashes = gram_hashes(byte_hashes.take(data), head_bytes)
            anchors, locations = winnow(
                head_hashes, head_bytes, min_bytes, chunk["doc_id"].to_numpy(), bounds
            )
            heads = sliding_window_view(np.pad(data, (0, head_bytes)), head_bytes)[
                anchors
            ].ravel()
            yield pa.record_batch(
                {
                    "head": Texts(
                        heads, head_bytes * np.arange(len(anchors) + 1)
                    ).column(),
                    **locations,
                }
            )

    return texts.mapInArrow(winnow_batches, f"head binary, {LOCATION_SCHEMA}")


def _entries(suffixes: DataFrame) -> DataFrame:
    return suffixes.groupBy("head").agg(
        F.count("*").alias("suffixes"),
        *(F.max(name).alias(name) for name in LOCATION_COLUMNS),
    )


def _sort_merge_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    entry = F.struct("suffixes", *LOCATION_COLUMNS)
    left = left.select("head", entry.alias("left"))
    right = right.select("head", entry.alias("right"))
    return left.join(right.hint("merge"), "head", how)


def _merge_levels(older: DataFrame, newer: DataFrame) -> DataFrame:
    suffix_count = F.zeroifnull("left.suffixes") + F.zeroifnull("right.suffixes")
    locations = (
        F.coalesce(f"left.{name}", f"right.{name}").alias(name)
        for name in LOCATION_COLUMNS
    )
    return _sort_merge_join(older, newer, "full").select(
        "head", suffix_count.alias("suffixes"), *locations
    )
