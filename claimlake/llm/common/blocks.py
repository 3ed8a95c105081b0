"""Shuffle large numbers of small integer records as compressed blocks, one row per shard rather than per record."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

from claimlake.llm.common.arrays import mix64, run_bounds

_BLOCK_SCHEMA = "shard long, block binary"
_RECORDS_PER_SHARD = 1 << 20


def shard_count(spark: SparkSession, num_records: int) -> int:
    """Return enough shards for each to fit in task memory, and at least as many as there are shuffle partitions."""
    return max(
        num_records // _RECORDS_PER_SHARD,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def scatter_gather(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    reduce_fn: Callable[[int, pa.Table], pa.RecordBatch],
) -> GroupedData:
    """Shuffle the blocks from ``map_fn`` by shard, apply ``reduce_fn`` to each, and group results by document shard.

    Results must be built with :func:`partition_by_document`. Those that ``map_fn`` emits directly bypass ``reduce_fn``.
    """

    def reduce_shard(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        return (
            group if key[0].as_py() < 0 else pa.table(reduce_fn(key[0].as_py(), group))
        )

    return (
        df.mapInArrow(map_fn, _BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(reduce_shard, _BLOCK_SCHEMA)
        .groupBy("shard")
    )


def partition_by_document(
    num_shards: int, doc_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition records into blocks by document id, using negative shard ids."""
    return partition_by_shard(
        ~(mix64(doc_ids.view(np.uint64)).view(np.int64) % num_shards), doc_ids, *columns
    )


def partition_by_shard(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one compressed block per shard, preserving their order. All columns must be 64-bit."""
    min_shard_id = shard_ids.min(initial=0)
    order = np.argsort(
        (shard_ids - min_shard_id).astype(
            np.min_scalar_type(shard_ids.max(initial=0) - min_shard_id)
        ),
        kind="stable",
    )
    bounds = run_bounds(shard_ids[order])
    # Split values into byte planes: corresponding bytes of adjacent values compress well when stored contiguously.
    planes = (
        np.stack([column.take(order) for column in columns])
        .view(np.uint8)
        .reshape(len(columns), len(order), 8)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(planes[:, start:end].transpose(0, 2, 1).copy().data)
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        {"shard": shard_ids[order[bounds[:-1]]], "block": pa.array(blocks, pa.binary())}
    )


def unpack_blocks(table: pa.Table, num_columns: int) -> np.ndarray:
    """Decompress all blocks in ``table`` and return their records as one array per column."""
    blocks = [
        np.frombuffer(zstandard.decompress(block), np.uint8)
        for block in table["block"].to_pylist()
    ]
    planes = np.concatenate(
        [block.reshape(num_columns, 8, -1) for block in blocks], axis=2
    )
    return np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(np.int64)[:, :, 0]
