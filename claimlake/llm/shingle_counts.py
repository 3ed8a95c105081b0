"""Find the word shingles that each document shares with others, along with their document frequencies.

Most shingles in a corpus occur once. They cannot contribute to an intersection, so a join needs only their count.
Shingles are shuffled to shards by hash to compute document frequencies. Each shard assigns its shared shingles
ids that are much more compact than their hashes, and these are shuffled again by document. The most frequent
shingles are hot keys that would overload a shard, so they are pre-aggregated map-side and skip the first shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from claimlake.llm.common.arrays import (
    lengths_to_bounds,
    gram_hashes,
    mix64,
    concat_ranges,
    run_bounds,
)
from claimlake.llm.common.blocks import (
    partition_by_shard,
    partition_by_document,
    unpack_blocks,
    shard_count,
    scatter_gather,
)
from claimlake.llm.common.texts import LOWER_CASE, Texts, iter_chunks

_CHUNK_BYTES = 6 << 20
_FREQUENT_IN_CHUNK = 4
_FREQUENT_IN_CORPUS = 500
_MAX_FREQUENT = 1 << 18


class SharedShingles(NamedTuple):
    """Flattened shared shingles for a group of documents, sorted by ascending frequency within each document.

    ``holders`` is each shingle's document frequency, and ``leaders`` is a representative document containing it.
    For the most frequent shingles, ``holders`` excludes the chunks in which they are rare. Both values are
    consistent across all occurrences of a shingle.
    """

    doc_ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray

    @classmethod
    def of(cls, group: pa.Table) -> SharedShingles:
        """Unpack one group produced by :func:`group_shared_shingles`."""
        records = unpack_blocks(group, 4)
        doc_ids, shingles, doc_freqs, leaders = records[
            :, np.lexsort(records[[1, 2, 0]])
        ]
        is_size = doc_freqs == 0
        bounds = np.append(np.flatnonzero(is_size), len(doc_ids))
        bounds -= np.arange(len(bounds))
        return cls(
            doc_ids[is_size],
            shingles[is_size],
            bounds,
            shingles[~is_size],
            doc_freqs[~is_size],
            leaders[~is_size],
        )


def group_shared_shingles(texts: DataFrame, width: int) -> GroupedData:
    """Build bounded-size groups for :meth:`SharedShingles.of`. Each document belongs to exactly one group."""
    spark = texts.sparkSession
    total_shingles, frequent = _frequent_shingles(texts, width)
    n_shards = shard_count(spark, total_shingles)
    frequent_bc = spark.sparkContext.broadcast(
        [column.to_numpy() for column in frequent.columns]
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_index = pd.Index(frequent_bc.value[0])
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            chunk_doc_ids, (shingles, sizes) = chunk[
                "doc_id"
            ].to_numpy(), _shingle_sets(chunk, width)
            doc_ids, indices = np.repeat(
                chunk_doc_ids, sizes
            ), frequent_index.get_indexer(shingles)
            is_rare, zeros = indices < 0, np.zeros_like(sizes)
            yield partition_by_shard(
                shingles[is_rare] % n_shards, doc_ids[is_rare], shingles[is_rare]
            )
            indices = indices[~is_rare]
            precounted = (
                doc_ids[~is_rare],
                n_shards << 32 | indices,
                *(column[indices] for column in frequent_bc.value[1:]),
            )
            # A document frequency of zero marks a record that stores the size of the document's shingle set.
            yield partition_by_document(
                n_shards,
                *map(
                    np.concatenate,
                    zip(precounted, (chunk_doc_ids, sizes, zeros, zeros)),
                ),
            )

    def count_shingles(shard: int, group: pa.Table) -> pa.RecordBatch:
        doc_ids, shingles = unpack_blocks(group, 2)
        order = shingles.argsort()
        runs = run_bounds(shingles[order])
        doc_freqs = np.diff(runs)
        starts, doc_freqs = runs[:-1][doc_freqs > 1], doc_freqs[doc_freqs > 1]
        doc_ids = doc_ids[order[concat_ranges(starts, doc_freqs)]]
        shingle_ids = shard << 32 | np.arange(len(doc_freqs))
        leaders = np.minimum.reduceat(doc_ids, lengths_to_bounds(doc_freqs)[:-1])
        return partition_by_document(
            n_shards,
            doc_ids,
            *(
                np.repeat(column, doc_freqs)
                for column in (shingle_ids, doc_freqs, leaders)
            ),
        )

    return scatter_gather(texts, partition_shingles, count_shingles)


def _frequent_shingles(texts: DataFrame, width: int) -> tuple[int, pa.Table]:
    """Return the total size of all shingle sets, and the top-k frequent shingles with their ``holders`` and ``leader``."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size=_CHUNK_BYTES):
            shingles, sizes = _shingle_sets(chunk, width)
            distinct, doc_freqs = np.unique_counts(shingles)
            distinct = distinct[doc_freqs >= _FREQUENT_IN_CHUNK]
            doc_freqs = doc_freqs[doc_freqs >= _FREQUENT_IN_CHUNK]
            indices = pd.Index(distinct).get_indexer(shingles)
            leaders = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(
                leaders,
                indices[indices >= 0],
                np.repeat(chunk["doc_id"].to_numpy(), sizes)[indices >= 0],
            )
            yield pa.record_batch(
                {"shingle": distinct, "holders": doc_freqs, "leader": leaders}
            )
            yield pa.record_batch(
                {
                    "shingle": pa.nulls(1, pa.int64()),
                    "holders": [len(shingles)],
                    "leader": [0],
                }
            )

    partial_counts = texts.mapInArrow(
        count_per_chunk, "shingle long, holders long, leader long"
    )
    counts = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("leader").alias("leader")
    )
    # The row with a null shingle holds the grand total, so it sorts first.
    candidates = counts.where(
        F.col("shingle").isNull() | (F.col("holders") >= _FREQUENT_IN_CORPUS)
    )
    top = (
        candidates.orderBy(F.desc("holders"), "shingle")
        .limit(_MAX_FREQUENT + 1)
        .toArrow()
    )
    return sum(top["holders"][:1].to_pylist()), top[1:]


def _shingle_sets(docs: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened 64-bit hashes of each document's distinct shingles, and the count per document."""
    shingle_sets, sizes = [], []
    for chunk in iter_chunks([docs]):
        texts = Texts.of(chunk["text"]).translated(LOWER_CASE)
        words = texts.words()
        lengths = np.diff(words.bounds)
        # Zero-pad texts shorter than the shingle width, so that the whole text becomes a single shingle.
        padded_bounds = lengths_to_bounds(np.maximum(lengths, width))
        word_hashes = np.zeros(padded_bounds[-1], np.uint64)
        word_hashes[concat_ranges(padded_bounds[:-1], lengths)] = texts.hashes(words)
        counts = (np.diff(padded_bounds) - width + 1) * (lengths > 0)
        shingles = mix64(
            gram_hashes(word_hashes, width)[concat_ranges(padded_bounds[:-1], counts)]
        )
        bounds = lengths_to_bounds(counts)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        distinct_indices = run_bounds(
            shingles, np.repeat(np.arange(len(counts)), counts)
        )[:-1]
        shingle_sets.append(shingles[distinct_indices].view(np.int64))
        sizes.append(np.diff(np.searchsorted(distinct_indices, bounds)))
    return np.concatenate(shingle_sets), np.concatenate(sizes)
