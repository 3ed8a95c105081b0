"""Find duplicate windows for skewed seeds, which have too many anchors for one task.

A skewed seed is expanded to its full windows, which are distributed evenly across shards by a 128-bit hash. Equal
windows within a chunk are matched map-side and only the first occurrences are shuffled, so duplicate texts
emit each window once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common.anchors import with_contexts
from claimlake.llm.common.arrays import (
    gram_hashes,
    merge_spans,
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
from claimlake.llm.common.texts import Texts, iter_chunks
from claimlake.operators.sizing import HotKeys, group_limit, narrowed
from claimlake.workspace import checkpoint, run_with_metrics

MATCH_COLUMNS = ("doc_id", "start", "end", "source_id", "source_start")
MATCH_SCHEMA = ", ".join(f"{name} long" for name in MATCH_COLUMNS)

_CHUNK_BYTES = 1 << 20
_MIN_SKEW_THRESHOLD = 200


def find_skewed_seeds(anchors: DataFrame) -> HotKeys:
    """Return the seeds whose anchor count exceeds the per-task limit or half the average partition size."""
    num_partitions = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return HotKeys(
        anchors,
        ["seed"],
        min(
            max(anchors.count() // num_partitions // 2, _MIN_SKEW_THRESHOLD),
            group_limit(anchors),
        ),
    )


def match_skewed_seeds(
    texts: DataFrame,
    anchors: DataFrame,
    window_size: int,
    by_words: bool,
    spare_first: bool,
) -> DataFrame:
    """Return the spans covered by the anchors' duplicate windows.

    With ``spare_first``, a window is a duplicate only if it also occurs in a smaller ``doc_id``, and one such
    occurrence is reported as the source. Otherwise every occurrence is a duplicate and is its own source.
    """
    window_counts = anchors.groupBy("doc_id").agg(
        F.sum(F.col("last") - F.col("first") + 1).alias("windows")
    )
    window_counts, metrics = run_with_metrics(
        checkpoint, window_counts, docs=F.count("*"), windows=F.sum("windows")
    )
    num_shards = shard_count(texts.sparkSession, metrics["windows"])

    def match_windows(windows: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the matches and the representative windows, given each window's two hashes, document id and start."""
        hash_high, hash_low, doc_ids, starts = windows = windows[
            :, np.lexsort(windows[::-1])
        ]
        runs = run_bounds(hash_high, hash_low)
        run_starts, run_lengths = (
            np.repeat(values, np.diff(runs)) for values in (runs[:-1], np.diff(runs))
        )
        duplicates = np.flatnonzero(
            doc_ids != doc_ids[run_starts] if spare_first else run_lengths > 1
        )
        sources = run_starts[duplicates] if spare_first else duplicates
        match_starts = starts[duplicates]
        first_indices, ends = merge_spans(
            match_starts,
            match_starts + window_size,
            doc_ids[duplicates],
            doc_ids[sources],
            match_starts - starts[sources],
        )
        duplicates = duplicates[first_indices]
        sources = sources[first_indices]
        matches = partition_by_document(
            num_shards,
            doc_ids[duplicates],
            starts[duplicates],
            ends,
            doc_ids[sources],
            starts[sources],
        )
        return (
            matches,
            windows[:, doc_ids == doc_ids[run_starts] if spare_first else runs[:-1]],
        )

    def scatter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "context", _CHUNK_BYTES):
            matches, representatives = match_windows(
                _hash_windows(chunk, window_size, by_words)
            )
            yield from (
                matches,
                partition_by_shard(representatives[0] % num_shards, *representatives),
            )

    contexts = with_contexts(
        narrowed(texts, window_counts, ["doc_id"], metrics["docs"]),
        anchors,
        window_size,
        by_words,
    )
    groups = scatter_gather(
        contexts,
        scatter_windows,
        lambda _, group: match_windows(unpack_blocks(group, 4))[0],
    )
    return groups.applyInArrow(_merge_matches, MATCH_SCHEMA)


def _hash_windows(
    chunk: pa.RecordBatch, window_size: int, by_words: bool
) -> np.ndarray:
    contexts = Texts.of(chunk["context"])
    if by_words:
        words = contexts.words()
        symbols, bounds = contexts.hashes(words), words.bounds
    else:
        symbols, bounds = mix64(contexts.data.astype(np.uint64)), contexts.bounds
    counts = np.diff(bounds) - window_size + 1
    window_starts = concat_ranges(bounds[:-1], counts)
    hashes = (
        mix64(gram_hashes(values, window_size)[window_starts]).view(np.int64)
        for values in (symbols, mix64(symbols))
    )
    return np.stack(
        [
            *hashes,
            np.repeat(chunk["doc_id"].to_numpy(), counts),
            concat_ranges(chunk["first"].to_numpy(), counts),
        ]
    )


def _merge_matches(group: pa.Table) -> pa.Table:
    doc_ids, starts, ends, source_ids, source_starts = unpack_blocks(
        group, len(MATCH_COLUMNS)
    )
    first_indices, ends = merge_spans(
        starts, ends, doc_ids, source_ids, starts - source_starts
    )
    return pa.table(
        [
            doc_ids[first_indices],
            starts[first_indices],
            ends,
            source_ids[first_indices],
            source_starts[first_indices],
        ],
        MATCH_COLUMNS,
    )
