"""Remove every long byte substring that occurs more than once in a corpus, using a :class:`SuffixIndex`.

The index finds suffixes that share a prefix. These are sorted to full depth, once forwards and once
backwards from their anchor, and the two longest common prefix (LCP) arrays determine exactly which of the
surrounding windows are duplicates. Suffix pairs are never enumerated. The few skewed prefixes with too many
suffixes for one task are split by :mod:`claimlake.llm.common.crowds`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from claimlake.llm.common.anchors import (
    LOCATION_COLUMNS,
    collect_rows_per_text,
    explode_listed,
    rebatch_by_seed,
    with_contexts,
)
from claimlake.llm.common.arrays import (
    lengths_to_bounds,
    list_column,
    merge_spans,
    concat_ranges,
)
from claimlake.llm.common.crowds import match_skewed_seeds, find_skewed_seeds
from claimlake.llm.common.inputs import prepare_texts
from claimlake.llm.common.texts import Texts, iter_chunks
from claimlake.llm.suffix_index import SuffixIndex
from claimlake.sources.folders import TemporaryFolder
from claimlake.workspace import scratch, get_shared_folder, spool


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, batches: int = 4
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at another position in the corpus.

    All occurrences are removed, including overlapping ones and those within one document; matches never cross
    document boundaries. The result has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes,
    which may end mid-character. It does not depend on the number of ``batches`` used to build the temporary index.

    Null text is treated as empty, and text is never truncated. Identical texts with different ids count as
    duplicates of each other. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored,
    and empty input returns no rows.
    """
    spark = docs.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark), "suffixes")
    with SuffixIndex(spark, folder.path, min_bytes) as index:
        index.add(docs, batches)
        deduplicated = remove_indexed_repeats(docs, index)
    folder.remove()
    return deduplicated


def remove_indexed_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like :func:`remove_repeated_bytes`, for the documents of all batches already added to ``index``."""
    texts = prepare_texts(docs)
    ties = index.ties()
    min_bytes = index.min_bytes

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _repeated_spans(suffixes, min_bytes)
            for suffixes in rebatch_by_seed(batches)
        )

    with scratch(docs.sparkSession):
        skewed_seeds = find_skewed_seeds(ties)
        contexts = with_contexts(
            texts, skewed_seeds.drop(ties), min_bytes, by_words=False
        )
        by_seed = contexts.repartition("seed").sortWithinPartitions("seed")
        spans = spool(
            by_seed.mapInArrow(find_spans, "doc_id long, start long, end long")
        )
        if skewed_seeds:
            skewed_matches = match_skewed_seeds(
                texts,
                skewed_seeds.keep(ties),
                min_bytes,
                by_words=False,
                spare_first=False,
            )
            spans = spans.union(spool(skewed_matches.select(*spans.columns)))
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return collect_rows_per_text(texts, spans, "left").mapInArrow(_remove_spans, schema)


def _repeated_spans(suffixes: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the span covered by each anchor's duplicate windows. They all contain the anchor, so it is contiguous."""
    doc_ids, anchors, first, last = (
        suffixes[name].to_numpy() for name in LOCATION_COLUMNS
    )
    data, bounds = Texts.of(suffixes["context"])
    windows = sliding_window_view(np.pad(data, min_bytes), min_bytes)
    anchor_pos = bounds[:-1] + anchors - first
    forward = _SortedSuffixes(windows[anchor_pos + min_bytes])
    backward = _SortedSuffixes(windows[anchor_pos, ::-1])
    starts = np.zeros_like(anchors)
    ends = np.zeros_like(anchors)
    row_bits = len(anchors).bit_length()
    min_offsets = anchors - last
    max_offsets = anchors - first
    for offset in range(max_offsets.max() + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        window_keys = forward.classes(
            rows, min_bytes - offset
        ) << row_bits | backward.classes(rows, offset)
        sorted_keys = np.sort(window_keys << row_bits | rows)
        match_indices = np.flatnonzero(
            (sorted_keys[1:] ^ sorted_keys[:-1]) >> row_bits == 0
        )
        duplicate_rows = (
            sorted_keys[np.concatenate([match_indices, match_indices + 1])]
            & (1 << row_bits) - 1
        )
        starts[duplicate_rows] = window_starts = anchors[duplicate_rows] - offset
        ends[duplicate_rows] = np.maximum(
            ends[duplicate_rows], window_starts + min_bytes
        )
    return pa.record_batch({"doc_id": doc_ids, "start": starts, "end": ends}).filter(
        ends > 0
    )


class _SortedSuffixes:
    """The lexicographic rank of each row of bytes, and the LCP array of the sorted rows."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        order = rows.view(f"S{rows.shape[1]}").ravel().argsort(kind="stable")
        sorted_rows = rows[order]
        mismatches = np.pad(
            sorted_rows[1:] != sorted_rows[:-1], ((1, 0), (0, 1)), constant_values=True
        )
        self._ranks = order.argsort()
        self._common = mismatches.argmax(axis=1)

    def classes(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return equivalence class ids. Rows share an id if and only if their first ``prefix_length`` bytes match."""
        return np.cumsum(self._common < prefix_length)[self._ranks[rows]]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        (data, bounds), (rows, spans) = Texts.of(chunk["text"]), explode_listed(chunk)
        first_indices, ends = merge_spans(spans["start"], spans["end"], rows)
        rows = rows[first_indices]
        starts = spans["start"][first_indices]
        span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
        remaining_bytes = np.delete(
            data, concat_ranges(bounds[rows] + starts, ends - starts)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": list_column(
                    span_bounds,
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                ),
                "kept": Texts(
                    remaining_bytes,
                    bounds - lengths_to_bounds(ends - starts)[span_bounds],
                ).column(),
            }
        )
