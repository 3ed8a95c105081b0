"""Select anchors: content-defined positions that are the same for identical text windows, wherever they occur.

Each window selects its n-gram with the smallest hash (Schleimer et al., "Winnowing", 2003). Adjacent windows
usually select the same one, so one ``anchor`` represents all windows that start from ``first`` to ``last``. Two
windows can be equal only if their anchors have the same n-gram, called the ``seed``. Positions are measured in
symbols, which are bytes or words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common.arrays import sequence_indices, batch_slices, run_bounds
from claimlake.llm.common.texts import Texts, iter_chunks

LOCATION_COLUMNS = ("doc_id", "anchor", "first", "last")
LOCATION_SCHEMA = "doc_id long, anchor long, first long, last long"

_WINDOWS_PER_BATCH = 1 << 16
_CONTEXT_BYTES_PER_BATCH = 1 << 22


def winnow(
    hashes: np.ndarray,
    gram_size: int,
    window_size: int,
    doc_ids: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Select anchors from the texts' 32-bit n-gram hashes and return their indices and :data:`LOCATION_COLUMNS`."""
    grams_per_window = window_size - gram_size + 1
    selected = [np.zeros(0, np.uint32)]
    for start in range(0, len(hashes) - grams_per_window + 1, _WINDOWS_PER_BATCH):
        batch = hashes[start : start + _WINDOWS_PER_BATCH + grams_per_window - 1]
        minima = batch.astype(np.uint64) << np.uint64(32)
        width = 1
        minima |= np.arange(start, start + len(batch), dtype=np.uint64)
        while step := min(width, grams_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        selected.append(minima.astype(np.uint32))
    selected = np.concatenate(selected)
    runs = run_bounds(selected)
    anchors = selected[runs[:-1]].astype(np.int64)
    doc_indices = sequence_indices(bounds, anchors)
    first, last = np.maximum(runs[:-1], bounds[doc_indices]), np.minimum(
        runs[1:] - 1, bounds[doc_indices + 1] - window_size
    )
    anchors, doc_indices, first, last = (
        column[first <= last] for column in (anchors, doc_indices, first, last)
    )
    return anchors, dict(
        zip(
            LOCATION_COLUMNS,
            [
                doc_ids[doc_indices],
                *(column - bounds[doc_indices] for column in (anchors, first, last)),
            ],
        )
    )


def collect_rows_per_text(texts: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join each text to its distinct ``rows``, collected in the array column ``listed``. Each text is shuffled once."""
    distinct_rows = F.collect_set(
        F.struct(*(name for name in rows.columns if name != "doc_id"))
    )
    return texts.join(
        rows.groupBy("doc_id").agg(distinct_rows.alias("listed")), "doc_id", how
    )


def explode_listed(chunk: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Explode the ``listed`` column, returning each element's parent row index and its fields."""
    elements = chunk["listed"].flatten()
    row_indices = np.repeat(
        np.arange(len(chunk)), chunk["listed"].value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, {
        field.name: values.to_numpy()
        for field, values in zip(elements.type, elements.flatten())
    }


def with_contexts(
    texts: DataFrame, anchors: DataFrame, window_size: int, by_words: bool
) -> DataFrame:
    """Add ``context`` to each anchor: the text from the start of its first window to the end of its last."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            chunk_texts, (row_indices, fields) = Texts.of(
                chunk["text"]
            ), explode_listed(chunk)
            words = chunk_texts.words() if by_words else None
            offsets = (words.bounds if by_words else chunk_texts.bounds)[row_indices]
            starts = offsets + fields["first"]
            ends = offsets + fields["last"] + window_size
            if by_words:
                starts = words.starts[starts]
                ends = words.ends[ends - 1]
            locations = pa.record_batch(
                {"doc_id": chunk["doc_id"].take(row_indices), **fields}
            )
            # A periodic text has an anchor in every period, so its contexts can be far larger than the text itself.
            for batch in batch_slices(ends - starts, _CONTEXT_BYTES_PER_BATCH):
                yield locations[batch].append_column(
                    "context", pa.array(chunk_texts.cut(starts[batch], ends[batch]))
                )

    texts_with_anchors = collect_rows_per_text(
        texts, anchors.select(*LOCATION_COLUMNS, "seed"), "inner"
    )
    return texts_with_anchors.mapInArrow(
        extract_contexts, f"{LOCATION_SCHEMA}, seed long, context binary"
    )


def rebatch_by_seed(
    batches: Iterable[pa.RecordBatch], batch_size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Regroup input sorted by ``seed`` into batches of about ``batch_size`` rows, never splitting a seed."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        bounds = run_bounds(batch["seed"].to_numpy())[:-1]
        for seed_slice in batch_slices(np.diff(bounds), batch_size):
            yield batch[bounds[seed_slice.start] : bounds[seed_slice.stop]]
        pending = [batch[bounds[-1] :]]
    yield from pending
