"""NumPy helpers for ragged arrays, stored as concatenated sequences delimited by offsets (``bounds``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + np.uint64(GOLDEN_RATIO_64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def gram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of every ``width`` consecutive symbols, which must be unsigned and well mixed."""
    if width == 1:
        return symbols
    half = width // 2
    scalar_type = symbols.dtype.type
    modulus = 256**symbols.itemsize
    half_hashes = gram_hashes(symbols, half)
    hashes = half_hashes[:-half] * scalar_type(pow(GOLDEN_RATIO_64, half, modulus))
    hashes += half_hashes[half:]
    return (
        hashes[:-1] * scalar_type(GOLDEN_RATIO_64 % modulus) + symbols[width - 1 :]
        if width % 2
        else hashes
    )


def lengths_to_bounds(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    values = np.repeat(starts - bounds[:-1], lengths)
    values += np.arange(bounds[-1])
    return values


def sequence_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(int(sequence_indices(bounds, bounds[start] + limit)), start + 1)
        yield slice(start, stop)
        start = stop


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans with equal keys. Return each merged span's first input index and its end."""
    if not len(starts):
        return np.zeros(0, np.int64), ends
    order = np.lexsort((starts, *reversed(keys)))
    groups = run_bounds(*(key[order] for key in keys))
    group_offsets = np.repeat(np.arange(len(groups) - 1) << 32, np.diff(groups))
    running_max_end = np.maximum.accumulate(ends[order] + group_offsets)
    first_indices = np.flatnonzero(
        np.append(True, (starts[order] + group_offsets)[1:] > running_max_end[:-1])
    )
    return order[first_indices], np.maximum.reduceat(ends[order], first_indices)


def list_column(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert ragged values to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
