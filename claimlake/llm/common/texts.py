"""Store a text column as one UTF-8 byte buffer, so tasks can split and hash words without Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimlake.llm.common.arrays import (
    lengths_to_bounds,
    mix64,
    batch_slices,
    concat_ranges,
)

CHUNK_BYTES = 1 << 19
LOWER_CASE = bytes(range(256)).lower()

_BYTE_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``size`` bytes in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        for row_slice in batch_slices(pc.binary_length(batch[column]).to_numpy(), size):
            yield batch[row_slice]


class Words(NamedTuple):
    """Start and end byte offsets of each word, and the bounds that group the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """Texts in a contiguous byte buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def column(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def firsts(self) -> np.ndarray:
        """Return the start offset of each non-empty text."""
        return self.bounds[:-1][np.diff(self.bounds) > 0]

    def translated(self, table: bytes) -> Texts:
        """Return the texts with each byte mapped through the translation ``table``."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.bounds
        )

    def words(self) -> Words:
        """Split the texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        return Words(
            starts,
            np.flatnonzero(is_word_byte > continues_word[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Extract the bytes of each span."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def leading(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each span into a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        sliding_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        return sliding_windows[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")

    def hashes(self, words: Words) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = words.ends - words.starts
        hashes = mix64(self.leading(words.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_lanes = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, extra_lanes)
            offsets = 8 * concat_ranges(np.ones_like(extra_lanes), extra_lanes)
            lanes = self.leading(
                words.starts[word_indices] + offsets, lengths[word_indices] - offsets
            )
            hashes[long_words] += np.add.reduceat(
                mix64(lanes ^ mix64(offsets.view(np.uint64))),
                lengths_to_bounds(extra_lanes)[:-1],
            )
        return mix64(hashes)
