"""A wavelet matrix that stores a sequence of ids as bit planes.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, with the ids stably
partitioned so that those with a zero in the previous plane come first. A rank directory, one sixteenth
the size of the planes, supports rank and select queries on each plane, and therefore on the ids.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)
_CACHED_IDS = 128 * _BLOCK_BITS


class WaveletMatrix(NamedTuple):
    """``planes[level, block]`` holds eight 64-bit words; ``ranks[level, block]`` counts the set bits before that block."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros(
            (max_id.bit_length(), len(ids) // _BLOCK_BITS + 1, _BLOCK_BITS // 8),
            np.uint8,
        )
        for level, plane in enumerate(planes.reshape(len(planes), -1)):
            bits = ids & (1 << len(planes) - 1 - level) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            chunks = _cache_sized_slices(len(ids))
            ids = np.concatenate(
                [
                    ids[chunk].compress(mask[chunk])
                    for mask in (~bits, bits)
                    for chunk in chunks
                ]
            )
        words = planes.view("<u8")
        popcounts = np.bitwise_count(words).sum(axis=2)
        return cls(
            len(ids), words, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        """Deserialize a matrix from the raw bytes of its arrays."""
        n_blocks = length // _BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, len(_WORD_STARTS))
        return cls(length, words, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes.reshape(len(self.planes), -1)):
            bits = (
                plane[positions // 64] >> (positions % 64).astype(np.uint64)
                & np.uint64(1)
            ).astype(np.int64)
            ids = 2 * ids + bits
            positions = self._down(level, bits, positions)
        return ids

    def rank(self, token_id: int, end: int) -> int:
        """Count the occurrences of ``token_id`` before position ``end``."""
        return len(self._bottom_range(token_id, end))

    def select(self, token_id: int, occurrence_indices: np.ndarray) -> np.ndarray:
        """Return the positions of ``token_id`` for the given zero-based occurrence indices."""
        positions = self._bottom_range(token_id, self.length).start + occurrence_indices
        for level, bit in reversed(list(enumerate(self._bits(token_id)))):
            positions = self._select_bit(
                level, bit, positions - bit * self._zeros(level)
            )
        return positions

    def to_array(self) -> np.ndarray:
        """Decode all ids in their original order by inverting each plane's permutation, bottom-up."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bits = np.unpackbits(
                self.planes[level].view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            ids[self._zeros(level) :] |= 1 << shift
            restored_ids, offset = np.empty_like(ids), 0
            for mask in (~bits, bits):
                for chunk in _cache_sized_slices(self.length):
                    indices = np.flatnonzero(mask[chunk])
                    restored_ids[chunk][indices] = ids[offset : offset + len(indices)]
                    offset += len(indices)
            ids = restored_ids
        return ids

    def _bits(self, token_id: int) -> list[int]:
        return [token_id >> shift & 1 for shift in reversed(range(len(self.planes)))]

    def _bottom_range(self, token_id: int, end: int) -> range:
        """Map the occurrences of ``token_id`` before ``end`` to their index range after the final permutation."""
        if not 0 <= token_id < 2 ** len(self.planes):
            return range(0)
        bounds = np.array([0, end])
        for level, bit in enumerate(self._bits(token_id)):
            bounds = self._down(level, bit, bounds)
        return range(*bounds)

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        words = self.planes[level, blocks] & _LOW_BIT_MASKS.take(
            bit_offsets[:, None] - _WORD_STARTS, mode="clip"
        )
        return self.ranks[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _zeros(self, level: int) -> int:
        return self.length - int(self._ones_before(level, np.array([self.length]))[0])

    def _down(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = self._ones_before(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _select_bit(
        self, level: int, bit: int, occurrence_indices: np.ndarray
    ) -> np.ndarray:
        """Locate occurrences of ``bit``: find the block in the rank directory, then binary search it by rank."""
        ones = self.ranks[level].astype(np.int64)
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        positions = _BLOCK_BITS * (
            np.searchsorted(block_ranks, occurrence_indices, "right") - 1
        )
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self._ones_before(level, positions + step)
            positions += step * (
                (ones if bit else positions + step - ones) <= occurrence_indices
            )
        return positions


def _cache_sized_slices(length: int) -> list[slice]:
    """Return slices small enough to be reordered within the CPU cache."""
    return [
        slice(start, start + _CACHED_IDS) for start in range(0, length + 1, _CACHED_IDS)
    ]
