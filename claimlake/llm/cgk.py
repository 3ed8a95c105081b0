"""Approximate search for many items in a text, by CGK embedding and bit sampling.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk: each step copies the byte at a
pointer, and a random bit of that byte decides whether the pointer advances. Walks over similar strings
resynchronise after each edit, so edit distance becomes Hamming distance, and a key of sampled coordinates is
a locality-sensitive hash. Repetitions with new walks and samples raise the recall to its target.

The distortion of a single walk over a long string is quadratic in the number of edits. As in EmbedJoin (Zhang and
Zhang, 2017), the walk is therefore restarted along an item-sized window, and the window is a candidate if any of its
keys matches the item's key at that offset. Overlapping windows share their walks, so the cost of scanning a text is
independent of the number and length of the items. Candidates are verified by their exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from claimlake.llm.common.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    merge_spans,
    sequence_indices,
    batch_slices,
    concat_ranges,
)
from claimlake.llm.common.texts import Texts

MAX_REPETITIONS = 64

_SAMPLED_SHARE = 0.7
_TRIALS = 1000
_TRIAL_BYTES = 128
_WALKS_PER_BATCH = 1 << 14
_VALUES_PER_BATCH = 1 << 19
_GRAM_SIZE = 4


class WalkShape(NamedTuple):
    """The number of steps per walk and the stride between consecutive walks in a text."""

    steps: int
    stride: int

    @classmethod
    def for_item(cls, length: int) -> WalkShape:
        """Choose a shape that fits a full walk in any occurrence of the item, so exact matches are always found."""
        for min_length, shape in (
            (64, cls(32, 8)),
            (32, cls(24, 2)),
            (16, cls(14, 1)),
            (8, cls(8, 1)),
        ):
            if length >= min_length:
                return shape
        return cls(length, 1)


class Match(NamedTuple):
    """A match of an item in a text, with the edit distance and end offset of the closest window."""

    text: int
    item: int
    distance: int
    end: int


def sampled_keys(
    data: np.ndarray, starts: np.ndarray, steps: int, repetition: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key and end position of the walk from each start position."""
    rng = np.random.default_rng([steps, repetition])
    multipliers, addends = rng.integers(256, size=(2, steps), dtype=np.uint8)
    is_sampled = rng.permutation(steps) < _SAMPLED_SHARE * steps
    keys = np.zeros(len(starts), np.uint64)
    pointers = starts.copy()
    for offset in range(0, len(starts), _WALKS_PER_BATCH):
        batch_keys = keys[offset : offset + _WALKS_PER_BATCH]
        batch_pointers = pointers[offset : offset + _WALKS_PER_BATCH]
        advances = 0
        for multiplier, addend, sampled in zip(multipliers | 1, addends, is_sampled):
            batch_pointers += advances
            current_bytes = data.take(batch_pointers, mode="clip")
            advances = current_bytes * multiplier + addend > 127
            if sampled:
                batch_keys += current_bytes
                batch_keys *= np.uint64(GOLDEN_RATIO_64)
    return keys, pointers


def closest_window(item: bytes, text: bytes) -> tuple[int, int]:
    """Return the minimum edit distance from the item to any substring, and the end offset of the first best match.

    Uses the bit-parallel dynamic programming algorithm of Myers (1999).
    """
    if (start := text.find(item)) >= 0:
        return 0, start + len(item)
    byte_masks = [0] * 256
    for position, byte in enumerate(item):
        byte_masks[byte] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for end, byte in enumerate(text, 1):
        matches = byte_masks[byte] | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos) ^ vert_pos | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def estimate_repetitions(
    items: Sequence[bytes], max_edit_ratio: float, recall: float
) -> dict[tuple[int, int], int]:
    """Estimate the repetitions each shape needs to reach the target recall at the maximum edit distance.

    Recall is measured on randomly edited copies of the shape's shortest items, and must exceed the target by two
    standard errors. Longer items have more walks and are found more easily.
    """
    rng, repetitions = np.random.default_rng(0), {}
    for shape in {WalkShape.for_item(len(item)) for item in items}:
        samples = sorted(
            (
                item[:_TRIAL_BYTES]
                for item in items
                if WalkShape.for_item(len(item)) == shape
            ),
            key=len,
        )
        samples = [
            item for item in samples[:_TRIALS] if 4 * len(item) <= 5 * len(samples[0])
        ]
        sample_ids = np.arange(_TRIALS) % len(samples)
        edited_copies = _pack_texts(
            [
                _apply_random_edits(
                    samples[i], int(max_edit_ratio * len(samples[i])), rng
                )
                for i in sample_ids
            ]
        )
        is_found = np.zeros(_TRIALS, bool)
        for repetition in range(MAX_REPETITIONS):
            for positions, item_ids, _ in _HashTable(
                _pack_texts(samples), range(len(samples)), shape, repetition
            ).hits(edited_copies.data):
                trials = sequence_indices(edited_copies.bounds, positions)
                is_found[trials[sample_ids[trials] == item_ids]] = True
            if (
                is_found.mean() >= recall + 2 * np.sqrt(recall * (1 - recall) / _TRIALS)
                or is_found.all()
            ):
                break
        else:
            raise ValueError(
                f"a recall of {recall} is out of reach with {max_edit_ratio:.0%} of an item edited"
            )
        repetitions[tuple(shape)] = repetition + 1
    return repetitions


class ItemIndex:
    """An LSH index over non-empty items. Uses about 25 bytes of memory per item byte per repetition."""

    def __init__(
        self,
        items: Sequence[bytes],
        max_edit_ratio: float,
        repetitions: dict[tuple[int, int], int],
    ):
        self._items, packed = items, _pack_texts(items)
        self._lengths = np.diff(packed.bounds)
        self._edits = (max_edit_ratio * self._lengths).astype(np.int64)
        self._tables = []
        for shape, count in repetitions.items():
            item_ids = [
                item_id
                for item_id, item in enumerate(items)
                if WalkShape.for_item(len(item)) == shape
            ]
            self._tables += [
                _HashTable(packed, item_ids, WalkShape(*shape), repetition)
                for repetition in range(count)
            ]
        self._grams = _MembershipFilter(
            _gram_keys(
                _grams(packed.data), np.repeat(np.arange(len(items)), self._lengths)
            )
        )

    def search(self, texts: Texts) -> list[Match]:
        """Return the best match for each (text, item) pair within the allowed edit distance."""
        best, data = {}, texts.data.tobytes()
        for text_id, item_id, start, end in self._candidates(texts).T.tolist():
            distance, end_offset = closest_window(self._items[item_id], data[start:end])
            match = Match(
                text_id,
                item_id,
                distance,
                start + end_offset - int(texts.bounds[text_id]),
            )
            if distance <= self._edits[item_id]:
                best[text_id, item_id] = min(match, best.get((text_id, item_id), match))
        return list(best.values())

    def _candidates(self, texts: Texts) -> np.ndarray:
        """Return the text, item, start and end of each candidate window, padded on both sides by the allowed edits."""
        candidates = np.zeros((4, 0), np.int64)
        for positions, item_ids, offsets in (
            hits for table in self._tables for hits in table.hits(texts.data)
        ):
            text_ids = sequence_indices(texts.bounds, positions)
            starts = np.maximum(
                positions - offsets - self._edits[item_ids], texts.bounds[text_ids]
            )
            ends = np.minimum(
                positions - offsets + self._lengths[item_ids] + self._edits[item_ids],
                texts.bounds[text_ids + 1],
            )
            candidates = _merge_overlapping_windows(
                np.hstack([candidates, [text_ids, item_ids, starts, ends]])
            )
        return candidates[
            :, self._has_enough_grams(_grams(texts.data), *candidates[1:])
        ]

    def _has_enough_grams(
        self, grams: np.ndarray, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ):
        """Check which windows share enough n-grams with their item to match. An edit alters at most ``_GRAM_SIZE``."""
        shared_counts = np.zeros(len(items), np.int64)
        for batch in batch_slices(ends - starts, _VALUES_PER_BATCH):
            sizes = ends[batch] - starts[batch]
            keys = _gram_keys(
                grams[concat_ranges(starts[batch], sizes)],
                np.repeat(items[batch], sizes),
            )
            shared_counts[batch] = np.add.reduceat(
                self._grams.may_hold(keys),
                lengths_to_bounds(sizes)[:-1],
                dtype=np.int64,
            )
        return shared_counts > self._lengths[items] - _GRAM_SIZE * (
            self._edits[items] + 1
        )


class _MembershipFilter:
    """An approximate membership filter that allows false positives but no false negatives."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 3
        self._shift = np.uint64(64 - bits)
        self._marks = np.zeros(1 << bits, bool)
        self._marks[keys >> self._shift] = True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self._marks.take((keys >> self._shift).view(np.int64))


class _HashTable:
    """The LSH table for one repetition: the sorted keys of the walks starting at every byte of the selected items."""

    def __init__(
        self, items: Texts, item_ids: Sequence[int], shape: WalkShape, repetition: int
    ):
        self._bounds = items.bounds
        self._shape = shape
        self._repetition = repetition
        starts = concat_ranges(
            items.bounds[:-1][item_ids], np.diff(items.bounds)[item_ids]
        )
        keys, ends = sampled_keys(items.data, starts, shape.steps, repetition)
        in_bounds = np.flatnonzero(
            sequence_indices(items.bounds, ends)
            == sequence_indices(items.bounds, starts)
        )
        order = in_bounds[keys[in_bounds].argsort()]
        self._keys = keys[order]
        self._starts = starts[order].astype(np.int32)
        self._filter = _MembershipFilter(keys[order])

    def hits(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of key matches as (positions in ``data``, item indices, offsets within the items)."""
        # Shift the start positions on each repetition, so that an edit doesn't invalidate the same walks twice.
        starts = np.arange(
            3 * self._repetition % self._shape.stride, len(data), self._shape.stride
        )
        keys, _ = sampled_keys(data, starts, self._shape.steps, self._repetition)
        candidates = np.flatnonzero(self._filter.may_hold(keys))
        lower, upper = (
            np.searchsorted(self._keys, keys[candidates], side)
            for side in ("left", "right")
        )
        for batch in batch_slices(upper - lower, _VALUES_PER_BATCH):
            counts = upper[batch] - lower[batch]
            item_positions = self._starts[concat_ranges(lower[batch], counts)]
            item_ids = sequence_indices(self._bounds, item_positions)
            yield np.repeat(
                starts[candidates[batch]], counts
            ), item_ids, item_positions - self._bounds[item_ids]


def _pack_texts(strings: Sequence[bytes]) -> Texts:
    return Texts(
        np.frombuffer(b"".join(strings), np.uint8),
        lengths_to_bounds([len(string) for string in strings]),
    )


def _merge_overlapping_windows(windows: np.ndarray) -> np.ndarray:
    text_ids, item_ids, starts, ends = windows
    first_indices, ends = merge_spans(starts, ends, text_ids, item_ids)
    return np.vstack([windows[:3, first_indices], ends])


def _grams(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data), "<u4", np.pad(data, (0, _GRAM_SIZE)), strides=(1,))


def _gram_keys(grams: np.ndarray, items: np.ndarray) -> np.ndarray:
    return (items << 32 | grams).view(np.uint64) * np.uint64(GOLDEN_RATIO_64)


def _apply_random_edits(item: bytes, num_edits: int, rng: np.random.Generator) -> bytes:
    """Return a copy with random insertions, deletions and substitutions, zero-padded to vary its alignment."""
    edited = bytearray(item)
    for position in sorted(
        rng.permutation(len(item))[:num_edits].tolist(), reverse=True
    ):
        removed, added = ((0, 1), (1, 0), (1, 1))[rng.integers(3)]
        edited[position : position + removed] = rng.bytes(added)
    return bytes(edited) + bytes(int(rng.integers(1, 9)))
