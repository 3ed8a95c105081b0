"""Cache the token ids of recently seen words, so the tokenizer only runs on cache misses."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from claimlake.llm.common.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    concat_ranges,
)
from claimlake.llm.common.texts import Texts

_MAX_KEY_BYTES = 15


class WordCache:
    """A fixed-size, direct-mapped cache (40 bytes per slot) for ``encode``, which returns token ids and bounds.

    Keys are the word's raw bytes rather than a hash, so collisions cannot cause false hits. Words longer
    than 15 bytes are never cached and always go to ``encode``.
    """

    def __init__(
        self,
        encode: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
        slot_bits: int = 20,
    ):
        self._encode = encode
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros((1 << slot_bits, 3), np.uint64)
        self._ids = np.empty(4 << slot_bits, np.int32)
        self._used = 0

    def encode(
        self, texts: Texts, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text bounds. ``is_word_start`` marks the first byte of each word."""
        is_word_start = is_word_start.copy()
        is_word_start[texts.firsts()] = True
        words = Texts(
            texts.data, np.append(np.flatnonzero(is_word_start), len(texts.data))
        )
        entries = self._entries(words).view(np.int64)
        token_counts = entries & 0xFFFFFFFF
        token_ids = self._ids.take(concat_ranges(entries >> 32, token_counts))
        return (
            token_ids,
            lengths_to_bounds(token_counts)[
                np.searchsorted(words.bounds, texts.bounds)
            ],
        )

    def _entries(self, words: Texts) -> np.ndarray:
        """Return each word's token buffer offset (high 32 bits) and token count (low 32 bits), encoding any misses."""
        if 8 * self._used > 7 * len(self._ids):
            self._slots[:], self._used = 0, 0
        starts = words.bounds[:-1]
        lengths = np.diff(words.bounds)
        key_head = words.leading(starts, lengths)
        key_tail = words.leading(starts + 8, lengths - 8) << np.uint64(8) | np.minimum(
            lengths, 255
        ).view(np.uint64)
        slots = (
            mix64(key_head + key_tail * np.uint64(GOLDEN_RATIO_64)) >> self._shift
        ).view(np.int64)
        cached = self._slots.take(slots, axis=0)
        entries = cached[:, 2].copy()
        misses = np.flatnonzero((cached[:, 0] != key_head) | (cached[:, 1] != key_tail))
        if len(misses):
            new_words = words.column().take(misses).dictionary_encode()
            entries[misses] = self._store(
                *self._encode(Texts.of(new_words.dictionary))
            )[new_words.indices.to_numpy()]
            cacheable = misses[lengths[misses] <= _MAX_KEY_BYTES]
            cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
            self._slots[slots[cacheable]] = np.column_stack(
                [key_head[cacheable], key_tail[cacheable], entries[cacheable]]
            )
        return entries

    def _store(self, token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        start, self._used = self._used, self._used + len(token_ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = token_ids
        return ((start + bounds[:-1]) << 32 | np.diff(bounds)).view(np.uint64)
