"""SentencePiece normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from claimlake.llm.common.arrays import (
    lengths_to_bounds,
    sequence_indices,
    concat_ranges,
)
from claimlake.llm.common.texts import Texts

SPACE = ord(" ")
SPACE_MARK = "▁"

# Protobuf field numbers in the model file: the trainer and normaliser sections, and the settings read from them.
_TRAINER_SECTION, _NORMALIZER_SECTION = 2, 3
_SPACE_IS_SUFFIX = 24
_COMPILED_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_SPACES = 4
_ESCAPES_SPACES = 5


class AlignedTexts(NamedTuple):
    """Normalised texts, with the start offset of each byte's source character and each text's source end offset."""

    texts: Texts
    origins: np.ndarray
    source_ends: np.ndarray

    def without(self, positions: np.ndarray) -> AlignedTexts:
        """Return the texts with the bytes at ``positions`` removed. Positions must be in ascending order."""
        if not len(positions):
            return self
        data, bounds = self.texts
        texts = Texts(
            np.delete(data, positions), bounds - np.searchsorted(positions, bounds)
        )
        return AlignedTexts(texts, np.delete(self.origins, positions), self.source_ends)


class CharacterMap:
    """A model's precompiled rewrite rules: a double-array trie followed by null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._ends_rule = units & 0x100 != 0
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._zeros = np.flatnonzero(self._replacements == 0)

    def rewrite(self, texts: Texts) -> AlignedTexts:
        """Apply the rules from left to right by longest prefix match, leaving unmatched characters unchanged."""
        data = texts.data
        positions = np.arange(len(texts.data), dtype=np.int32)
        is_char_start = data & 0xC0 != 0x80
        origins = np.maximum.accumulate(positions * is_char_start)
        if not len(self._labels):
            return AlignedTexts(texts, origins, texts.bounds[1:])
        starts, lengths, values = self._longest_rules(
            texts, np.flatnonzero(is_char_start)
        )
        sizes = np.ones(len(data), np.int64)
        sources = positions.astype(np.int64)
        sizes[concat_ranges(starts, lengths)] = 0
        sizes[starts] = self._zeros[np.searchsorted(self._zeros, values)] - values
        sources[starts] = len(data) + values
        rewritten = np.concatenate([data, self._replacements])[
            concat_ranges(sources, sizes)
        ]
        return AlignedTexts(
            Texts(rewritten, lengths_to_bounds(sizes)[texts.bounds]),
            np.repeat(origins, sizes),
            texts.bounds[1:],
        )

    def _longest_rules(
        self, texts: Texts, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start, length and replacement offset, traversing the trie from all starts at once."""
        max_lengths = texts.bounds[sequence_indices(texts.bounds, starts) + 1] - starts
        lengths, values = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(active):
            byte = texts.data[starts[active] + depth]
            found = self._labels[nodes ^ byte] == byte
            active = active[found]
            nodes = (nodes ^ byte)[found]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes = self._children[nodes]
            lengths[active[is_terminal]], values[active[is_terminal]] = (
                depth,
                self._values[nodes[is_terminal]],
            )
            has_more_bytes = max_lengths[active] > depth
            active = active[has_more_bytes]
            nodes = nodes[has_more_bytes]
        next_indices = np.searchsorted(starts, starts + lengths)
        for index in np.flatnonzero(next_indices > np.arange(len(starts)) + 1):
            if lengths[index]:
                lengths[index + 1 : next_indices[index]] = 0
        is_match = lengths > 0
        return starts[is_match], lengths[is_match], values[is_match]


class Normalizer:
    """Applies a model's character map and whitespace rules. Word boundaries are emitted as plain spaces."""

    def __init__(self, model: bytes):
        sections = {_TRAINER_SECTION: {}, _NORMALIZER_SECTION: {}}
        for field_number, value in _iter_protobuf_fields(model):
            if field_number in sections:
                sections[field_number].update(_iter_protobuf_fields(value))
        settings = sections[_NORMALIZER_SECTION]
        if sections[_TRAINER_SECTION].get(_SPACE_IS_SUFFIX) or not settings.get(
            _ESCAPES_SPACES, True
        ):
            raise ValueError("only models that mark the start of a word are supported")
        self.character_map = CharacterMap(settings.get(_COMPILED_MAP, b""))
        self._adds_prefix = settings.get(_ADDS_PREFIX, True)
        self._squeezes_spaces = settings.get(_SQUEEZES_SPACES, True)

    def normalize(self, texts: Texts) -> AlignedTexts:
        """Normalise the texts as the model does before tokenisation."""
        aligned = self.character_map.rewrite(texts)
        aligned = (
            _strip_trailing_spaces(_replace_space_marks(_collapse_spaces(aligned)))
            if self._squeezes_spaces
            else _replace_space_marks(aligned)
        )
        if not self._adds_prefix:
            return aligned
        data, bounds = aligned.texts
        is_non_empty = np.diff(bounds if self._squeezes_spaces else texts.bounds) > 0
        starts = bounds[:-1][is_non_empty]
        origins = aligned.origins[starts] if self._squeezes_spaces else texts.firsts()
        prefixed = Texts(
            np.insert(data, starts, SPACE), bounds + lengths_to_bounds(is_non_empty)
        )
        return AlignedTexts(
            prefixed, np.insert(aligned.origins, starts, origins), aligned.source_ends
        )


def disable_normalizer(model: bytes) -> bytes:
    """Return the model with normalisation disabled. Relies on later protobuf fields overriding earlier ones."""
    settings = bytes(
        [_COMPILED_MAP << 3 | 2, 0, _ADDS_PREFIX << 3, 0, _SQUEEZES_SPACES << 3, 0]
    )
    return model + bytes([_NORMALIZER_SECTION << 3 | 2, len(settings)]) + settings


def _collapse_spaces(aligned: AlignedTexts) -> AlignedTexts:
    """Strip leading spaces and collapse consecutive spaces into one."""
    is_space = aligned.texts.data == SPACE
    at_start_or_after_space = np.roll(is_space, 1)
    at_start_or_after_space[aligned.texts.firsts()] = True
    return aligned.without(np.flatnonzero(is_space & at_start_or_after_space))


def _replace_space_marks(aligned: AlignedTexts) -> AlignedTexts:
    """Replace each literal ``SPACE_MARK`` in the text with a space, since the model treats them the same."""
    data, (first, second, third) = aligned.texts.data.copy(), SPACE_MARK.encode()
    marks = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    data[marks] = SPACE
    return aligned._replace(texts=Texts(data, aligned.texts.bounds)).without(
        (marks[:, None] + (1, 2)).ravel()
    )


def _strip_trailing_spaces(aligned: AlignedTexts) -> AlignedTexts:
    """Strip each text's trailing spaces and move its source end offset back to where they began."""
    data, bounds = aligned.texts
    non_space_ends = np.append(0, np.flatnonzero(data != SPACE) + 1)
    ends = np.maximum(
        non_space_ends[sequence_indices(non_space_ends, bounds[1:])], bounds[:-1]
    )
    source_ends = aligned.source_ends.copy()
    is_trimmed = ends < bounds[1:]
    source_ends[is_trimmed] = aligned.origins[ends[is_trimmed]]
    return aligned._replace(source_ends=source_ends).without(
        concat_ranges(ends, bounds[1:] - ends)
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    if message[position] < 0x80:
        return message[position], position + 1
    high_bits, end = _read_varint(message, position + 1)
    return high_bits << 7 | message[position] & 0x7F, end
