"""Remove long passages that duplicate an earlier document, using seed-and-extend matching.

Documents are joined on their winnowed anchors. Each occurrence of a shared seed is paired with the
earliest occurrences that can share a window with it, and the match is extended word by word in both
directions. Matches that reach the length threshold are merged along their diagonal into maximal repeats.
A passage in a million documents therefore costs a million extensions rather than an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common.anchors import (
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    collect_rows_per_text,
    explode_listed,
    rebatch_by_seed,
    winnow,
    with_contexts,
)
from claimlake.llm.common.arrays import (
    lengths_to_bounds,
    gram_hashes,
    list_column,
    merge_spans,
    concat_ranges,
)
from claimlake.llm.common.crowds import (
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    match_skewed_seeds,
    find_skewed_seeds,
)
from claimlake.llm.common.inputs import prepare_texts
from claimlake.llm.common.texts import Texts, iter_chunks
from claimlake.operators.joins import join_lookup
from claimlake.workspace import scratch, spool

SEED_WORDS = 16

_REPEAT_COLUMNS = MATCH_COLUMNS[1:]


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every run of ``min_words`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. The result has ``doc_id``, ``n_words``,
    ``n_removed``, the remaining words joined by spaces as ``text``, and ``repeats``: the duplicate word spans, each
    with an earlier source document and its offset there. Repeats within a single document are retained.

    Null or blank text has no words, and text is never truncated. Among identical texts, the smallest id
    retains its copy. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored,
    and empty input returns no rows.
    """
    texts = prepare_texts(docs)
    seed_words = min(SEED_WORDS, (min_words + 1) // 2)

    def extend_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extend_matches(occurrences, min_words)
            for occurrences in rebatch_by_seed(batches)
        )

    with scratch(docs.sparkSession) as materialize:
        anchors = materialize(_select_anchors(texts, seed_words, min_words))
        seeds = anchors.groupBy("seed").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
        )
        shared_anchors = materialize(
            join_lookup(anchors, seeds.where("is_shared"), ["seed"], "left_semi")
        )
        skewed_seeds = find_skewed_seeds(shared_anchors)

        contexts = with_contexts(
            texts, skewed_seeds.drop(shared_anchors), min_words, by_words=True
        )
        by_seed = contexts.repartition("seed").sortWithinPartitions(
            "seed", "doc_id", "anchor"
        )
        matches = spool(by_seed.mapInArrow(extend_seeds, MATCH_SCHEMA))
        if skewed_seeds:
            skewed_matches = match_skewed_seeds(
                texts,
                skewed_seeds.keep(shared_anchors),
                min_words,
                by_words=True,
                spare_first=True,
            )
            matches = matches.union(spool(skewed_matches))
    repeat_fields = ", ".join(f"{name}: long" for name in _REPEAT_COLUMNS)
    schema = f"doc_id long, n_words long, n_removed long, text string, repeats array<struct<{repeat_fields}>>"
    return collect_rows_per_text(texts, matches, "left").mapInArrow(
        _remove_spans, schema
    )


def _select_anchors(texts: DataFrame, seed_words: int, min_words: int) -> DataFrame:
    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            chunk_texts = Texts.of(chunk["text"])
            words = chunk_texts.words()
            seeds = gram_hashes(chunk_texts.hashes(words), seed_words)
            ranks = (seeds >> np.uint64(32)).astype(np.uint32)
            anchors, locations = winnow(
                ranks, seed_words, min_words, chunk["doc_id"].to_numpy(), words.bounds
            )
            yield pa.record_batch({"seed": seeds[anchors].view(np.int64), **locations})

    return texts.mapInArrow(winnow_batches, f"seed long, {LOCATION_SCHEMA}")


def _extend_matches(occurrences: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Extend seeds into matches of at least ``min_words``. Each seed's occurrences must be sorted by ``doc_id``."""
    doc_ids, anchors, first, last = (
        occurrences[name].to_numpy() for name in LOCATION_COLUMNS
    )
    contexts = (
        Texts.of(chunk["context"]) for chunk in iter_chunks([occurrences], "context")
    )
    word_hashes = np.concatenate([texts.hashes(texts.words()) for texts in contexts])
    bounds = lengths_to_bounds(last - first + min_words)
    later, earlier = _candidate_pairs(word_hashes, bounds, min_words)
    later, earlier = (
        rows[doc_ids[earlier] < doc_ids[later]] for rows in (later, earlier)
    )

    max_left = anchors - first
    max_right = last + min_words - anchors
    later_pos = bounds[later] + max_left[later]
    earlier_pos = bounds[earlier] + max_left[earlier]
    left = _match_lengths(
        word_hashes,
        later_pos - 1,
        earlier_pos - 1,
        -1,
        np.minimum(max_left[later], max_left[earlier]),
    )
    right = _match_lengths(
        word_hashes,
        later_pos,
        earlier_pos,
        1,
        np.minimum(max_right[later], max_right[earlier]),
    )
    columns = (
        doc_ids[later],
        anchors[later] - left,
        anchors[later] + right,
        doc_ids[earlier],
        anchors[earlier] - left,
    )
    return pa.record_batch(list(columns), MATCH_COLUMNS).filter(
        left + right >= min_words
    )


def _candidate_pairs(
    word_hashes: np.ndarray, bounds: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidates for extension, pairing each context with the first context to contain each of its window hashes."""
    n_contexts = len(bounds) - 1
    window_counts = np.diff(bounds) - min_words + 1
    rows = np.repeat(np.arange(n_contexts), window_counts)
    window_hashes = pa.array(
        gram_hashes(word_hashes, min_words)[concat_ranges(bounds[:-1], window_counts)]
    ).dictionary_encode()
    earliest = np.full(len(window_hashes.dictionary), n_contexts)
    np.minimum.at(earliest, window_hashes.indices.to_numpy(), rows)
    return np.divmod(
        np.unique_counts(
            rows * n_contexts + earliest[window_hashes.indices.to_numpy()]
        ).values,
        n_contexts,
    )


def _match_lengths(
    word_hashes: np.ndarray,
    pos_a: np.ndarray,
    pos_b: np.ndarray,
    step: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in direction ``step``, up to ``max_lengths``."""
    lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths)
    offset = 0
    while len(active):
        active = active[
            word_hashes[pos_a[active] + step * offset]
            == word_hashes[pos_b[active] + step * offset]
        ]
        lengths[active] = offset = offset + 1
        active = active[max_lengths[active] > offset]
    return lengths


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows, matches = explode_listed(chunk)
        starts, ends, source_ids, source_starts = (
            matches[name] for name in _REPEAT_COLUMNS
        )
        words = [text.split() for text in chunk["text"].cast(pa.binary()).to_pylist()]
        word_counts = np.array([len(doc_words) for doc_words in words], np.int64)
        first_indices, merged_ends = merge_spans(starts, ends, rows)
        for row, start, end in reversed(
            list(zip(rows[first_indices], starts[first_indices], merged_ends))
        ):
            del words[row][start:end]

        first_indices, repeat_ends = merge_spans(
            starts, ends, rows, source_ids, starts - source_starts
        )
        repeats = [
            starts[first_indices],
            repeat_ends,
            source_ids[first_indices],
            source_starts[first_indices],
        ]
        repeat_bounds = np.searchsorted(rows[first_indices], np.arange(len(chunk) + 1))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": word_counts,
                "n_removed": word_counts - [len(doc_words) for doc_words in words],
                "text": pa.array(
                    [b" ".join(doc_words) for doc_words in words], pa.string()
                ),
                "repeats": list_column(
                    repeat_bounds, pa.StructArray.from_arrays(repeats, _REPEAT_COLUMNS)
                ),
            }
        )
