"""An exact Jaccard self-join on word shingles, with adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Shingles are ordered from rare to frequent. Two sets that meet the threshold share a shingle in their base
prefixes, and ``level`` shingles in prefixes that are ``level - 1`` longer. Each document uses the level that
minimizes the estimated cost of scanning posting lists and verifying candidates. A pair is verified only if its
prefix overlap is at least the lower of its two levels.

Documents are grouped into cells, one per distinct leader among the shingles in their base prefix. Near-duplicates
have few leaders, so each set is shuffled a few times rather than once per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from claimlake.llm.common.arrays import lengths_to_bounds, list_column, concat_ranges
from claimlake.llm.common.inputs import prepare_texts
from claimlake.llm.common.tiles import TILE_KEY, assign_tiles
from claimlake.llm.common.union_find import find_roots, merge_components, with_root
from claimlake.llm.shingle_counts import SharedShingles, group_shared_shingles
from claimlake.operators.joins import join_lookup
from claimlake.operators.sizing import narrowed
from claimlake.workspace import Materializer, run_with_metrics, scratch, spool

MAX_LEVEL = 16
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 18

# The first pass only has to connect near-duplicates, so a fraction of the block size is enough.
_FIRST_PASS_SPLIT = 8
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, level long, prefix_length long, shingles array<long>, cells array<long>, "
    "digest binary"
)


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity >= ``threshold``.

    Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's set holds the distinct shingles of its
    full text. A text shorter than one shingle is treated as a single shingle.

    Null or blank text has an empty set and matches nothing. Rows are deduplicated by id, null ids are dropped,
    extra columns are ignored, and empty input returns no rows.

    Pairs already known to be connected are skipped. A large cell is first processed in random blocks, which
    connects a group of near-duplicates in linear time. Documents still outside its largest component are then
    compared with the whole cell.
    """
    with scratch(docs.sparkSession) as materialize:
        join = _JaccardJoin(docs, shingle_words, threshold, materialize)
        num_blocks = F.ceil(
            F.sum(F.least(F.col("share") * _FIRST_PASS_SPLIT, F.lit(0.5)))
        )
        cells = join.members.groupBy("cell").agg(
            num_blocks.alias("blocks"), F.count("*").alias("size")
        )
        members = join_lookup(
            join.members, cells.where(F.col("size") > 1).drop("size"), ["cell"], "inner"
        )
        members, metrics = run_with_metrics(
            materialize,
            members,
            rows=F.count("*"),
            divided=F.count_if(F.col("blocks") > 1),
        )
        roots = find_roots(
            join.spanning_links(
                _assign_random_blocks(members), members, metrics["rows"]
            ),
            materialize,
        )
        if metrics["divided"]:
            split_cell_members = materialize(
                with_root(members.where(F.col("blocks") > 1), roots, "doc_id")
            )
            component_sizes = split_cell_members.groupBy("cell", "root").count()
            largest_components = materialize(
                component_sizes.groupBy("cell").agg(
                    F.max_by("root", "count").alias("main")
                )
            )
            tiles = assign_tiles(
                join_lookup(split_cell_members, largest_components, ["cell"]),
                "doc_id",
                F.col("share"),
                F.col("root") == F.col("main"),
            )
            roots = merge_components(
                roots,
                join.spanning_links(tiles, split_cell_members, metrics["divided"]),
                materialize,
            )
        components = with_root(join.classes, roots, "class_id")
        return spool(
            components.select(
                "doc_id", "n_shingles", F.col("root").alias("component_id")
            )
        )


def jaccard_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs under the rules of :func:`jaccard_components`, excluding pairs of identical sets.

    The first DataFrame has each ``doc_id`` with ``n_shingles`` and ``class_id``, the smallest id with the same set.
    The second has every link between two classes, as ``a`` < ``b`` and their ``similarity``.
    """
    with scratch(docs.sparkSession) as materialize:
        join = _JaccardJoin(docs, shingle_words, threshold, materialize)
        tiles = assign_tiles(
            join.members, "doc_id", F.col("share"), F.lit(False)
        ).withColumn("root", F.col("doc_id"))
        return spool(join.classes), spool(join.all_links(tiles).distinct())


class _JaccardJoin:
    """Shared state for the self-join.

    ``classes`` groups documents with identical shingle sets. ``members`` assigns one document per class to its cells.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        materialize: Materializer,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = exact_threshold = Fraction(threshold).limit_denominator(
            10_000
        )
        groups = group_shared_shingles(prepare_texts(docs), shingle_words)
        self._profiles = materialize(
            groups.applyInArrow(
                lambda group: _profiles(SharedShingles.of(group), exact_threshold),
                _PROFILE_SCHEMA,
            )
        )

        block_share = F.greatest(
            F.size("shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
        )
        doc_metadata = self._profiles.select(
            "doc_id", "n_shingles", "digest", "cells", block_share.alias("share")
        )
        duplicate_candidates = doc_metadata.where(F.col("digest").isNotNull())
        duplicate_candidates = join_lookup(
            duplicate_candidates,
            duplicate_candidates.groupBy("digest").agg(
                F.min("doc_id").alias("class_id")
            ),
            ["digest"],
            "inner",
        )
        docs_with_class = materialize(duplicate_candidates).union(
            doc_metadata.where(F.col("digest").isNull()).withColumn(
                "class_id", F.col("doc_id")
            )
        )
        self.classes = docs_with_class.select("doc_id", "n_shingles", "class_id")
        representatives = docs_with_class.where(F.col("doc_id") == F.col("class_id"))
        self.members = representatives.select(
            F.explode("cells").alias("cell"), "doc_id", "share"
        )

    def spanning_links(
        self, tiles: DataFrame, members: DataFrame, member_count: int
    ) -> DataFrame:
        """Return links between ``root`` values that span each tile's components. Tiles must hold only ``members``."""
        threshold = self._threshold
        groups = _group_sets_by_tile(
            tiles, narrowed(self._profiles, members, ["doc_id"], member_count)
        )
        return groups.applyInArrow(
            lambda tile: _spanning_links(tile, threshold), "a long, b long"
        )

    def all_links(self, tiles: DataFrame) -> DataFrame:
        """Return every link within each tile."""
        threshold = self._threshold
        groups = _group_sets_by_tile(tiles, self._profiles)
        return groups.applyInArrow(
            lambda tile: _all_links(tile, threshold),
            "a long, b long, similarity double",
        )


def _group_sets_by_tile(tiles: DataFrame, profiles: DataFrame) -> GroupedData:
    shingle_sets = profiles.where(F.col("level") > 0).drop("cells", "digest")
    return (
        tiles.select(*TILE_KEY, "is_high", "doc_id", "root")
        .join(shingle_sets, "doc_id")
        .groupBy(*TILE_KEY)
    )


def _assign_random_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to up to two random blocks of its cell so that blocks overlap. A small cell is one block."""

    def hash_to_block(seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "cell", "doc_id"), "blocks")

    blocks = members.withColumn(
        "low_block",
        F.explode(F.array_distinct(F.array(hash_to_block(0), hash_to_block(1)))),
    )
    return blocks.withColumns(
        {
            "high_block": F.col("low_block"),
            "is_high": F.lit(False),
            "root": F.col("doc_id"),
        }
    )


def _profiles(shared: SharedShingles, threshold: Fraction) -> pa.Table:
    """Build one profile row per document. Level 0 marks documents that share too few shingles to have a match."""
    shared_counts = np.diff(shared.bounds)
    min_overlaps = -(-shared.sizes * threshold.numerator // threshold.denominator)
    can_link = (shared_counts >= min_overlaps) & (shared_counts > 0)
    # Shingles unique to a document sort first and fill part of its prefix. That part is excluded here.
    base_prefix_lengths = shared_counts - min_overlaps + 1
    levels = np.zeros_like(shared_counts)
    cells = [[]] * len(shared_counts)
    digests = [None] * len(shared_counts)
    for doc in np.flatnonzero(can_link).tolist():
        doc_slice = slice(shared.bounds[doc], shared.bounds[doc + 1])
        levels[doc] = cheapest_level(
            shared.holders[doc_slice], base_prefix_lengths[doc]
        )
        cells[doc] = list(
            set(shared.leaders[doc_slice][: base_prefix_lengths[doc]].tolist())
        )
        if shared_counts[doc] == shared.sizes[doc]:
            digests[doc] = xxhash.xxh3_128_digest(shared.shingles[doc_slice].tobytes())
    return pa.table(
        {
            "doc_id": shared.doc_ids,
            "n_shingles": shared.sizes,
            "level": levels,
            "prefix_length": base_prefix_lengths + levels - 1,
            "shingles": list_column(
                lengths_to_bounds(shared_counts * can_link),
                shared.shingles[np.repeat(can_link, shared_counts)],
            ),
            "cells": pa.array(cells, pa.list_(pa.int64())),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def cheapest_level(holders: np.ndarray, base_prefix_length: int) -> int:
    """Return the lowest-cost prefix level for a set, given its shingles' document frequencies in ``holders``.

    Filtering costs one step per entry in the prefix's posting lists. A candidate must appear in ``level`` of those
    lists, which bounds the number of candidates. Verifying each one costs one step per shingle in the set.
    """
    posting_counts = np.cumsum(holders[: base_prefix_length + MAX_LEVEL - 1] - 1.0)[
        base_prefix_length - 1 :
    ]
    candidate_counts = np.minimum(
        posting_counts / np.arange(1, len(posting_counts) + 1), posting_counts[0]
    )
    return int(np.argmin(posting_counts + candidate_counts * len(holders))) + 1


def _spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each root to the smallest root in its connected component within the tile."""
    roots = tile["root"].to_numpy()
    components = roots.copy()
    for doc, matches, _ in _verify_candidates(tile, threshold, components):
        ids_to_merge = np.append(components[matches], components[doc])
        components[(components[:, None] == ids_to_merge).any(axis=1)] = (
            ids_to_merge.min()
        )
    return pa.table(
        {"a": components[components != roots], "b": roots[components != roots]}
    )


def _all_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids = tile["root"].to_numpy()
    links = [(ids[:0], ids[:0], np.zeros(0))]
    for doc, matches, similarities in _verify_candidates(tile, threshold, ids):
        links.append(
            (
                np.minimum(ids[doc], ids[matches]),
                np.maximum(ids[doc], ids[matches]),
                similarities,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*links)], ["a", "b", "similarity"]
    )


def _verify_candidates(
    tile: pa.Table, threshold: Fraction, components: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(row, matching later rows, similarities)``, skipping pairs already in the same component."""
    sizes, levels, prefix_lengths, is_high = (
        tile[name].to_numpy()
        for name in ("n_shingles", "level", "prefix_length", "is_high")
    )
    is_single_block = tile["low_block"][0] == tile["high_block"][0]
    set_bits, prefix_bits = _build_bitsets(
        tile["shingles"].combine_chunks(), prefix_lengths
    )
    for doc in range(len(tile) - 1):
        candidates = np.arange(doc + 1, len(tile))
        candidates = candidates[
            (components[candidates] != components[doc])
            & ((is_high[candidates] != is_high[doc]) | is_single_block)
        ]
        prefix_overlaps = np.bitwise_count(
            prefix_bits[candidates] & prefix_bits[doc]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            prefix_overlaps >= np.minimum(levels[candidates], levels[doc])
        ]
        intersection_sizes = np.bitwise_count(set_bits[candidates] & set_bits[doc]).sum(
            axis=1, dtype=np.int64
        )
        union_sizes = sizes[candidates] + sizes[doc] - intersection_sizes
        is_match = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        if is_match.any():
            yield doc, candidates[is_match], intersection_sizes[is_match] / union_sizes[
                is_match
            ]


def _build_bitsets(
    shingle_lists: pa.ListArray, prefix_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bitset matrices for the full sets and then the prefixes, over shingles found in at least two rows."""
    lengths = shingle_lists.value_lengths().to_numpy()
    doc_indices = np.repeat(np.arange(len(shingle_lists)), lengths)
    shingles = shingle_lists.flatten().dictionary_encode().indices.to_numpy()
    for selection in (
        slice(None),
        concat_ranges(lengths_to_bounds(lengths)[:-1], prefix_lengths),
    ):
        is_shared = np.bincount(shingles[selection]) > 1
        shared_mask = is_shared[shingles[selection]]
        bit_indices = (np.cumsum(is_shared) - 1)[shingles[selection][shared_mask]]
        bits = np.zeros((len(shingle_lists), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            bits.ravel(),
            doc_indices[selection][shared_mask] * bits.shape[1] + bit_indices // 64,
            (1 << bit_indices % 64).view(np.uint64),
        )
        yield bits
