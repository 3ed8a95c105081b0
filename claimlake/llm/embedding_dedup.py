"""Find near-duplicate embeddings using a pivot-permutation index (Tellez, Chávez and Navarro, 2013).

A vector's signature is the ordered list of its nearest pivots, and it is added to the posting lists of the first
few. Two vectors in the same posting list are a candidate pair if their signatures share enough pivots, and are
linked if their cosine similarity, in double precision, also meets the threshold. Identical vectors are indexed
once, and long posting lists are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common.arrays import list_column, batch_slices, concat_ranges
from claimlake.llm.common.inputs import deduplicate_by_id
from claimlake.llm.common.tiles import TILE_KEY, assign_tiles
from claimlake.llm.common.union_find import find_roots, with_root
from claimlake.operators.joins import join_lookup
from claimlake.workspace import run_with_metrics, scratch, spool

BLOCK_VECTORS = 512

_VALUES_PER_BATCH = 1 << 21
_MAX_PIVOT_VALUES = 1 << 24


class PivotIndex(NamedTuple):
    """Index settings: signature length, posting lists per vector, and minimum shared pivots per candidate pair.

    Pivots are sampled from the vectors. The sample size is four times the square root of the vector count, capped
    at ``max_pivots`` and at 64 MB. Near duplicates would rank pivots from their own cluster at random, so a pivot
    is dropped if an earlier one is within ``separation`` times the threshold angle.
    """

    described_by: int = 16
    posted_on: int = 5
    min_shared: int = 4
    max_pivots: int = 1 << 16
    separation: float = 2.0


def embedding_components(
    embeddings: DataFrame, threshold: float = 0.95, config: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` (true for that id).

    No link is below the threshold, and identical vectors are always linked; :func:`link_recall` measures recall
    for the rest. An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, is never
    linked, and neither are two vectors of different lengths. Rows are deduplicated by id and dropped if it is
    null. Other columns are ignored, and empty input returns no rows.
    """
    vectors = _prepare_vectors(embeddings)
    with scratch(embeddings.sparkSession) as materialize:
        valid_vectors = vectors.where(_is_valid_vector())
        unique_vectors = valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("class_id"), F.count("*").alias("copies")
        )
        unique_vectors, metrics = run_with_metrics(
            materialize,
            unique_vectors,
            rows=F.count("*"),
            dimensions=F.max(F.size("embedding")),
        )
        sample = _sample_pivots(
            unique_vectors, metrics["rows"], metrics["dimensions"] or 1, config
        )
        pivots = _drop_similar_directions(
            sample, math.cos(min(config.separation * math.acos(threshold), math.pi))
        )
        postings = _with_nearest_pivots(unique_vectors, pivots, config)
        postings = materialize(postings).withColumn(
            "pivot", F.explode(F.slice("pivots", 1, config.posted_on))
        )
        postings = postings.withColumn(
            "cell", F.struct("pivot", F.size("embedding").alias("dimensions"))
        )

        tiles = assign_tiles(
            postings, "class_id", F.lit(1 / BLOCK_VECTORS), F.lit(False)
        ).groupBy(*TILE_KEY)
        edges = materialize(
            tiles.applyInArrow(
                lambda tile: _link_tile(tile, threshold, config),
                "a long, b long, links long",
            )
        )
        degrees = edges.groupBy(F.col("a").alias("class_id")).agg(
            F.sum("links").alias("links")
        )

        members = join_lookup(
            vectors, unique_vectors.where(F.col("copies") > 1), ["embedding"]
        )
        members = members.select(
            "vec_id", F.coalesce("class_id", "vec_id").alias("class_id"), "copies"
        )
        members = with_root(
            join_lookup(members, degrees, ["class_id"]),
            find_roots(edges, materialize),
            "class_id",
        )
        return spool(
            members.select(
                "vec_id",
                (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                    "n_links"
                ),
                F.col("root").alias("component_id"),
                (F.col("root") == F.col("vec_id")).alias("kept"),
            )
        )


def link_recall(
    embeddings: DataFrame,
    components: DataFrame,
    threshold: float = 0.95,
    sample_every: int = 100,
) -> DataFrame:
    """Return ``found`` and ``expected`` link counts and their ratio, ``recall``, for a sample of the vectors.

    Vectors whose id is a multiple of ``sample_every`` are compared with all others, block by block. Recall is null
    if there are no links.
    """
    is_query = F.col("vec_id") % sample_every == 0
    valid_vectors = (
        _prepare_vectors(embeddings)
        .where(_is_valid_vector())
        .withColumn("cell", F.size("embedding"))
    )

    def count_links(tile: pa.Table) -> pa.Table:
        adjacency = _candidate_pairs(tile) & (
            _cosine_similarity_matrix(
                _scale_vectors(tile["embedding"].combine_chunks())
            )
            >= threshold
        )
        return pa.table(
            {
                "vec_id": tile["vec_id"],
                "expected": adjacency.sum(axis=0) + adjacency.sum(axis=1),
            }
        )

    tiles = assign_tiles(
        valid_vectors, "vec_id", F.lit(1 / BLOCK_VECTORS), ~is_query
    ).groupBy(*TILE_KEY)
    expected = tiles.applyInArrow(count_links, "vec_id long, expected long")
    link_counts = expected.unionByName(
        components.select("vec_id", "n_links"), allowMissingColumns=True
    ).where(is_query)
    totals = link_counts.agg(
        F.sum("n_links").alias("found"), F.sum("expected").alias("expected")
    )
    return totals.withColumn("recall", F.try_divide("found", "expected"))


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    columns = F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    return deduplicate_by_id(embeddings.select(*columns), "vec_id")


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists("embedding", lambda value: value != 0)


def _sample_pivots(
    unique_vectors: DataFrame, rows: int, dimensions: int, config: PivotIndex
) -> np.ndarray:
    num_pivots = max(
        min(4 * math.isqrt(rows), config.max_pivots, _MAX_PIVOT_VALUES // dimensions), 1
    )
    sample = (
        unique_vectors.orderBy(F.xxhash64("class_id"))
        .limit(num_pivots)
        .select("embedding")
        .toArrow()
    )
    pivots = _scale_vectors(sample["embedding"].combine_chunks()).astype(np.float32)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def _drop_similar_directions(directions: np.ndarray, threshold: float) -> np.ndarray:
    """Keep the unit vectors whose cosine similarity to every earlier one is below ``threshold``."""
    keep_mask = np.ones(len(directions), bool)
    for row_slice in batch_slices(
        np.full(len(directions), len(directions)), 8 * _VALUES_PER_BATCH
    ):
        is_similar = directions[row_slice] @ directions[: row_slice.stop].T >= threshold
        keep_mask[row_slice] = ~np.tril(is_similar, row_slice.start - 1).any(axis=1)
    return directions[keep_mask]


def _with_nearest_pivots(
    unique_vectors: DataFrame, pivots: np.ndarray, config: PivotIndex
) -> DataFrame:
    """Add a ``pivots`` column with the indices of each vector's nearest pivots, nearest first."""
    broadcast_pivots, (num_pivots, dimensions) = (
        unique_vectors.sparkSession.sparkContext.broadcast(pivots),
        pivots.shape,
    )
    k = min(config.described_by, num_pivots)

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                np.full(len(batch), num_pivots + dimensions), _VALUES_PER_BATCH
            ):
                distances = (
                    _scale_vectors(batch["embedding"][row_slice], dimensions).astype(
                        np.float32
                    )
                    @ -broadcast_pivots.value.T
                )
                nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
                order = np.take_along_axis(distances, nearest, axis=1).argsort(
                    axis=1, kind="stable"
                )
                signatures = (
                    np.take_along_axis(nearest, order, axis=1).astype(np.int32).ravel()
                )
                yield batch[row_slice].append_column(
                    "pivots",
                    list_column(np.arange(0, len(signatures) + 1, k), signatures),
                )

    return unique_vectors.mapInArrow(
        add_signatures,
        "embedding array<double>, class_id long, copies long, pivots array<int>",
    )


def _link_tile(tile: pa.Table, threshold: float, config: PivotIndex) -> pa.Table:
    """Return each linked vector ``a`` with its smallest reachable id ``b`` and its link count, within this tile."""
    ids = tile["class_id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    pivots = tile["pivots"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    posting_pivots = pivots[:, : config.posted_on]
    # A pair may share several posting lists; count it only in the first.
    in_earlier_list = (
        _count_shared_pivots(posting_pivots, posting_pivots < tile["pivot"][0].as_py())
        > 0
    )
    has_min_overlap = _count_shared_pivots(pivots, True) >= min(
        config.min_shared, pivots.shape[1]
    )
    candidates = _candidate_pairs(tile) & ~in_earlier_list & has_min_overlap
    rows = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
    adjacency = candidates[rows][:, rows] & (
        _cosine_similarity_matrix(
            _scale_vectors(tile["embedding"].combine_chunks())[rows]
        )
        >= threshold
    )
    adjacency |= adjacency.T
    ids, degrees, labels, previous_labels = (
        ids[rows],
        adjacency @ copy_counts[rows],
        ids[rows],
        None,
    )
    while not np.array_equal(labels, previous_labels):
        neighbour_labels = np.where(adjacency, labels, labels[:, None])
        previous_labels = labels
        labels = neighbour_labels.min(axis=1, initial=np.iinfo(np.int64).max)
    return pa.table({"a": ids, "b": labels, "links": degrees}).filter(degrees > 0)


def _candidate_pairs(tile: pa.Table) -> np.ndarray:
    """Return an upper-triangular mask of the row pairs assigned to this tile."""
    is_high = tile["is_high"].to_numpy()
    return np.triu(
        (is_high[:, None] != is_high) | (tile["low_block"][0] == tile["high_block"][0]),
        1,
    )


def _count_shared_pivots(pivots: np.ndarray, mask: np.ndarray | bool) -> np.ndarray:
    unique_pivots, column_indices = np.unique_inverse(pivots)
    incidence = np.zeros((len(pivots), len(unique_pivots)), np.float32)
    np.put_along_axis(incidence, column_indices, mask, axis=1)
    return incidence @ incidence.T


def _scale_vectors(vectors: pa.ListArray, dimensions: int | None = None) -> np.ndarray:
    """Pad or truncate vectors to one length and scale each by a power of two so squares don't overflow or underflow."""
    lengths = vectors.value_lengths().to_numpy()
    dimensions = lengths.max(initial=0) if dimensions is None else dimensions
    column_indices = concat_ranges(np.zeros(len(lengths), np.int64), lengths)
    rows = np.zeros((len(lengths), dimensions))
    rows[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()[
        column_indices < dimensions
    ]
    return np.ldexp(
        rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True, initial=0))[1]
    )


def _cosine_similarity_matrix(rows: np.ndarray) -> np.ndarray:
    dot_products = rows @ rows.T
    return dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
