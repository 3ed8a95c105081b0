"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

Each distinct line gets a MinHash signature of its character shingles, split into LSH bands. Lines that agree in a
band share a bucket, exact Jaccard similarity decides whether they match, and union-find clusters the matches.

To avoid enumerating all pairs in a bucket, its lines are first compared with a single leader line, which connects
most clusters. Only lines still outside the bucket's largest component are then compared with its other lines, in
blocks and after pruning with cheap bounds. This gives the same components as verifying every pair in every bucket.
"""

from __future__ import annotations

import math
from random import Random
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common.inputs import prepare_texts
from claimlake.llm.common.union_find import find_roots, merge_components, with_root
from claimlake.operators.joins import first_per_key, join_in_blocks, join_lookup
from claimlake.operators.sizing import broadcast_if_small
from claimlake.workspace import (
    Materializer,
    run_with_metrics,
    scratch,
    session_settings,
    spool,
)

ROWS_PER_BAND = 4
STRATA = 6

_SERIAL_BITS = 57
_BIT_WORDS = 32
# For buckets up to this size, verifying the pairs is cheaper than computing parity bits to prune them.
_SMALL_BUCKET = 8
_ROUNDING_TOLERANCE = 1e-9
# Spark's fast aggregation hash map is limited to one memory page. This many partial signatures fit in 16 MB.
_FAST_MAP_BITS = 17
_FAST_MAP_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_FAST_MAP_BITS)
}
_MAX_TASKS_PER_PARTITION = 4


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_chars: int = 8,
    recall: float = 0.98,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` with exact and near-duplicate lines removed.

    Text is split on line feeds. Two lines match if the Jaccard similarity of their ``shingle_chars``-character
    shingles meets the threshold; a shorter line is a single shingle. The first line of each connected component,
    by document and position, is kept. Identical lines always match. A pair at the threshold is found with
    probability at least ``recall``, a more similar pair almost surely, and a pair below it never matches.

    Blank lines are preserved as formatting and are not counted. Null text is treated as empty, and lines and texts
    are never truncated. Rows are deduplicated by id, null ids are dropped, extra columns are ignored, and empty
    input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    split_docs = prepare_texts(docs).select(
        "doc_id", F.split("text", "\n").alias("lines")
    )
    with scratch(docs.sparkSession) as materialize:
        lines, line_metrics = run_with_metrics(
            materialize, _distinct_lines(split_docs), lines=F.count("*")
        )
        num_bands = math.ceil(
            math.log(1 - recall) / math.log(1 - threshold**ROWS_PER_BAND)
        )
        with session_settings(docs.sparkSession, _FAST_MAP_CONF):
            signatures = materialize(
                _minhash_signatures(
                    _repartition_lines(lines, line_metrics["lines"]),
                    shingle_chars,
                    math.ceil(num_bands / STRATA),
                )
            )
        members = materialize(_shared_buckets(signatures, materialize))
        candidate_ids, candidate_metrics = run_with_metrics(
            materialize, members.select("line_id").distinct(), rows=F.count("*")
        )
        candidate_ids = broadcast_if_small(candidate_ids, candidate_metrics["rows"])
        candidate_lines = materialize(lines.join(candidate_ids, "line_id"))

        clustered_lines = with_root(
            candidate_lines,
            _find_components(
                members, candidate_lines, threshold, shingle_chars, materialize
            ),
            "line_id",
        )
        representatives = first_per_key(
            clustered_lines, ["root"], ["doc_id", "place"]
        ).select("doc_id", "place")
        retained_positions = (
            lines.join(candidate_ids, "line_id", "left_anti")
            .select("doc_id", "place")
            .union(representatives)
        )
        retained_positions = spool(
            retained_positions.groupBy("doc_id").agg(
                F.collect_list("place").alias("kept")
            )
        )
    return _rebuild_documents(split_docs.join(retained_positions, "doc_id", "left"))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with a ``line_id`` and the ``doc_id`` and ``place`` of its first occurrence.

    More frequent lines get smaller ids so that they become bucket leaders, because variants are more similar to
    their common original than to each other.
    """
    # An inner explode would add a filter on the array size, causing each text to be split a second time.
    lines = docs.select(
        "doc_id", F.posexplode_outer("lines").alias("place", "line")
    ).where(_is_non_blank(F.col("line")))
    first_occurrences = lines.groupBy("line").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("copies")
    )
    line_id = F.monotonically_increasing_id() - F.shiftleft(
        F.floor(F.log2("copies")), _SERIAL_BITS
    )
    return first_occurrences.select("line", "first.*", line_id.alias("line_id"))


class _Shingler(NamedTuple):
    """Extracts shingles from a line in a fixed-width encoding, which allows random access without scanning."""

    encoding: str
    width: int
    shingle_chars: int

    def starts(self, encoded: Column) -> Column:
        last_offset = F.greatest(
            F.length(encoded) - self.shingle_chars * self.width, F.lit(0)
        )
        return F.sequence(F.lit(1), last_offset + 1, F.lit(self.width))

    def hash_at(self, encoded: Column, start: Column) -> Column:
        return F.xxhash64(encoded.substr(start, F.lit(self.shingle_chars * self.width)))


def _repartition_lines(lines: DataFrame, line_count: int) -> DataFrame:
    """Repartition by line id so that shingles are aggregated locally and fit in the fast hash map."""
    spark = lines.sparkSession
    target_partitions = max(
        math.ceil(line_count * STRATA / 2**_FAST_MAP_BITS),
        spark.sparkContext.defaultParallelism,
    )
    max_partitions = _MAX_TASKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return lines.repartition(min(target_partitions, max_partitions), "line_id")


def _minhash_signatures(
    lines: DataFrame, shingle_chars: int, bands_per_stratum: int
) -> DataFrame:
    """Return one row per line and stratum, with the ``line_id`` and one bucket column per band.

    As in one-permutation hashing, shingles are assigned to strata by hash and each stratum produces part of the
    signature, so only that part's hash functions are applied to a shingle. Each function XORs the shingle's hash
    with a mask. Masks within a band differ in their highest bits, which makes them select different shingles.

    Shingles are taken from UTF-16 here for speed; the rare characters that need a surrogate pair count twice.
    """
    shingler = _Shingler("UTF-16BE", 2, shingle_chars)
    encoded_lines = lines.select(
        "line_id", F.encode("line", shingler.encoding).alias("wide")
    )
    starts = encoded_lines.withColumn(
        "start", F.explode(shingler.starts(F.col("wide")))
    )
    shingles = starts.select(
        "line_id", shingler.hash_at(F.col("wide"), F.col("start")).alias("shingle")
    )

    rng, span = Random(0), 2**64 // ROWS_PER_BAND
    bands = []
    for band in range(bands_per_stratum):
        xor_masks = [
            row * span + rng.randrange(span) - 2**63 for row in range(ROWS_PER_BAND)
        ]
        bands.append(
            F.xxhash64(
                F.lit(band),
                *(F.min(F.col("shingle").bitwiseXOR(mask)) for mask in xor_masks),
            )
        )
    stratum = F.shiftright(F.col("shingle").bitwiseAND(0xFFFF) * STRATA, 16)
    strata = shingles.groupBy("line_id", stratum.alias("stratum"))
    return strata.agg(
        *(bucket.alias(f"band_{band}") for band, bucket in enumerate(bands))
    ).drop("stratum")


def _shared_buckets(signatures: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``line_id`` that shares a ``bucket``, with that bucket's ``leader`` and ``size``.

    Most shared buckets hold two lines, given by their min and max ids. Only larger buckets need a join.
    """
    bands = F.array(*signatures.drop("line_id").columns)
    buckets = signatures.select("line_id", F.explode_outer(bands).alias("bucket"))
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("line_id").alias("leader"),
        F.max("line_id").alias("last"),
        F.count("*").alias("size"),
    )
    is_multi_pair = F.col("size") > 2
    shared_buckets, metrics = run_with_metrics(
        materialize,
        bucket_stats.where(F.col("size") > 1),
        larger=F.count_if(is_multi_pair),
    )
    pair_members = (
        shared_buckets.where(~is_multi_pair)
        .withColumn("line_id", F.explode(F.array("leader", "last")))
        .drop("last")
    )
    multi_pair_buckets = broadcast_if_small(
        shared_buckets.where(is_multi_pair).drop("last"), metrics["larger"]
    )
    return buckets.join(multi_pair_buckets, "bucket").unionByName(pair_members)


def _find_components(
    members: DataFrame,
    lines: DataFrame,
    threshold: float,
    shingle_chars: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the component root of every line that has a match within a bucket."""
    is_match = F.col("similarity") >= threshold
    leader_pairs = (
        members.where(F.col("line_id") != F.col("leader"))
        .select("line_id", "leader")
        .distinct()
    )
    leader_pairs = materialize(
        _with_similarity(leader_pairs.toDF("a", "b"), lines, shingle_chars)
    )
    roots = find_roots(leader_pairs.where(is_match), materialize)

    members = materialize(with_root(members.where(F.col("size") > 2), roots, "line_id"))
    pairs = _candidate_pairs(
        members, leader_pairs, lines, threshold, shingle_chars, materialize
    )
    scored_pairs = materialize(_with_similarity(pairs, lines, shingle_chars))
    return merge_components(
        roots,
        scored_pairs.where(is_match).select("low_root", "high_root").toDF("a", "b"),
        materialize,
    )


def _candidate_pairs(
    members: DataFrame,
    leader_pairs: DataFrame,
    lines: DataFrame,
    threshold: float,
    shingle_chars: int,
    materialize: Materializer,
) -> DataFrame:
    """Return cross-component pairs within each bucket, pruned by exact triangle inequality and parity bit bounds."""
    components_by_bucket = members.groupBy("bucket", "root").count().groupBy("bucket")
    largest_component = F.max_by("root", F.struct("count", "root"))
    mixed_buckets = components_by_bucket.agg(
        largest_component.alias("main"), F.count("*").alias("parts")
    ).where(F.col("parts") > 1)
    candidates = join_lookup(members, mixed_buckets, ["bucket"], "inner")
    candidates = materialize(
        candidates.join(
            leader_pairs.toDF("line_id", "leader", "nearness"), ["line_id", "leader"]
        )
    )
    large_bucket_lines = lines.join(
        candidates.where(F.col("size") > _SMALL_BUCKET), "line_id", "left_semi"
    )
    candidates = materialize(
        candidates.join(
            _parity_bits(large_bucket_lines, shingle_chars), "line_id", "left"
        )
    )

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "bucket",
            F.struct("line_id", "root", "nearness", "shingles", "bits").alias(alias),
        )

    # Triangle inequality: the Jaccard distance of two lines is at least the difference of their leader distances.
    is_too_far = (
        F.abs(F.col("x.nearness") - F.col("y.nearness"))
        > 1 - threshold + _ROUNDING_TOLERANCE
    )
    word_distances = F.zip_with(
        "x.bits", "y.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    hamming_distance = F.aggregate(word_distances, F.lit(0), lambda acc, x: acc + x)
    max_hamming_distance = (F.col("x.shingles") + F.col("y.shingles")) * (
        1 - threshold
    ) / (1 + threshold) + _ROUNDING_TOLERANCE
    pairs = join_in_blocks(
        build_join_side(candidates.where(F.col("root") != F.col("main")), "x"),
        build_join_side(candidates, "y"),
        ["bucket"],
    )
    return (
        pairs.where(
            (F.col("x.root") != F.col("y.root"))
            & ~(is_too_far | (hamming_distance > max_hamming_distance)).eqNullSafe(True)
        )
        .select(
            F.least("x.line_id", "y.line_id").alias("a"),
            F.greatest("x.line_id", "y.line_id").alias("b"),
            F.least("x.root", "y.root").alias("low_root"),
            F.greatest("x.root", "y.root").alias("high_root"),
        )
        .distinct()
    )


def _parity_bits(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Return each line's ``shingles`` count and a parity bitmap, ``bits``, in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the number of differing shingles.
    """
    shingle = F.explode_outer(_shingle_set("line", shingle_chars))
    shingles = lines.repartition("line_id").select("line_id", shingle.alias("shingle"))
    word_index = F.col("shingle").bitwiseAND(_BIT_WORDS - 1).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("shingle", 58)
    )
    words = shingles.groupBy("line_id", word_index).agg(
        F.count("*").alias("shingles"), F.bit_xor(bit_mask).alias("bits")
    )
    bits = (
        F.bit_xor(F.when(F.col("word") == word, F.col("bits")).otherwise(0))
        for word in range(_BIT_WORDS)
    )
    return words.groupBy("line_id").agg(
        F.sum("shingles").alias("shingles"), F.array(*bits).alias("bits")
    )


def _shingle_set(line_col: str, shingle_chars: int) -> Column:
    shingler = _Shingler("UTF-32", 4, shingle_chars)

    def hash_shingles(encoded: Column) -> Column:
        return F.transform(
            shingler.starts(encoded), lambda start: shingler.hash_at(encoded, start)
        )

    # Bind the encoded line to a lambda variable so that it is not copied for each shingle.
    return F.array_distinct(
        F.transform(F.array(F.encode(line_col, shingler.encoding)), hash_shingles)[0]
    )


def _with_similarity(
    pairs: DataFrame, lines: DataFrame, shingle_chars: int
) -> DataFrame:
    """Add the exact Jaccard ``similarity`` of the full shingle sets to each pair of line ids ``a`` and ``b``."""
    texts = lines.select("line_id", "line")
    joined = pairs.join(texts.toDF("a", "line_a"), "a").join(
        texts.toDF("b", "line_b"), "b"
    )
    shingles_a, shingles_b = (
        _shingle_set(f"line_{side}", shingle_chars).alias(f"of_{side}") for side in "ab"
    )
    shingle_sets = joined.select(*pairs.columns, shingles_a, shingles_b)
    intersection_size = F.size("of_a") - F.size(F.array_except("of_a", "of_b"))
    total_size = F.size("of_a") + F.size("of_b")
    sizes = shingle_sets.select(
        *pairs.columns, intersection_size.alias("common"), total_size.alias("both")
    )
    return sizes.select(
        *pairs.columns,
        (F.col("common") / (F.col("both") - F.col("common"))).alias("similarity"),
    )


def _rebuild_documents(docs: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the ``lines`` at the ``kept`` positions, and add line counts."""
    blank_positions = F.array_compact(
        F.transform("lines", lambda line, pos: F.when(~_is_non_blank(line), pos))
    )
    docs = docs.select(
        "doc_id",
        "lines",
        blank_positions.alias("blanks"),
        F.coalesce("kept", F.array()).alias("kept"),
    )
    non_blank_count = (F.size("lines") - F.size("blanks")).cast("long")
    retained_lines = F.transform(
        F.sort_array(F.concat("kept", "blanks")), lambda pos: F.get("lines", pos)
    )
    return docs.select(
        "doc_id",
        non_blank_count.alias("n_lines"),
        (non_blank_count - F.size("kept")).alias("n_removed"),
        F.array_join(retained_lines, "\n").alias("text"),
    )
