"""Detect near-duplicate files with a set similarity join, avoiding an all-pairs comparison.

Identical ISRC sets are deduplicated first. The remaining sets are joined only on their rarest
ISRCs (prefix filtering, Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008), so a placeholder ISRC present in most files generates no candidate pairs. The filter has
no false negatives, and every candidate is then verified with an exact overlap count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.gate import filter_valid_recordings
from claimlake.operators.joins import join_in_blocks, join_lookup
from claimlake.operators.ordered import OrderedGroups, sum_following
from claimlake.sources.extract import open_extract
from claimlake.workspace import checkpoint


def find_similar_files(
    silver_df: DataFrame, min_similarity: Fraction = Fraction(4, 5), min_shared: int = 3
) -> DataFrame:
    """Return file pairs with at least ``min_shared`` common ISRCs and Jaccard similarity >= ``min_similarity``."""
    file_isrcs_df = checkpoint(silver_df.select("file_id", "isrc").distinct())
    files_df = checkpoint(_with_set_id(file_isrcs_df, min_shared))
    sets_df = files_df.where(F.col("file_id") == F.col("set_id"))
    similar_df = _find_similar_sets(
        file_isrcs_df.join(sets_df, "file_id").drop("file_id"), min_similarity
    )
    identical_df = files_df.where(F.col("file_id") != F.col("set_id")).select(
        "set_id", "set_id", "size", F.lit(1.0)
    )
    matches_df = similar_df.where(F.col("shared_isrcs") >= min_shared).union(
        identical_df.toDF(*similar_df.columns).distinct()
    )

    file_x = F.col("file_id_x")
    file_y = F.col("file_id_y")
    return (
        join_in_blocks(
            matches_df.join(_add_column_suffix(files_df, "x"), "set_id_x"),
            _add_column_suffix(files_df, "y"),
            ["set_id_y"],
        )
        .where((F.col("set_id_x") != F.col("set_id_y")) | (file_x < file_y))
        .select(
            F.least(file_x, file_y).alias("file_id_a"),
            F.greatest(file_x, file_y).alias("file_id_b"),
            "shared_isrcs",
            "similarity",
        )
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *(name if name == "isrc" else f"{name}_{suffix}" for name in df.columns)
    )


def _with_set_id(file_isrcs_df: DataFrame, min_size: int) -> DataFrame:
    """Assign files with ``size`` >= ``min_size`` a ``set_id``: the lowest file ID with the same 128-bit digest."""
    digests = [
        F.bit_xor(F.xxhash64(F.lit(half), "isrc")).alias(half)
        for half in ("high", "low")
    ]
    files_df = (
        file_isrcs_df.groupBy("file_id")
        .agg(F.count("*").alias("size"), *digests)
        .where(F.col("size") >= min_size)
    )
    digest_keys = ["size", "high", "low"]
    set_ids_df = files_df.groupBy(*digest_keys).agg(F.min("file_id").alias("set_id"))
    return join_lookup(files_df, set_ids_df, digest_keys).select(
        "file_id", "set_id", "size"
    )


def _find_similar_sets(set_isrcs_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``set_id_x``, ``set_id_y``, ``shared_isrcs`` and ``similarity`` for distinct sets meeting ``threshold``."""

    def meets_threshold(overlap: Column, size_x: Column, size_y: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_x + size_y - overlap) * threshold.numerator
        )

    # An ISRC unique to one set can't contribute to an overlap. Sort the others by ascending frequency;
    # ``rest`` is then an upper bound on the overlap of two sets whose first common ISRC is this one.
    recurring_df = (
        set_isrcs_df.groupBy("isrc")
        .agg(F.count("*").alias("sets"))
        .where(F.col("sets") > 1)
    )
    ordered_groups = OrderedGroups.of(
        join_lookup(set_isrcs_df, recurring_df, ["isrc"], "inner"),
        ["set_id"],
        ["sets", "isrc"],
    )
    suffix_counts_df = ordered_groups.scan(later=sum_following(F.lit(1))).rows()
    ranked_df = checkpoint(
        suffix_counts_df.select(
            "set_id", "size", "isrc", (F.col("later") + 1).alias("rest")
        )
    )

    max_overlap, size = F.col("rest"), F.col("size")
    size_x, size_y = F.col("size_x"), F.col("size_y")
    index_prefix_df = _add_column_suffix(
        ranked_df.where(meets_threshold(max_overlap, size, size)), "x"
    )
    probe_prefix_df = _add_column_suffix(
        ranked_df.where(meets_threshold(max_overlap, max_overlap, size)), "y"
    )
    is_smaller = (size_x < size_y) | (
        (size_x == size_y) & (F.col("set_id_x") < F.col("set_id_y"))
    )
    pair_columns = ["set_id_x", "set_id_y", "size_x", "size_y"]
    candidates_df = (
        join_in_blocks(probe_prefix_df, index_prefix_df, ["isrc"])
        .where(
            is_smaller & meets_threshold(F.least("rest_x", "rest_y"), size_x, size_y)
        )
        .select(*pair_columns)
        .distinct()
    )

    members_df = ranked_df.select("set_id", "isrc")
    overlap = F.col("shared_isrcs")
    return (
        candidates_df.join(_add_column_suffix(members_df, "x"), "set_id_x")
        .join(_add_column_suffix(members_df, "y"), ["set_id_y", "isrc"])
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared_isrcs"))
        .where(meets_threshold(overlap, size_x, size_y))
        .select(
            "set_id_x",
            "set_id_y",
            overlap,
            (overlap / (size_x + size_y - overlap)).alias("similarity"),
        )
    )


def approx_repeated_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file pairs with near-identical silver ISRCs, such as re-exports missed by content hash deduplication."""
    return find_similar_files(
        filter_valid_recordings(open_extract(spark, data_dir)["recordings"])
    )
