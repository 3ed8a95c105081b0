"""Partition the pairwise comparisons in an index cell into bounded tiles, so no task processes a whole cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import join_lookup

TILE_KEY = ("cell", "low_block", "high_block")


def assign_tiles(
    df: DataFrame, id_col: str, block_fraction: Column, is_reference: Column
) -> DataFrame:
    """Replicate each row to its tiles within its ``cell``, adding the :data:`TILE_KEY` columns and ``is_high``.

    Rows are hash-partitioned into blocks; ``block_fraction`` is the fraction of a block that one row occupies.
    A tile pairs a block with itself or with another block. Any two rows in a cell share exactly one tile, unless
    ``is_reference`` is true for both: reference rows are only compared with the remaining (query) rows. Cells
    with no pairs to compare are dropped.
    """
    block_fraction = F.least(block_fraction, F.lit(0.5))
    cell_stats = df.groupBy("cell").agg(
        F.count("*").alias("_members"),
        F.ceil(F.sum(F.when(~is_reference, block_fraction))).alias("_open"),
        F.ceil(F.sum(F.when(is_reference, block_fraction).otherwise(0))).alias(
            "_settled"
        ),
    )
    query_blocks = F.col("_open")
    reference_blocks = F.col("_settled")
    row_hash = F.xxhash64("cell", id_col)
    block_id = F.when(
        is_reference, query_blocks + F.pmod(row_hash, reference_blocks)
    ).otherwise(F.pmod(row_hash, query_blocks))
    num_tiles = query_blocks + F.when(is_reference, 0).otherwise(reference_blocks)
    replicated = join_lookup(
        df,
        cell_stats.where((F.col("_members") > 1) & (query_blocks > 0)),
        ["cell"],
        "inner",
    ).select(
        *df.columns,
        block_id.alias("_own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("_other"),
    )
    return replicated.select(
        *df.columns,
        F.least("_own", "_other").alias("low_block"),
        F.greatest("_own", "_other").alias("high_block"),
        (F.col("_own") > F.col("_other")).alias("is_high"),
    )
