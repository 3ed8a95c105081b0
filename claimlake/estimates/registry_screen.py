"""A split-block Bloom filter of registered ISRCs, stored as a table so it can scale beyond one machine.

Each ISRC hashes to one block of four 64-bit words and sets two bits in each word. Blocks are built with
a bitwise OR and probed by joining on the block index. At 16 ISRCs per block (two bytes per ISRC), the
false positive rate is about 1 in 800, with no false negatives.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.codes import is_isrc
from claimlake.operators.gate import filter_valid_recordings
from claimlake.sources.extract import open_extract
from claimlake.sources.tables import SnapshotTable
from claimlake.workspace import new_work_path

CODES_PER_BLOCK = 16
WORDS = ("word_0", "word_1", "word_2", "word_3")


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), "isrc"), F.lit(num_blocks))


def _bloom_mask(word_index: int) -> Column:
    """Return an ISRC's two-bit mask for one word. Each bit position comes from six bits of its hash."""
    bit_positions = [
        F.shiftright(F.xxhash64("isrc"), 12 * word_index + offset).bitwiseAND(63)
        for offset in (0, 6)
    ]
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
        for pos in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)


class RegistryBloomFilter:
    """A persisted Bloom filter. Only well-formed ISRCs are added, since malformed ones never reach silver."""

    def __init__(self, spark: SparkSession, path: str):
        words_ddl = ", ".join(f"{word} bigint" for word in WORDS)
        self.table = SnapshotTable(
            spark, path, f"block bigint, blocks bigint, {words_ddl}"
        )

    def build(self, registry_df: DataFrame) -> None:
        """Build a filter sized for ``registry_df`` and overwrite the stored one."""
        valid_df = registry_df.where(is_isrc(F.col("isrc")))
        num_blocks = max(math.ceil(valid_df.count() / CODES_PER_BLOCK), 1)
        word_aggs = [
            F.bit_or(_bloom_mask(i)).alias(word) for i, word in enumerate(WORDS)
        ]
        self.table.replace(
            valid_df.groupBy(_block(num_blocks).alias("block")).agg(
                F.lit(num_blocks).alias("blocks"), *word_aggs
            )
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Probe the filter by ``isrc`` and add ``maybe_registered``; false means definitely not registered."""
        bloom_df = self.table.read()
        size_row = bloom_df.select("blocks").first()
        bit_checks = [
            F.col(word).bitwiseAND(_bloom_mask(i)) == _bloom_mask(i)
            for i, word in enumerate(WORDS)
        ]
        return (
            df.withColumn("block", _block(size_row.blocks if size_row else 1))
            .join(bloom_df, "block", "left")
            .select(
                *df.columns,
                reduce(and_, bit_checks).eqNullSafe(True).alias("maybe_registered"),
            )
        )


def approx_registry_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per silver ISRC and check each ISRC against the registry Bloom filter."""
    tables = open_extract(spark, data_dir)
    bloom_filter = RegistryBloomFilter(spark, new_work_path(spark, "screen"))
    bloom_filter.build(tables["registered_isrcs"])
    return bloom_filter.screen(
        filter_valid_recordings(tables["recordings"])
        .groupBy("isrc")
        .agg(F.count("*").alias("row_count"))
    )
