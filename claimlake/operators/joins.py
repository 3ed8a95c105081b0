"""Skew-tolerant join and deduplication helpers.

For existence checks, the lookup side is deduplicated on the join keys before its shuffle. Spark's
adaptive skew join then splits the rows of a hot key on the other side across tasks. All of these
joins are null-safe: a null key matches a null key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.sizing import HotKeys
from claimlake.workspace import checkpoint, run_with_metrics


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys`` using null-safe equality.

    Spark splits a skewed join only if both sides come straight from a shuffle. An aggregate on the
    join keys is already partitioned and would skip that shuffle; the null-safe condition forces it.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def keep_matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in ``other`` (left semi join)."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def drop_matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys don't exist in ``other`` (left anti join)."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def count_unmatched_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of ``rows`` that are missing from ``other``, each with its ``row_count``.

    Prefer this when only counts are needed: it takes no join and one shuffle, with both sides partially aggregated first.
    """
    combined_df = union_by_name(
        rows.select(*keys, F.lit(True).alias("_own")),
        other.select(*keys, F.lit(False).alias("_own")),
    )
    counts_df = combined_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.bool_and("_own").alias("_alone")
    )
    return counts_df.where("_alone").drop("_alone")


def flag_matching(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's keys exist in ``other``."""
    lookup_df = other.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return join_lookup(rows, lookup_df, keys).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 256
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, where the output is much larger than the input.

    Spark sizes tasks by their input, so it would process such a key in a single task. Keys with more than
    ``block_rows`` rows in ``right`` are treated as hot. Their rows, including duplicates, are salted into blocks
    of about that size, and ``left`` is replicated for each block. All other keys are joined without salting.
    """
    hot_keys = HotKeys(right, keys, block_rows)
    unsalted_df = join_lookup(hot_keys.drop(left), hot_keys.drop(right), keys, "inner")
    if not hot_keys:
        return unsalted_df
    indexed_df = checkpoint(
        hot_keys.keep(right).withColumn("_row", F.monotonically_increasing_id())
    )
    block_counts_df = indexed_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    block_counts_df, metrics = run_with_metrics(
        checkpoint, block_counts_df, blocks=F.sum("_blocks")
    )
    # An explicit partition count stops Spark from coalescing the small blocks back into one task.
    num_partitions = min(
        metrics["blocks"],
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def repartition_by_salt(rows: DataFrame, salt: Column) -> DataFrame:
        salted_df = join_lookup(rows, block_counts_df, keys, "inner").withColumn(
            "_block", salt
        )
        salted_key = F.struct(*keys, "_block").cast(
            salted_df.select(*keys, "_block").schema.simpleString()
        )
        return salted_df.select(*rows.columns, salted_key.alias("_block")).repartition(
            num_partitions, "_block"
        )

    replicated_left_df = repartition_by_salt(
        hot_keys.keep(left), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    salted_right_df = repartition_by_salt(
        indexed_df, F.pmod(F.xxhash64("_row"), "_blocks")
    ).drop("_row", *keys)
    return unsalted_df.unionByName(
        replicated_left_df.join(salted_right_df.hint("merge"), "_block").drop("_block")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Spark applies the limit before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df
