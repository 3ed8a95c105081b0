"""Detect placeholders and heavy hitters with frequent-items sketches instead of exact counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.sources.extract import open_extract

# Pre-aggregate sketches into this many groups so that no single task merges every partition's sketch.
MERGE_GROUPS = 256


def frequent_values(values_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return each non-null ``key_value`` with at least ``min_share`` of the ``total`` for its ``column_name``.

    A sketch that tracks n values overcounts by less than 3.5 / n of the total. Here that is under a
    quarter of ``min_share``, so values further below the threshold than this are never returned.
    """
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    sketches_df = (
        values_df.where(F.col("key_value").isNotNull())
        .groupBy("column_name", F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("key_value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("values"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_share))
    )
    return (
        sketches_df.groupBy("column_name")
        .agg(top_k.alias("leaders"), F.sum("values").alias("total"))
        .select(
            "column_name",
            F.inline("leaders").alias("key_value", "count_estimate"),
            "total",
        )
        .where(F.col("count_estimate") / F.col("total") >= min_share)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ISRCs, holders and contributor names that make up at least 0.2% of their column."""
    tables = open_extract(spark, data_dir)
    output_columns = ("column_name", "key_value")
    identifiers_df = tables["recordings"].unpivot(
        [], ["isrc", "holder_id"], *output_columns
    )
    return frequent_values(
        identifiers_df.union(
            tables["contributors"].unpivot([], ["party_name"], *output_columns)
        )
    )
