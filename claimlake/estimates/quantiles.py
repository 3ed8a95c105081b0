"""Per-holder duration quantiles, for use as outlier detection thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.rules import loadable
from claimlake.sources.extract import open_extract

QUANTILES = {"p05_sec": 0.05, "p50_sec": 0.5, "p95_sec": 0.95}

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 1000


def duration_quantiles_by_holder(gold_df: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate quantiles of each holder's durations."""
    percentiles = F.percentile_approx(
        "duration_sec", list(QUANTILES.values()), ACCURACY
    )
    return (
        gold_df.where(F.col("duration_sec").isNotNull())
        .groupBy("holder_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("duration_sec").alias("min_sec"),
            F.max("duration_sec").alias("max_sec"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each holder's accepted durations."""
    return duration_quantiles_by_holder(
        loadable(open_extract(spark, data_dir)["recordings"])
    )
