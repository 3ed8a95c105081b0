"""Cluster senders by their fault rates, so that partners with the same export bug are handled together.

This is k-means with one aggregation per iteration; only the centroids are collected to the driver. Unlike
MLlib's, it leaves no cluster empty and is deterministic regardless of partitioning: it uses farthest-point
initialisation rather than sampling, and coordinates are summed exactly as decimals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.gate import gate_reason
from claimlake.sources.extract import open_extract
from claimlake.vocabulary import (
    DURATION_INVALID,
    ISRC_INVALID,
    NO_HOLDER,
    TITLE_MISSING,
    TITLE_TOO_LONG,
)
from claimlake.workspace import checkpoint

# Maps each feature column to the quarantine reasons it counts.
RATE_REASONS = {
    "title_rate": (TITLE_MISSING, TITLE_TOO_LONG),
    "isrc_rate": (ISRC_INVALID,),
    "duration_rate": (DURATION_INVALID,),
    "holder_rate": (NO_HOLDER,),
}

# Once no centroid moves further than this, no other centroid is closer to a sender than its assigned one
# by more than twice this tolerance.
CONVERGENCE_TOLERANCE = 0.002

Point = tuple[float, ...]


def fault_rates(messages: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the ``declared`` recording count and the rate of each fault type for every non-null sender."""
    senders = messages.select("file_id", "sender_id").dropna()
    rates = [
        (F.count_if(F.col("reason").isin(*reasons)) / F.count("*")).alias(name)
        for name, reasons in RATE_REASONS.items()
    ]
    validation_results = recordings.select("file_id", gate_reason().alias("reason"))
    return (
        validation_results.join(senders, "file_id")
        .groupBy("sender_id")
        .agg(F.count("*").alias("declared"), *rates)
    )


def with_segments(senders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based ``segment`` label. Fewer segments are used only if there are too few distinct points."""
    senders = checkpoint(senders)
    centroids = _add_farthest_centroids(senders, [], num_segments)
    while centroids:
        new_centroids = _compute_centroids(senders, centroids)
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, centroids, new_centroids)) <= CONVERGENCE_TOLERANCE
        ):
            break
        centroids = _add_farthest_centroids(senders, new_centroids, len(centroids))
    return senders.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the squared ``distance`` and ``segment`` of the nearest centroid, using the origin if there are none."""
    point = F.array(*RATE_REASONS)

    def distance_to_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), index.alias("segment"))

    centroid_array = F.lit(
        [list(centroid) for centroid in centroids] or [[0.0] * len(RATE_REASONS)]
    )
    return F.array_min(F.transform(centroid_array, distance_to_centroid))


def _add_farthest_centroids(
    senders: DataFrame, centroids: list[Point], target_count: int
) -> list[Point]:
    """Extend the centroids with the farthest points until there are ``target_count`` or no distinct point remains."""
    centroids = list(centroids)
    while len(centroids) < target_count:
        farthest = (
            senders.select(*RATE_REASONS)
            .orderBy(_nearest_centroid(centroids)["distance"].desc(), *RATE_REASONS)
            .first()
        )
        if farthest is None or tuple(farthest) in centroids:
            break
        centroids.append(tuple(farthest))
    return centroids


def _compute_centroids(senders: DataFrame, centroids: list[Point]) -> list[Point]:
    """Return the mean of each non-empty segment, in centroid order."""
    means = [
        F.avg(F.col(rate).cast("decimal(20, 18)")).cast("double")
        for rate in RATE_REASONS
    ]
    segments = senders.groupBy(_nearest_centroid(centroids)["segment"]).agg(*means)
    return [tuple(mean) for _, *mean in sorted(segments.collect())]


def learn_sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's fault rates and assign it to one of five segments of similar senders."""
    tables = open_extract(spark, data_dir)
    return with_segments(fault_rates(tables["messages"], tables["recordings"]))
