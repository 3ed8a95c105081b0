"""Approximate distinct ISRC and holder counts, using per-lot HyperLogLog sketches to avoid rescanning old lots."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.operators.gate import filter_valid_recordings
from claimlake.sources.extract import open_extract
from claimlake.sources.tables import LotPartitionedTable
from claimlake.workspace import new_work_path

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
LOG_REGISTERS = 14


class DistinctCountSketches:
    """A persisted table with one row of HyperLogLog sketches per lot."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = LotPartitionedTable(
            spark, path, "lot string, row_count bigint, isrcs binary, holders binary"
        )

    def refresh(
        self, silver_df: DataFrame, lots: Collection[str] | None = None
    ) -> None:
        """Rebuild the sketches for the given lots (default: all), leaving other partitions unchanged."""
        sketches_df = silver_df.groupBy("lot").agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("isrc", LOG_REGISTERS).alias("isrcs"),
            F.hll_sketch_agg("holder_id", LOG_REGISTERS).alias("holders"),
        )
        if lots is None:
            self.table.replace(sketches_df)
        else:
            self.table.replace_lots(sketches_df.where(F.col("lot").isin(*lots)), lots)

    def estimates(self) -> DataFrame:
        """Return per-lot estimates and the cumulative distinct ISRC estimate, reading only the sketches."""
        cumulative_isrc_sketch = F.hll_union_agg("isrcs").over(Window.orderBy("lot"))
        return self.table.read().select(
            "lot",
            "row_count",
            F.hll_sketch_estimate("isrcs").alias("isrc_estimate"),
            F.hll_sketch_estimate("holders").alias("holder_estimate"),
            F.hll_sketch_estimate(cumulative_isrc_sketch).alias(
                "running_isrc_estimate"
            ),
        )


def approx_audit_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ISRCs and holders per silver lot, plus cumulative distinct ISRCs."""
    sketches = DistinctCountSketches(spark, new_work_path(spark, "distincts"))
    sketches.refresh(
        filter_valid_recordings(open_extract(spark, data_dir)["recordings"])
    )
    return sketches.estimates()
