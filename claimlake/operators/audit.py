"""Audit metrics for the silver layer and the record quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.codes import is_isrc
from claimlake.functions.logic import alias_columns


def audit_metrics(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return six silver metrics and the quarantined row count per reason, as ``section``, ``metric``, ``amount``.

    If silver is empty, the two missing-date metrics and ``isrc_off_pattern`` are null rather than 0.
    """
    metrics = {
        "recordings": F.count("*"),
        "lots": F.count_distinct("lot"),
        "no_release_date": F.sum(F.col("release_date").isNull().cast("int")),
        "no_creation_date": F.sum(F.col("creation_date").isNull().cast("int")),
        "isrc_off_pattern": F.sum((~is_isrc(F.col("isrc"))).cast("int")),
        "isrc_repeated": F.count("isrc") - F.count_distinct("isrc"),
    }
    wide_metrics = silver.agg(F.lit("SILVER").alias("section"), *alias_columns(metrics))
    silver_metrics = wide_metrics.unpivot("section", list(metrics), "metric", "amount")
    by_reason = quarantine.groupBy(
        F.lit("QUARANTINE").alias("section"), F.col("reason").alias("metric")
    )
    return silver_metrics.unionByName(by_reason.agg(F.count("*").alias("amount")))
