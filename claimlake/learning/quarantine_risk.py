"""Predict each file's quarantine rate from its sender, since validation failures originate in the sender's export.

The model is beta-binomial. Each sender's failure rate is shrunk towards the global rate, more strongly for
senders with fewer declared recordings. The prior strength is estimated from the variance between senders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.logic import total
from claimlake.learning.holdout import in_recent_lots
from claimlake.operators.gate import gate_reason
from claimlake.operators.joins import union_by_name
from claimlake.sources.extract import open_extract
from claimlake.sources.tables import SnapshotTable
from claimlake.workspace import checkpoint, run_with_metrics, new_work_path


def quarantine_counts_by_message(
    messages: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Return the ``declared`` and ``quarantined`` recording counts for each message that has recordings."""
    counts = recordings.groupBy("file_id").agg(
        F.count("*").alias("declared"), F.count(gate_reason()).alias("quarantined")
    )
    return messages.select("file_id", "lot", "sender_id").join(counts, "file_id")


def estimate_prior_strength(
    senders: int,
    declared: int,
    failed: int,
    declared_squares: float,
    failed_squares: float,
) -> int:
    """Estimate the prior strength, as a pseudo-count of recordings, by the method of moments.

    For senders with n declared and k failed recordings, ``declared_squares`` is the sum of n * n and
    ``failed_squares`` is the sum of k * k / n.
    """
    if senders < 2 or failed in (0, declared):
        return 1
    failure_rate = failed / declared
    overdispersion = (failed_squares - failed * failure_rate) / (
        failure_rate * (1 - failure_rate)
    ) - (senders - 1)
    weight = declared - declared_squares / declared - (senders - 1)
    if overdispersion <= 0:
        return declared
    return min(max(round(weight / overdispersion - 1), 1), declared)


class RiskModel:
    """A persisted table of risk per sender. The row with a null sender is the fallback for null and unseen senders."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, "sender_id string, risk double")

    def fit(self, files: DataFrame) -> None:
        """Fit the model on the output of :func:`quarantine_counts_by_message` and persist it."""
        n, k = F.col("declared"), F.col("failed")
        sender_counts, metrics = run_with_metrics(
            checkpoint,
            files.groupBy("sender_id").agg(
                F.sum("declared").alias("declared"),
                F.sum("quarantined").alias("failed"),
            ),
            senders=F.count("*"),
            declared=total(n),
            failed=total(k),
            declared_squares=total(F.pow(n, 2)),
            failed_squares=total(F.pow(k, 2) / n),
        )
        global_rate = metrics["failed"] / max(metrics["declared"], 1)
        prior_strength = estimate_prior_strength(**metrics)
        sender_risks = sender_counts.dropna(subset="sender_id").withColumn(
            "risk", (k + prior_strength * global_rate) / (n + prior_strength)
        )
        self.table.replace(
            union_by_name(
                sender_risks,
                files.sparkSession.range(0, 1, 1, 1).select(
                    F.lit(global_rate).alias("risk")
                ),
            )
        )

    def score(self, files: DataFrame) -> DataFrame:
        """Add ``risk``, the expected failure rate, to a DataFrame with a ``sender_id`` column."""
        risks = self.table.read()
        global_rate = risks.where(F.col("sender_id").isNull()).select("risk").scalar()
        return files.join(risks, "sender_id", "left").select(
            *files.columns, F.coalesce("risk", global_rate).alias("risk")
        )


def learn_quarantine_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier lots and return the predicted risk and actual counts for each file in the last eight lots."""
    tables = open_extract(spark, data_dir)
    files = checkpoint(
        quarantine_counts_by_message(tables["messages"], tables["recordings"])
    )
    is_recent = in_recent_lots(tables["messages"])
    model = RiskModel(spark, new_work_path(spark, "risk-model"))
    model.fit(files.where(~is_recent))
    return model.score(files.where(is_recent).drop("lot"))
