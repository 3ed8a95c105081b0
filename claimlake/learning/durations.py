"""Estimate a recording's duration from its holder and title.

A known (holder, title) pair uses the median of its declared durations. An unseen pair uses the holder's
baseline duration times a factor for the version named in the title's parentheses, such as live or
radio. All parameters are medians in log space, which makes them robust to mistyped durations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.durations import whole_seconds
from claimlake.functions.logic import pushdown_barrier
from claimlake.learning.holdout import in_recent_lots
from claimlake.operators.joins import join_lookup
from claimlake.sources.extract import open_extract
from claimlake.sources.tables import SnapshotTable
from claimlake.workspace import checkpoint, run_concurrently, new_work_path

PLAUSIBLE_SECONDS = (1, 86_400)
DEFAULT_DURATION_SECONDS = 210.0
MIN_VERSION_ROWS = 20

# Log durations are quantized to thousandths, so an exact median only needs a few thousand distinct
# values regardless of group size.
_STEPS = 1000


def with_declared_seconds(recordings_df: DataFrame) -> DataFrame:
    """Add ``declared_sec``: the declared duration in seconds, or null if it is outside the plausible range."""
    seconds = F.col("declared_sec")
    parsed_df = recordings_df.withColumn(
        "declared_sec", pushdown_barrier(whole_seconds(F.col("duration_iso")))
    )
    return parsed_df.withColumn(
        "declared_sec", F.when(seconds.between(*PLAUSIBLE_SECONDS), seconds)
    )


def _extract_title_version() -> Column:
    """Return the lowercased first word in the title's last parentheses, or an empty string if there is none."""
    word = F.regexp_extract(F.substring_index("title", "(", -1), r"\A\p{L}+", 0)
    return F.when(F.col("title").contains("("), F.lower(word)).otherwise("")


def _grouped_medians(
    df: DataFrame, keys: list[str], value: Column, output_column: str
) -> DataFrame:
    """Compute the total ``rows`` and exact median of ``value`` per key, using a distributed histogram."""
    histogram_df = df.groupBy(*keys, value.alias("value")).agg(
        F.sum("rows").alias("rows")
    )
    return histogram_df.groupBy(*keys).agg(
        F.percentile("value", 0.5, F.col("rows")).alias(output_column),
        F.sum("rows").alias("rows"),
    )


class DurationModel:
    """A log-duration model stored as four tables: overall, per version, per holder, and per holder and title."""

    def __init__(self, spark: SparkSession, folder: str):
        self.overall = SnapshotTable(spark, f"{folder}/overall", "overall_level double")
        self.versions = SnapshotTable(
            spark, f"{folder}/versions", "version string, version_shift double"
        )
        self.holders = SnapshotTable(
            spark, f"{folder}/holders", "holder_id string, holder_level double"
        )
        self.titles = SnapshotTable(
            spark,
            f"{folder}/titles",
            "holder_id string, title string, title_level double",
        )

    def fit(self, recordings_df: DataFrame) -> None:
        """Fit the model on rows with ``holder_id``, ``title`` and a non-null ``declared_sec``, then save it."""
        log_duration = F.round(F.log("declared_sec") * _STEPS).alias("level")
        counts_df = recordings_df.groupBy("holder_id", "title", log_duration).agg(
            F.count("*").alias("rows")
        )
        training_df = checkpoint(
            counts_df.withColumn("version", _extract_title_version())
        )
        holder_medians_df = _grouped_medians(
            training_df, ["holder_id"], F.col("level"), "typical"
        ).drop("rows")
        residual = F.col("level") - F.col("typical")
        versions_df = _grouped_medians(
            join_lookup(training_df, holder_medians_df, ["holder_id"]),
            ["version"],
            residual,
            "version_shift",
        )
        titles_df = _grouped_medians(
            training_df.dropna(), ["holder_id", "title"], F.col("level"), "title_level"
        )
        run_concurrently(
            training_df.sparkSession,
            lambda: self.versions.replace(
                versions_df.where(F.col("rows") >= MIN_VERSION_ROWS)
            ),
            lambda: self.titles.replace(titles_df),
        )

        with_shift_df = training_df.join(self.versions.read(), "version", "left")
        base_log_duration = F.col("level") - F.coalesce("version_shift", F.lit(0))
        run_concurrently(
            training_df.sparkSession,
            lambda: self.holders.replace(
                _grouped_medians(
                    with_shift_df, ["holder_id"], base_log_duration, "holder_level"
                )
            ),
            lambda: self.overall.replace(
                _grouped_medians(with_shift_df, [], base_log_duration, "overall_level")
            ),
        )

    def estimate(self, recordings_df: DataFrame) -> DataFrame:
        """Add a non-null ``estimate_sec`` column, predicted from ``holder_id`` and ``title``."""
        fallback_log_duration = F.coalesce(
            "holder_level", self.overall.read().scalar()
        ) + F.coalesce("version_shift", F.lit(0))
        seconds = F.round(
            F.exp(F.coalesce("title_level", fallback_log_duration) / _STEPS), 1
        )
        estimate = F.greatest(
            F.coalesce(seconds, F.lit(DEFAULT_DURATION_SECONDS)), F.lit(1.0)
        )
        return (
            recordings_df.withColumn("version", _extract_title_version())
            .join(self.titles.read(), ["holder_id", "title"], "left")
            .join(self.holders.read(), "holder_id", "left")
            .join(self.versions.read(), "version", "left")
            .select(*recordings_df.columns, estimate.alias("estimate_sec"))
        )


def learn_duration_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate durations for recordings in the last eight lots and for earlier ones with no valid duration."""
    raw_df = open_extract(spark, data_dir)["recordings"]
    recordings_df = with_declared_seconds(raw_df)
    is_training = F.col("declared_sec").isNotNull() & ~in_recent_lots(raw_df)
    model = DurationModel(spark, new_work_path(spark, "duration-model"))
    model.fit(recordings_df.where(is_training))
    estimates_df = model.estimate(recordings_df.where(~is_training))
    return estimates_df.select(
        "lot", "file_id", "resource_ref", "isrc", "declared_sec", "estimate_sec"
    )
