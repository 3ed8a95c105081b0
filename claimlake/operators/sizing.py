"""Size checks for choosing an execution strategy: broadcast eligibility and hot key detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.workspace import checkpoint, run_with_metrics

GROUP_LIMIT_SETTING = "spark.claimlake.maxGroupRows"
BROADCAST_LIMIT_SETTING = "spark.claimlake.maxBroadcastRows"
DEFAULT_LIMITS = {GROUP_LIMIT_SETTING: 100_000, BROADCAST_LIMIT_SETTING: 400_000}


def _get_limit(rows: DataFrame, config_key: str) -> int:
    return int(rows.sparkSession.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))


def group_limit(rows: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return _get_limit(rows, GROUP_LIMIT_SETTING)


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return True if any key's row count may exceed :func:`group_limit`."""
    max_group_size = (
        rows.groupBy(F.xxhash64(*keys)).count().agg(F.max("count")).first()[0]
    )
    return (max_group_size or 0) > group_limit(rows)


def can_broadcast(rows: DataFrame, row_count: int) -> bool:
    """Return True if ``row_count`` is within the broadcast limit. Assumes narrow rows."""
    return row_count <= _get_limit(rows, BROADCAST_LIMIT_SETTING)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit; larger ones are shuffled."""
    return F.broadcast(rows) if can_broadcast(rows, row_count) else rows


def narrowed(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Prefilter a large table to the join keys in ``batch``, so a small batch doesn't shuffle the whole table.

    A broadcast semi join filters the table during the scan. If the batch is too large to broadcast, it is skipped.
    """
    if not can_broadcast(batch, batch_row_count):
        return history
    return history.join(F.broadcast(batch.select(*keys)), list(keys), "left_semi")


class HotKeys:
    """The keys whose row count, or total ``weight`` if given, exceeds ``limit``. Falsy if there are none.

    Keys are counted by hash. A collision only causes a regular key to be treated as hot.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        limit: int,
        weight: str | None = None,
    ):
        self._hash = F.xxhash64(*keys)
        size = F.sum(weight) if weight else F.count("*")
        sizes = rows.groupBy(self._hash.alias("_crowded")).agg(size.alias("size"))
        hashes, metrics = run_with_metrics(
            checkpoint,
            sizes.where(F.col("size") > limit).drop("size"),
            keys=F.count("*"),
        )
        self._count = metrics["keys"]
        self._hashes = broadcast_if_small(hashes, self._count)

    def __bool__(self) -> bool:
        return self._count > 0

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return rows.join(self._hashes, self._hash == F.col("_crowded"), "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return (
            rows.join(self._hashes, self._hash == F.col("_crowded"), "left_anti")
            if self
            else rows
        )
