"""Split lots into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECENT_LOTS = 8


def in_recent_lots(df: DataFrame, num_lots: int = RECENT_LOTS) -> Column:
    """Return a predicate matching the last ``num_lots`` lots in ``df``, ordered by name."""
    latest_lots = df.select("lot").distinct().orderBy(F.desc("lot")).take(num_lots)
    return F.col("lot").isin([row.lot for row in latest_lots])
