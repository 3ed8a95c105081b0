"""Join key, compared columns and known difference families for reconciliation with the legacy system."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.durations import floor_to_minute
from claimlake.functions.text import integer_value, upper_truncate

JOIN_KEY = ["message_id", "isrc"]
COMPARED_COLUMNS = ["title", "duration_sec", "reference_date", "holder_id"]

# The legacy system truncates titles to this many code points.
LEGACY_TITLE_LENGTH = 40


@dataclass(frozen=True)
class DifferenceFamily:
    """A known legacy system behaviour that causes mismatches in one column.

    A family explains a mismatch if ``predict`` applied to the new value equals ``observe`` applied to
    the legacy value. Because this is an equality, matches can be counted with a group-by. Nulls never match.
    If several families explain a mismatch, the first one listed takes precedence.
    """

    code: str
    column: str
    description: str
    predict: Callable[[Column], Column]
    observe: Callable[[Column], Column] = lambda legacy: legacy

    def predicted(self, new_value: Column) -> Column:
        """Return the expected legacy value for ``new_value``, as a string."""
        return self.predict(new_value).cast("string")

    def observed(self, legacy_value: Column) -> Column:
        """Return the normalized legacy value, as a string."""
        return self.observe(legacy_value).cast("string")


FAMILIES = (
    DifferenceFamily(
        "TITLE_UPPER_CUT",
        "title",
        f"The old system writes titles in upper case and keeps their first {LEGACY_TITLE_LENGTH} characters.",
        predict=lambda title: upper_truncate(title, LEGACY_TITLE_LENGTH),
    ),
    DifferenceFamily(
        "DURATION_IN_MINUTES",
        "duration_sec",
        "The old system drops the seconds beyond the last whole minute.",
        predict=lambda seconds: floor_to_minute(seconds.cast("bigint")),
        observe=integer_value,
    ),
    DifferenceFamily(
        "LEGACY_PREFERS_CREATION",
        "reference_date",
        "Given both dates, the old system books the creation date, and gold the release date.",
        predict=lambda _date: F.col("passed_over_date"),
    ),
)
