"""Validate and parse ISO 8601 durations such as ``PT4M7.250S``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.text import full_match

# Hours, minutes and seconds, in that order. At least one is required; only seconds may be fractional.
DURATION_PATTERN = r"PT(?=[0-9])(?:[0-9]+H)?(?:[0-9]+M)?(?:[0-9]+(?:\.[0-9]+)?S)?"


def is_duration(text: Column) -> Column:
    """Return true if the text is a well-formed duration of any magnitude; false for null."""
    return full_match(text, DURATION_PATTERN)


def whole_seconds(text: Column) -> Column:
    """Parse a duration to seconds, rounding half up. Return null if it is malformed or overflows a 32-bit int."""
    return F.when(is_duration(text), parse_valid_duration(text))


def parse_valid_duration(text: Column) -> Column:
    """Parse an already validated duration to seconds; see :func:`whole_seconds`.

    Splitting on the unit designators is much cheaper than regex extraction. Rounding uses only the
    first fractional digit, so it is unaffected by floating-point error.
    """
    seconds = (text.contains(".") & (F.substring_index(text, ".", -1) >= "5")).cast(
        "double"
    )
    remaining = F.substring_index(F.substring_index(text, ".", 1), "T", -1)
    for unit, factor in (("H", 3600.0), ("M", 60.0), ("S", 1.0)):
        amount = F.substring_index(remaining, unit, 1).try_cast("bigint")
        seconds += F.when(text.contains(unit), amount * factor).otherwise(0)
        remaining = F.substring_index(remaining, unit, -1)
    return seconds.try_cast("int")


def floor_to_minute(seconds: Column) -> Column:
    """Round seconds down to a multiple of 60."""
    return seconds - F.pmod(seconds, F.lit(60))
