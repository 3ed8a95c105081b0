"""Date validation and timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Matches a leading YYYY-MM-DD, excluding the invalid year 0000.
_DATE_START = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def valid_date(text: Column) -> Column:
    """Return the leading ``YYYY-MM-DD`` if it is a valid date, otherwise null. Trailing text is ignored."""
    date_prefix = F.substring(text, 1, 10)
    return F.when(
        text.rlike(_DATE_START) & date_prefix.try_cast("date").isNotNull(), date_prefix
    )


def reference_date(release_date: Column, creation_date: Column) -> Column:
    """Return a recording's release date if valid, falling back to its creation date."""
    return F.coalesce(valid_date(release_date), valid_date(creation_date))


def epoch_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to days since 1970-01-01 in UTC."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_SECOND)
    )
