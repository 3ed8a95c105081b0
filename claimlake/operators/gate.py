"""Data quality gate that declared recordings must pass to enter the silver layer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.codes import is_isrc
from claimlake.functions.durations import is_duration
from claimlake.functions.logic import first_matching_rule
from claimlake.functions.text import is_missing
from claimlake.operators.joins import keep_matching
from claimlake.vocabulary import (
    DURATION_INVALID,
    ISRC_INVALID,
    NO_HOLDER,
    TITLE_MISSING,
    TITLE_TOO_LONG,
)

# Maximum title length in the target system, in code points.
MAX_TITLE_LENGTH = 100

# The columns that identify a recording, and the join key between contributors and recordings.
ID_COLUMNS = ["lot", "file_id", "message_id", "resource_ref", "isrc"]
LABEL_KEY = ["file_id", "resource_ref"]


def gate_reason(get_field: Callable[[str], Column] = F.col) -> Column:
    """Return the reason code of a recording's first failed check, or null. ``get_field`` resolves fields by name."""
    return first_matching_rule(
        {
            TITLE_MISSING: is_missing(get_field("title")),
            TITLE_TOO_LONG: F.length(get_field("title")) > MAX_TITLE_LENGTH,
            ISRC_INVALID: ~is_isrc(get_field("isrc")),
            DURATION_INVALID: ~is_duration(get_field("duration_iso")),
            NO_HOLDER: is_missing(get_field("holder_id")),
        }
    )


def with_gate_reason(recordings: DataFrame) -> DataFrame:
    """Add a failure ``reason`` column, which is null for valid recordings."""
    return recordings.withColumn("reason", gate_reason())


def filter_valid_recordings(recordings: DataFrame) -> DataFrame:
    """Return the valid recordings, with all their columns, for the silver layer."""
    return recordings.where(gate_reason().isNull())


def filter_invalid_recordings(recordings: DataFrame) -> DataFrame:
    """Return the invalid recordings, with their failure ``reason``, for the record quarantine."""
    return with_gate_reason(recordings).where(F.col("reason").isNotNull())


def filter_silver_contributors(contributors: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the contributors that match at least one silver recording on ``LABEL_KEY``, without duplicating rows."""
    return keep_matching(contributors, silver, LABEL_KEY)
