"""Serialize and parse the JSON manifest that accompanies each status document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.vocabulary import ACCEPTED, POTENTIAL_CONFLICT, REJECTED

# Maps each status to the column holding a document's item count for that status.
STATUS_COUNTS = {
    ACCEPTED: "accepted",
    POTENTIAL_CONFLICT: "conflicts",
    REJECTED: "rejected",
}

_BY_STATUS = ", ".join(f"{status}: bigint" for status in STATUS_COUNTS)
_FIELDS = f"file string, sha256 string, items bigint, by_status struct<{_BY_STATUS}>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def manifest_json() -> Column:
    """Build the JSON manifest from ``file_name``, ``sha256``, ``item_count`` and the status count columns."""
    by_status = F.struct(
        *(F.col(column).alias(status) for status, column in STATUS_COUNTS.items())
    )
    return F.to_json(
        F.struct(
            F.col("file_name").alias("file"),
            F.col("sha256"),
            F.col("item_count").alias("items"),
            by_status.alias("by_status"),
        )
    )


def is_json_object(text: Column) -> Column:
    """Return true if the text is exactly one JSON object; false for null.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in
    an array with a sentinel that the text cannot contain: its own hash.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"end":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(wrapped, "array<struct<end: string>>", _STRICT_JSON)
    sentinel_matches = F.get(parsed, 1)["end"] == sentinel.cast("string")
    return F.coalesce(text.rlike(r"\A\s*\{") & sentinel_matches, F.lit(False))


def parse_manifest(text: Column) -> Column:
    """Parse a manifest into ``file``, ``sha256``, ``items`` and ``by_status``; null if it is not a JSON object.

    A count that is not a JSON integer is parsed as null without affecting the other fields.
    """
    return F.when(is_json_object(text), F.from_json(text, _FIELDS, _STRICT_JSON))
