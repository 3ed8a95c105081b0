"""Expressions for identifiers and code lists: ISRCs, content IDs and contributor roles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.logic import first_matching_rule
from claimlake.functions.text import full_match

# ISRC format: country, registrant, year and serial number.
ISRC_PATTERN = "[A-Z]{2}[A-Z0-9]{3}[0-9]{7}"

# Maps each contributor class to its declared roles.
ROLE_CLASSES = {
    "AUTHOR": ("Composer", "Lyricist", "ComposerLyricist"),
    "PERFORMER": ("MainArtist", "FeaturedArtist"),
    "PRODUCER": ("Producer",),
}
OTHER_ROLES = "OTHER"


def is_isrc(code: Column) -> Column:
    """Return true if the code is a well-formed ISRC; false for null."""
    return full_match(code, ISRC_PATTERN)


def content_id(content: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of binary content or UTF-8 text."""
    return F.sha2(content, 256)


def role_class(role: Column) -> Column:
    """Map a declared role to its class by exact match. Unknown and null roles map to OTHER."""
    matched_class = first_matching_rule(
        {name: role.isin(*roles) for name, roles in ROLE_CLASSES.items()}
    )
    return F.coalesce(matched_class, F.lit(OTHER_ROLES))


def rows_digest(*columns: str) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent 128-bit checksum.

    ``xxhash64`` skips nulls, so null flags are hashed too. Hashes are summed in 32-bit halves to avoid overflow.
    """
    hash_inputs = [
        expr for column in columns for expr in (F.isnull(column), F.col(column))
    ]
    hashes = [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (0, 1)]
    return F.array(
        *(
            F.sum(F.shiftright(F.shiftleft(row_hash, shift), 32))
            for row_hash in hashes
            for shift in (0, 32)
        )
    )
