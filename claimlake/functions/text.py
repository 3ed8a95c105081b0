"""Column expressions for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that must be escaped in XML text. The ampersand comes first to avoid double escaping.
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def full_match(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches all of ``text``, including any trailing newline; false for null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_missing(text: Column) -> Column:
    """Return true if the text is null or empty."""
    return text.isNull() | (text == "")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def xml_escape(text: Column) -> Column:
    """Escape text as XML character data. Null becomes an empty string."""
    for character, entity in XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.coalesce(text, F.lit(""))


def xml_element(tag: str, text: Column) -> Column:
    """Wrap the escaped ``text`` in an XML element."""
    return F.concat(F.lit(f"<{tag}>"), xml_escape(text), F.lit(f"</{tag}>"))


def upper_truncate(text: Column, length: int) -> Column:
    """Uppercase the text with full Unicode case mapping, then truncate it to ``length`` code points."""
    return F.substring(F.upper(text), 1, length)


def integer_value(text: Column) -> Column:
    """Parse an integer with an optional sign and surrounding spaces. Return null if it is invalid."""
    return F.when(full_match(text, " *[+-]?[0-9]+ *"), text.try_cast("bigint"))


def natural_sort_key(label: Column) -> Column:
    """Build a key that sorts ``A2`` before ``A10``: numerically by the concatenated digits, then by label.

    Numbers are compared by length and then lexicographically, so they cannot overflow.
    """
    digits = F.ltrim(
        F.regexp_replace(F.coalesce(label, F.lit("")), "[^0-9]+", ""), F.lit("0")
    )
    return F.struct(
        F.length(digits).alias("width"), digits.alias("digits"), label.alias("label")
    )
