"""Mine unexplained mismatches with the legacy system for new difference families.

Each unexplained cell is classified by the simplest edit that transforms the new value into the legacy one.
An edit may have a parameter derived from the cell, such as a truncation length or a replacement
constant. Edits that recur with the same parameter across several messages are proposed as families.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.dates import valid_date
from claimlake.functions.durations import floor_to_minute
from claimlake.functions.logic import any_of, total
from claimlake.functions.text import integer_value, upper_truncate
from claimlake.operators.families import COMPARED_COLUMNS, JOIN_KEY, LEGACY_TITLE_LENGTH
from claimlake.operators.joins import join_lookup
from claimlake.reports.parity import build_comparison
from claimlake.sources.extract import open_extract
from claimlake.workspace import checkpoint, run_with_metrics

CONSTANT_REPLACEMENT = "REPLACED_BY"
NO_PATTERN = "NO_PATTERN"

# Date rewrites, as regex replacements over the year ($1), month ($2) and day ($3) groups.
DATE_FORMATS = {
    "DAY_ONLY": ("$1-$2-$3", "without what follows the day"),
    "YEAR_ONLY": ("$1-01-01", "as the first day of its year"),
    "MONTH_ONLY": ("$1-$2-01", "as the first day of its month"),
    "DAY_FIRST": ("$3/$2/$1", "as DD/MM/YYYY"),
    "MONTH_FIRST": ("$2/$3/$1", "as MM/DD/YYYY"),
    "COMPACT": ("$1$2$3", "as YYYYMMDD"),
    "DAY_AND_MONTH_SWAPPED": ("$1-$3-$2", "with day and month swapped"),
}


def _edit_rule(
    code: str, behavior: str, condition: Column, parameter: Column | None = None
) -> Column:
    """Return ``family`` and ``description`` where ``condition`` holds, substituting ``parameter`` for ``%s`` in both."""
    format_args = [] if parameter is None else [parameter.cast("string")]
    family = F.format_string(code, *format_args)
    description = F.format_string(f"The old system {behavior}.", *format_args)
    return F.when(
        condition, F.struct(family.alias("family"), description.alias("description"))
    )


def _date_edit_rules(new: Column, legacy: Column) -> Iterator[Column]:
    for source, date in {"booked": new, "creation": F.col("creation_day")}.items():
        for code, (replacement, description) in DATE_FORMATS.items():
            reformatted = F.regexp_replace(date, "(....)-(..)-(..)", replacement)
            yield _edit_rule(
                f"{source.upper()}_DATE_{code}",
                f"writes the {source} date {description}",
                legacy == reformatted,
            )


def _duration_edit_rules(new: Column, legacy: Column) -> Iterator[Column]:
    seconds = integer_value(new)
    legacy_number = F.replace(legacy, F.lit(","), F.lit(".")).try_cast("double")
    floored = floor_to_minute(seconds)
    minutes_part, seconds_part = (
        integer_value(F.split_part(legacy, F.lit(":"), F.lit(part))) for part in (1, 2)
    )
    clock_seconds = minutes_part * 60.0 + seconds_part
    yield _edit_rule(
        "OTHER_NUMBER_FORMAT",
        "pads the number or gives it decimals",
        legacy_number.isin(seconds, floored),
    )
    yield _edit_rule(
        "NEAREST_MINUTE",
        "takes the nearest minute, even the next",
        legacy_number == floor_to_minute(seconds + 30),
    )
    yield _edit_rule(
        "COUNTED_IN_MINUTES",
        "counts minutes, not seconds",
        legacy_number * 60 == floored,
    )
    yield _edit_rule(
        "COUNTED_IN_MILLISECONDS",
        "counts milliseconds",
        F.round(legacy_number / 1000).isin(seconds, floored),
    )
    yield _edit_rule(
        "CLOCK_FORMAT",
        "writes minutes and seconds with a colon",
        clock_seconds.isin(seconds, floored),
    )


def _text_edit_rules(new: Column, legacy: Column) -> Iterator[Column]:
    expected = upper_truncate(new, LEGACY_TITLE_LENGTH)
    matches_ignoring_accents = F.collate(legacy, "UNICODE_AI") == F.collate(
        expected, "UNICODE_AI"
    )
    ascii_legacy, ascii_expected = (
        F.regexp_replace(text, r"[^\p{ASCII}]|\?", "") for text in (legacy, expected)
    )
    prefix = F.left(new, F.length(new) - F.length(legacy))
    yield _edit_rule(
        "PADDED", "pads the value with spaces", F.trim(legacy).isin(new, expected)
    )
    yield _edit_rule(
        "LOWER_CASE", "writes the value in lower case", legacy == F.lower(new)
    )
    yield _edit_rule(
        "UPPER_CASE", "writes the whole value in upper case", legacy == F.upper(new)
    )
    yield _edit_rule(
        "CUT_AT_%s",
        "keeps only %s characters",
        F.upper(new).startswith(F.upper(legacy)),
        F.length(legacy),
    )
    yield _edit_rule(
        "ACCENTS_DROPPED", "drops the accents from letters", matches_ignoring_accents
    )
    yield _edit_rule(
        "NON_ASCII_LOST",
        "loses or garbles characters outside ASCII",
        ascii_legacy == ascii_expected,
    )
    yield _edit_rule(
        "WITHOUT_PREFIX(%s)", "drops the prefix %s", new.endswith(legacy), prefix
    )


def classify_edit() -> Column:
    """Return the first edit that maps ``new_value`` to ``legacy_value``, falling back to constant replacement."""
    column = F.col("column_name")
    new = F.col("new_value")
    legacy = F.col("legacy_value")
    type_specific_edit = (
        F.when(column == "reference_date", F.coalesce(*_date_edit_rules(new, legacy)))
        .when(column == "duration_sec", F.coalesce(*_duration_edit_rules(new, legacy)))
        .otherwise(F.coalesce(*_text_edit_rules(new, legacy)))
    )
    return F.coalesce(
        _edit_rule("LEFT_EMPTY", "leaves the cell empty", legacy.isNull()),
        _edit_rule("FILLED_IN", "has a value where gold has none", new.isNull()),
        type_specific_edit,
        _edit_rule(
            f"{CONSTANT_REPLACEMENT}(%s)",
            "puts %s in place of the value",
            F.lit(True),
            legacy,
        ),
    )


def propose_families(
    cells_df: DataFrame,
    recordings_df: DataFrame,
    min_messages: int = 3,
    min_share: float = 0.005,
) -> DataFrame:
    """Rank the recurring edits among weighted unexplained cells, with an example of each.

    An edit is proposed if it occurs in at least ``min_messages`` messages and covers at least ``min_share``
    of all cells, which also bounds the number of proposals. Common values can recur by chance, so a constant
    must also cover most of its column's otherwise unclassified cells. The rest are grouped as NO_PATTERN.
    """
    creation_dates_df = recordings_df.groupBy(*JOIN_KEY).agg(
        F.min(valid_date(F.col("creation_date"))).alias("creation_day")
    )
    classified_df = join_lookup(cells_df, creation_dates_df, JOIN_KEY).select(
        "*", F.inline(F.array(classify_edit()))
    )
    counts_df = classified_df.groupBy("column_name", "family", "description").agg(
        F.sum("weight").alias("cells"),
        F.count_distinct("message_id").alias("messages"),
        F.min(F.struct("new_value", "legacy_value")).alias("example"),
    )
    cell_count = F.col("cells")
    constant_filters = {
        name: F.col("family").startswith(CONSTANT_REPLACEMENT)
        & (F.col("column_name") == name)
        for name in COMPARED_COLUMNS
    }
    constant_totals = {
        name: total(F.when(is_constant, cell_count))
        for name, is_constant in constant_filters.items()
    }
    edits_df, metrics = run_with_metrics(
        checkpoint, counts_df, cells=F.sum(cell_count), **constant_totals
    )

    share = cell_count / F.lit(metrics["cells"])
    is_spurious = any_of(
        [
            is_constant & (cell_count * 2 <= metrics[name])
            for name, is_constant in constant_filters.items()
        ]
    )
    is_recurring = (
        (F.col("messages") >= min_messages) & (share >= min_share) & ~is_spurious
    )
    proposals_df = edits_df.groupBy(
        "column_name",
        F.when(is_recurring, F.col("family"))
        .otherwise(NO_PATTERN)
        .alias("proposed_family"),
        F.when(is_recurring, F.col("description"))
        .otherwise("No recurring habit was found.")
        .alias("description"),
    ).agg(
        F.sum("cells").alias("cells"),
        F.sum(F.when(is_recurring, F.col("messages"))).alias("messages"),
        F.min("example").alias("example"),
    )
    is_proposal = F.col("proposed_family") != NO_PATTERN
    rank_window = Window.partitionBy(is_proposal).orderBy(
        F.desc("cells"), "column_name", "proposed_family"
    )
    return proposals_df.select(
        F.when(is_proposal, F.row_number().over(rank_window)).alias("proposal_rank"),
        "column_name",
        "proposed_family",
        "description",
        "cells",
        "messages",
        share.alias("cell_share"),
        F.col("example.new_value").alias("example_new"),
        F.col("example.legacy_value").alias("example_legacy"),
    )


def discover_difference_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new difference families for mismatches that no known family explains."""
    tables = open_extract(spark, data_dir)
    return propose_families(
        build_comparison(tables).unexplained_cells(), tables["recordings"]
    )
