"""Validate the target against gold. A target row may have come from any of the files that contain its key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.codes import rows_digest
from claimlake.functions.logic import alias_columns, null
from claimlake.operators.joins import join_lookup
from claimlake.operators.loading import (
    LEDGER_KEY,
    TARGET_KEY,
    violates_target_constraints,
)

CONTRIBUTOR_KEY = ["party_name", "role_class"]
TEXT_FIELDS = ("title", "reference_date", "holder_id", "flags")
NUMBER_FIELDS = ("duration_sec", "share_pct", "contributors")
NO_GOLD = "NO_GOLD"

_TARGET_ROW_KEY = ["target_id", *TARGET_KEY]


def get_expected_contributors(
    target: DataFrame, gold: DataFrame, gold_contributors: DataFrame
) -> DataFrame:
    """Return each contributor's expected count (``owed``) per target row: the minimum over candidate source files."""
    candidates = (
        gold.where(~violates_target_constraints())
        .select("file_id", *TARGET_KEY)
        .distinct()
    )
    contributor_counts = gold_contributors.groupBy(
        *LEDGER_KEY, *CONTRIBUTOR_KEY
    ).count()
    expected = join_lookup(candidates, contributor_counts, LEDGER_KEY, "inner").groupBy(
        *TARGET_KEY, *CONTRIBUTOR_KEY
    )
    expected = expected.agg(F.min("count").alias("owed"), F.count("*").alias("files"))
    file_counts = (
        candidates.groupBy(*TARGET_KEY)
        .agg(F.count("*").alias("files"))
        .join(target.select(*_TARGET_ROW_KEY), TARGET_KEY)
    )
    return join_lookup(expected, file_counts, [*TARGET_KEY, "files"], "inner").drop(
        "files"
    )


def with_stored_count(
    contributors: DataFrame, stored: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the number of ``stored`` rows that have the same ``target_id`` and contributor."""
    counts = stored.groupBy("target_id", *CONTRIBUTOR_KEY).agg(
        F.count("*").alias(output_column)
    )
    return join_lookup(contributors, counts, ["target_id", *CONTRIBUTOR_KEY]).fillna(
        0, [output_column]
    )


def find_value_drift(
    target: DataFrame,
    target_contributors: DataFrame,
    gold: DataFrame,
    gold_contributors: DataFrame,
) -> DataFrame:
    """Return each target ``field`` that matches no gold row with the same key, along with the minimum gold value.

    Contributors are compared as whole collections by digest and reported as a count.
    """
    fields = (*TEXT_FIELDS, *NUMBER_FIELDS)
    values = F.struct(*fields, "digest")
    stored = _with_contributor_digest(
        target, target_contributors, ["target_id"]
    ).select(*_TARGET_ROW_KEY, values.alias("stored"))
    candidates = _with_contributor_digest(gold, gold_contributors, LEDGER_KEY).select(
        *TARGET_KEY, values.alias("gold")
    )

    def build_drift(field: str, texts: list[Column], numbers: list[Column]) -> Column:
        columns = [
            *(text.cast("string") for text in texts),
            *(number.cast("double") for number in numbers),
        ]
        names = ("stored_text", "gold_text", "stored_number", "gold_number")
        return F.struct(
            F.lit(field).alias("field"), *alias_columns(dict(zip(names, columns)))
        )

    nulls = [null("string")] * 2
    drift_exprs = []
    for field in fields:
        compared_field = "digest" if field == "contributors" else field
        has_match = F.bool_or(
            F.col("stored")[compared_field].eqNullSafe(F.col("gold")[compared_field])
        )
        min_values = [F.min(F.col(side)[field]) for side in ("stored", "gold")]
        drift_exprs.append(
            F.when(
                ~has_match,
                (
                    build_drift(field, min_values, nulls)
                    if field in TEXT_FIELDS
                    else build_drift(field, nulls, min_values)
                ),
            )
        )
    drift_array = F.when(
        F.count("gold") == 0, F.array(build_drift(NO_GOLD, nulls, nulls))
    ).otherwise(F.array(*drift_exprs))
    drift_by_row = (
        stored.join(candidates, TARGET_KEY, "left")
        .groupBy(*_TARGET_ROW_KEY)
        .agg(drift_array.alias("found"))
    )
    mismatches = drift_by_row.select(*_TARGET_ROW_KEY, F.inline_outer("found")).where(
        F.col("field").isNotNull()
    )
    return mismatches.select(
        "target_id", "field", *mismatches.drop("target_id", "field").columns
    )


def _with_contributor_digest(
    recordings: DataFrame, contributors: DataFrame, keys: list[str]
) -> DataFrame:
    digests = contributors.groupBy(*keys).agg(
        F.count("*").alias("contributors"),
        rows_digest(*CONTRIBUTOR_KEY).alias("digest"),
    )
    return join_lookup(recordings, digests, keys).fillna(0, ["contributors"])
