"""Compare gold with the legacy system's output, cell by cell.

Rows are matched on message id and ISRC, and duplicate keys match many-to-many. Nearly all keys use a
regular join. The few hot keys, whose pairs could outnumber all other rows, are counted separately
without materializing their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.logic import first_matching_rule, alias_columns, total
from claimlake.functions.text import empty_as_null
from claimlake.operators.families import (
    COMPARED_COLUMNS,
    FAMILIES,
    JOIN_KEY,
    DifferenceFamily,
)
from claimlake.operators.gate import LABEL_KEY
from claimlake.operators.joins import join_lookup, union_by_name
from claimlake.operators.pairing import (
    DIFFERENCE_COLUMNS,
    FrequencyStrategy,
    ComparisonStrategy,
    PairwiseStrategy,
)
from claimlake.operators.sizing import HotKeys, group_limit
from claimlake.workspace import checkpoint, run_concurrently

TOTAL_COLUMNS = (
    "common_rows",
    "only_new",
    "only_legacy",
    "cells",
    "equal_cells",
    "explained_cells",
    "unexplained_cells",
)

EQUAL = "EQUAL"
UNEXPLAINED = "UNEXPLAINED"
ONLY_NEW = "ONLY_NEW"
ONLY_LEGACY = "ONLY_LEGACY"

# Keys with more rows than this across both sides skip the pairwise join. Affects performance only, not results.
MAX_JOINED_ROWS = 64


def prepare_legacy_side(legacy: DataFrame) -> DataFrame:
    """Select the legacy key and compared columns, converting empty strings to null."""
    return legacy.select(
        *(
            empty_as_null(F.col(column)).alias(column)
            for column in (*JOIN_KEY, *COMPARED_COLUMNS)
        )
    )


def prepare_new_side(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Cast gold's compared columns to strings and add ``weight``, the number of sources each row represents.

    A source is a silver row with the same file and ``resource_ref``; usually there is exactly one.
    ``passed_over_date`` is the source's creation date if its release date is used as the reference date.
    """
    string_columns = [F.col(column).cast("string") for column in COMPARED_COLUMNS]
    df = gold.select(
        *LABEL_KEY,
        *JOIN_KEY,
        *string_columns,
        "passed_over_date",
        F.lit(1).cast("bigint").alias("weight"),
    )
    if duplicate_keys := HotKeys(silver, LABEL_KEY, limit=1):
        df = union_by_name(
            duplicate_keys.drop(df),
            _weight_by_source_count(
                duplicate_keys.keep(df), duplicate_keys.keep(silver)
            ),
        )
    return checkpoint(df.drop(*LABEL_KEY))


def _weight_by_source_count(df: DataFrame, silver: DataFrame) -> DataFrame:
    """Weight rows that have multiple sources, returning one row per ``passed_over_date`` instead of per source.

    All of a row's sources are first counted under a null date. Those whose release date matches its
    reference date are then subtracted and counted under their creation date instead.
    """
    group_columns = [*LABEL_KEY, *JOIN_KEY, *COMPARED_COLUMNS]
    date_columns = [
        F.col("release_date").alias("reference_date"),
        F.col("creation_date").alias("passed_over_date"),
    ]
    df, source_counts_df = run_concurrently(
        df.sparkSession,
        lambda: checkpoint(
            df.groupBy(*group_columns).agg(F.count("*").alias("copies"))
        ),
        lambda: checkpoint(
            silver.groupBy(*LABEL_KEY, *date_columns).agg(F.count("*").alias("sources"))
        ),
    )
    undated_df = join_lookup(
        df,
        source_counts_df.groupBy(*LABEL_KEY).agg(F.sum("sources").alias("sources")),
        LABEL_KEY,
        "inner",
    )
    dated_df = join_lookup(
        df, source_counts_df, [*LABEL_KEY, "reference_date"], "inner"
    )
    deductions_df = dated_df.select(
        *group_columns, "copies", (-F.col("sources")).alias("sources")
    )
    return (
        union_by_name(undated_df, deductions_df, dated_df)
        .groupBy(*group_columns, "passed_over_date")
        .agg(F.sum(F.col("copies") * F.col("sources")).alias("weight"))
        .where(F.col("weight") > 0)
    )


class ParityComparison:
    """Compares the outputs of :func:`prepare_new_side` and :func:`prepare_legacy_side`. New rows must have non-null keys."""

    def __init__(
        self,
        new: DataFrame,
        legacy: DataFrame,
        families: Sequence[DifferenceFamily] = FAMILIES,
    ):
        self.new = new
        self.legacy = legacy
        self.families = families

    @cached_property
    def _pairings(self) -> list[ComparisonStrategy]:
        keys_df = union_by_name(
            self.new.select(*JOIN_KEY, "weight"),
            self.legacy.select(*JOIN_KEY, F.lit(1).alias("weight")),
        )
        hot_keys = HotKeys(
            keys_df,
            JOIN_KEY,
            min(MAX_JOINED_ROWS, group_limit(keys_df)),
            weight="weight",
        )
        strategies: list[ComparisonStrategy] = [
            PairwiseStrategy(
                hot_keys.drop(self.new), hot_keys.drop(self.legacy), self.families
            )
        ]
        if hot_keys:
            strategies.append(
                FrequencyStrategy(
                    hot_keys.keep(self.new), hot_keys.keep(self.legacy), self.families
                )
            )
        return strategies

    def tally(self) -> DataFrame:
        """Return rows of counts, keyed by ``message_id`` and ``isrc``, that sum to the comparison totals."""
        cell_count = F.col("common_rows") * len(COMPARED_COLUMNS)
        equal_count = sum(F.col(f"equal_{column}") for column in COMPARED_COLUMNS)
        explained_count = sum(
            (F.col(family.code) for family in self.families), F.lit(0).cast("bigint")
        )
        count_exprs = {
            "equal_cells": equal_count,
            "explained_cells": explained_count,
            "unexplained_cells": cell_count - equal_count - explained_count,
        }
        return union_by_name(
            *(strategy.tally() for strategy in self._pairings)
        ).withColumns({"cells": cell_count, **count_exprs})

    def family_ranking(self, tally_df: DataFrame) -> DataFrame:
        """Count cells per column and verdict, with their share of matched pairs and each family's rank and description."""

        def build_verdict_struct(
            column: str,
            verdict: str,
            cell_count: Column,
            description: str | None = None,
        ) -> Column:
            fields = {"column_name": F.lit(column), "verdict": F.lit(verdict)}
            return F.struct(
                *alias_columns(
                    {
                        **fields,
                        "cells": cell_count,
                        "description": F.lit(description).cast("string"),
                    }
                )
            )

        pair_count = total("common_rows")
        verdicts = [
            build_verdict_struct(
                family.column, family.code, total(family.code), family.description
            )
            for family in self.families
        ]
        for column in COMPARED_COLUMNS:
            equal_count = total(f"equal_{column}")
            explained_count = sum(
                total(family.code)
                for family in self.families
                if family.column == column
            )
            verdicts += [
                build_verdict_struct(column, EQUAL, equal_count),
                build_verdict_struct(
                    column, UNEXPLAINED, pair_count - equal_count - explained_count
                ),
            ]
        is_family = F.col("description").isNotNull()
        rank = F.row_number().over(
            Window.partitionBy(is_family).orderBy(F.desc("cells"), "verdict")
        )
        return (
            tally_df.agg(
                pair_count.alias("pairs"), F.array(*verdicts).alias("verdicts")
            )
            .select("pairs", F.inline("verdicts"))
            .where(F.col("cells") > 0)
            .select(
                "column_name",
                "verdict",
                "cells",
                (F.col("cells") / F.col("pairs")).alias("cell_share"),
                F.when(is_family, rank).alias("family_rank"),
                "description",
            )
        )

    def differing_cells(self) -> DataFrame:
        """Return the differing cells with their ``family`` (null if unexplained); each row represents ``weight`` cells."""
        return union_by_name(
            *(strategy.differing_cells() for strategy in self._pairings)
        )

    def one_sided(self) -> DataFrame:
        """Return the keys present on only one ``side``, with their ``row_count``."""
        combined_df = union_by_name(
            self.new.select(*JOIN_KEY, F.col("weight").alias("new")),
            self.legacy.select(*JOIN_KEY, F.lit(1).alias("legacy")),
        )
        side = first_matching_rule(
            {ONLY_NEW: F.sum("legacy").isNull(), ONLY_LEGACY: F.sum("new").isNull()}
        )
        return (
            combined_df.groupBy(*JOIN_KEY)
            .agg(
                side.alias("side"),
                F.coalesce(F.sum("new"), F.sum("legacy")).alias("row_count"),
            )
            .where(F.col("side").isNotNull())
            .select("side", *JOIN_KEY, "row_count")
        )

    def unexplained_cells(self) -> DataFrame:
        """Return the differing cells that match no family."""
        return self.differing_cells().where(F.col("family").isNull()).drop("family")

    def unexplained(self) -> DataFrame:
        """Return all parity failures: unexplained cells, plus unmatched rows with ``column_name`` set to ``presence``."""
        return self._with_absences(self.unexplained_cells())

    def first_unexplained(self, limit: int) -> DataFrame:
        """Return the first ``limit`` sorted rows of :meth:`unexplained` without materializing all pairs of a hot key."""
        cells_df = union_by_name(
            *(strategy.first_unexplained(limit) for strategy in self._pairings)
        )
        return self._with_absences(cells_df).orderBy(*DIFFERENCE_COLUMNS).limit(limit)

    def _with_absences(self, cells_df: DataFrame) -> DataFrame:
        unmatched_df = self.one_sided().select(
            *JOIN_KEY, F.lit("presence"), "side", F.lit(""), "row_count"
        )
        return cells_df.select(*DIFFERENCE_COLUMNS, "weight").union(unmatched_df)


def has_failures() -> Column:
    """Return a condition that is true if a tally row, or a sum of them, has unexplained cells or unmatched rows."""
    return (F.col("unexplained_cells") + F.col("only_new") + F.col("only_legacy")) > 0


def summarize_parity(tally_df: DataFrame) -> DataFrame:
    """Aggregate the tally into one summary row; ``ok`` is true if every difference is explained."""
    return tally_df.agg(
        *(total(name).alias(name) for name in TOTAL_COLUMNS)
    ).withColumn("ok", ~has_failures())
