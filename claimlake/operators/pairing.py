"""Two equivalent strategies for comparing new and legacy rows that share a join key.

Both take legacy rows and new rows that each represent ``weight`` rows. Both produce a tally: rows of
additive counts keyed by message id and ISRC. It has ``common_rows``, ``only_new``, ``only_legacy``,
``equal_<column>`` for each compared column, and one column per difference family, named by its code.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.logic import (
    any_of,
    first_matching_rule,
    alias_columns,
    null,
    total,
)
from claimlake.operators.families import COMPARED_COLUMNS, JOIN_KEY, DifferenceFamily
from claimlake.operators.joins import join_in_blocks, keep_matching, union_by_name
from claimlake.workspace import checkpoint, run_with_metrics

DIFFERENCE_COLUMNS = [*JOIN_KEY, "column_name", "new_value", "legacy_value"]

_LEGACY_ALIASES = {column: f"legacy_{column}" for column in COMPARED_COLUMNS}


@dataclass(frozen=True)
class ComparisonStrategy(ABC):
    """Base class for comparing the new and legacy rows of a set of keys and classifying differences by family."""

    new: DataFrame
    legacy: DataFrame
    families: Sequence[DifferenceFamily]

    @abstractmethod
    def tally(self) -> DataFrame:
        """Return the comparison counts for these keys."""

    @abstractmethod
    def differing_cells(self) -> DataFrame:
        """Return the differing cells with their ``family`` (null if unexplained); each row represents ``weight`` cells."""

    def first_unexplained(self, limit: int) -> DataFrame:
        """Return the first ``limit`` rows, in sorted order, of the differing cells that match no family."""
        return _get_first_unexplained_cells(self.differing_cells(), limit)


class PairwiseStrategy(ComparisonStrategy):
    """Strategy for keys with few rows: join the two sides and compare each pair."""

    def tally(self) -> DataFrame:
        """Return one row of counts for each matched pair and each unmatched row."""
        has_new = F.col("weight").isNotNull()
        has_legacy = F.col("legacy_rows").isNotNull()
        conditions = {"common_rows": has_legacy, "only_new": ~has_legacy}
        conditions |= {
            f"equal_{column}": has_legacy & _is_equal(column)
            for column in COMPARED_COLUMNS
        }
        conditions |= {
            family.code: self._family_of(family.column) == family.code
            for family in self.families
        }
        count_exprs = {
            name: F.when(has_new & condition, F.col("weight")).otherwise(0)
            for name, condition in conditions.items()
        }
        legacy = self.legacy.withColumnsRenamed(_LEGACY_ALIASES).withColumn(
            "legacy_rows", F.lit(1)
        )
        pairs_df = self.new.join(legacy, JOIN_KEY, "full")
        return pairs_df.select(
            *JOIN_KEY,
            (~has_new).cast("bigint").alias("only_legacy"),
            *alias_columns(count_exprs),
        )

    def differing_cells(self) -> DataFrame:
        """Return one row for each differing cell of each matched pair."""

        def build_cell_struct(column: str) -> Column:
            values = {
                "new_value": F.col(column),
                "legacy_value": F.col(_LEGACY_ALIASES[column]),
            }
            return F.struct(
                *alias_columns(
                    {
                        "column_name": F.lit(column),
                        **values,
                        "family": self._family_of(column),
                    }
                )
            )

        exploded_df = self.new.withColumn(
            "copy_no", F.explode(F.sequence(F.lit(1), "weight"))
        )
        pairs_df = exploded_df.join(
            self.legacy.withColumnsRenamed(_LEGACY_ALIASES), JOIN_KEY
        )
        cells_df = pairs_df.select(
            *JOIN_KEY,
            F.inline(F.array(*map(build_cell_struct, COMPARED_COLUMNS))),
            F.lit(1).cast("bigint").alias("weight"),
        )
        return cells_df.where(~F.col("new_value").eqNullSafe(F.col("legacy_value")))

    def _family_of(self, column: str) -> Column:
        new_value = F.col(column)
        legacy_value = F.col(_LEGACY_ALIASES[column])
        family_rules = {
            family.code: family.predicted(new_value) == family.observed(legacy_value)
            for family in self.families
            if family.column == column
        }
        return F.when(new_value != legacy_value, first_matching_rule(family_rules))


class _MatchCondition(NamedTuple):
    """Requires a pair to match on ``column`` under all ``families``, and also exactly if ``literally`` is set."""

    column: str
    literally: bool
    families: tuple[DifferenceFamily, ...]
    counted_as: str
    sign: int


class FrequencyStrategy(ComparisonStrategy):
    """Strategy for keys with any number of rows: count value frequencies on each side and multiply them."""

    def tally(self) -> DataFrame:
        """Return one row of counts per key without materializing pairs. A key's values are distributed across tasks."""
        conditions = list(self._agreements())
        match_keys_df = union_by_name(
            self.new.select(
                *JOIN_KEY,
                _build_match_keys(conditions, DifferenceFamily.predicted),
                F.col("weight").alias("new"),
            ),
            self.legacy.select(
                *JOIN_KEY,
                _build_match_keys(conditions, DifferenceFamily.observed),
                F.lit(1).alias("legacy"),
            ),
        )
        grouped = match_keys_df.dropna(subset="texts").groupBy(
            *JOIN_KEY, "agreement", "texts"
        )
        frequencies_df = grouped.agg(
            total("new").alias("new"), total("legacy").alias("legacy")
        )

        def sum_for_condition(index: int, amount: Column) -> Column:
            return total(F.when(F.col("agreement") == index, amount))

        new_count = sum_for_condition(0, F.col("new"))
        legacy_count = sum_for_condition(0, F.col("legacy"))
        count_exprs = {
            "common_rows": new_count * legacy_count,
            "only_new": F.when(legacy_count == 0, new_count).otherwise(0),
            "only_legacy": F.when(new_count == 0, legacy_count).otherwise(0),
        }
        for index, condition in enumerate(conditions):
            pair_count = sum_for_condition(index, F.col("new") * F.col("legacy"))
            count_exprs[condition.counted_as] = (
                count_exprs.get(condition.counted_as, 0) + condition.sign * pair_count
            )
        return frequencies_df.groupBy(*JOIN_KEY).agg(*alias_columns(count_exprs))

    def differing_cells(self) -> DataFrame:
        """Find the differing cells by joining each column's distinct values, so duplicates add no join cost."""
        return self._paired(*self._values())

    def first_unexplained(self, limit: int) -> DataFrame:
        """Join only the first new values, growing the batch until ``limit`` rows are found or no values remain."""
        (new, legacy), order_by, batch_size = (
            self._values(),
            DIFFERENCE_COLUMNS[:-1],
            limit,
        )
        while True:
            batch_df = (
                new.select(*order_by).distinct().orderBy(*order_by).limit(batch_size)
            )
            batch_df, batch_metrics = run_with_metrics(
                checkpoint, batch_df, rows=F.count("*")
            )
            cells_df = _get_first_unexplained_cells(
                self._paired(keep_matching(new, batch_df, order_by), legacy), limit
            )
            cells_df, cell_metrics = run_with_metrics(
                checkpoint, cells_df, rows=F.count("*")
            )
            if cell_metrics["rows"] == limit or batch_metrics["rows"] < batch_size:
                return cells_df
            batch_size *= 32

    def _agreements(self) -> Iterator[_MatchCondition]:
        """Yield match conditions. Family counts omit equal cells and earlier families' matches by inclusion-exclusion."""
        for column in COMPARED_COLUMNS:
            yield _MatchCondition(column, True, (), f"equal_{column}", 1)
        for index, family in enumerate(self.families):
            earlier_families = [
                other
                for other in self.families[:index]
                if other.column == family.column
            ]
            for subset_size in range(len(earlier_families) + 1):
                for subset in combinations(earlier_families, subset_size):
                    yield _MatchCondition(
                        family.column,
                        False,
                        (family, *subset),
                        family.code,
                        (-1) ** subset_size,
                    )
                    yield _MatchCondition(
                        family.column,
                        True,
                        (family, *subset),
                        family.code,
                        -((-1) ** subset_size),
                    )

    def _values(self) -> tuple[DataFrame, DataFrame]:
        """Return each side's distinct values per key and column, with their per-family transformations and frequency."""

        def count_values(
            df: DataFrame,
            side: str,
            transform: Callable[[DifferenceFamily, Column], Column],
            weight,
        ) -> DataFrame:
            def build_cell_struct(column: str) -> Column:
                family_values = [
                    (
                        transform(f, F.col(column))
                        if f.column == column
                        else null("string")
                    )
                    for f in self.families
                ]
                fields = {"column_name": F.lit(column), f"{side}_value": F.col(column)}
                return F.struct(
                    *alias_columns(
                        {
                            **fields,
                            f"{side}_views": F.array(*family_values).cast(
                                "array<string>"
                            ),
                        }
                    )
                )

            cells_df = df.select(
                *JOIN_KEY,
                F.inline(F.array(*map(build_cell_struct, COMPARED_COLUMNS))),
                weight.alias("rows"),
            )
            return checkpoint(
                cells_df.groupBy(*cells_df.columns[:-1]).agg(
                    F.sum("rows").alias(f"{side}_rows")
                )
            )

        new = count_values(self.new, "new", DifferenceFamily.predicted, F.col("weight"))
        return new, count_values(
            self.legacy, "legacy", DifferenceFamily.observed, F.lit(1)
        )

    def _paired(self, new: DataFrame, legacy: DataFrame) -> DataFrame:
        family_rules = {
            f.code: F.col("new_views")[i] == F.col("legacy_views")[i]
            for i, f in enumerate(self.families)
        }
        family = F.when(
            F.col("new_value") != F.col("legacy_value"),
            first_matching_rule(family_rules),
        )
        return (
            join_in_blocks(new, legacy, [*JOIN_KEY, "column_name"])
            .where(~F.col("new_value").eqNullSafe(F.col("legacy_value")))
            .select(
                *DIFFERENCE_COLUMNS,
                family.alias("family"),
                (F.col("new_rows") * F.col("legacy_rows")).alias("weight"),
            )
        )


def _get_first_unexplained_cells(cells_df: DataFrame, limit: int) -> DataFrame:
    return (
        cells_df.where(F.col("family").isNull())
        .drop("family")
        .orderBy(*DIFFERENCE_COLUMNS)
        .limit(limit)
    )


def _is_equal(column: str) -> Column:
    return F.col(column).eqNullSafe(F.col(_LEGACY_ALIASES[column]))


def _build_match_keys(
    conditions: Sequence[_MatchCondition],
    transform: Callable[[DifferenceFamily, Column], Column],
) -> Column:
    """Explode each row into one match key (``texts``) per condition; the key is null if no match is possible."""
    match_keys = []
    for condition in conditions:
        value = F.col(condition.column)
        family_values = [transform(family, value) for family in condition.families]
        is_unmatchable = any_of(
            [value.isNull() | family_value.isNull() for family_value in family_values]
        )
        match_keys.append(
            F.when(
                ~is_unmatchable,
                F.array(*([value] if condition.literally else []), *family_values),
            )
        )
    return F.posexplode(F.array(*match_keys)).alias("agreement", "texts")
