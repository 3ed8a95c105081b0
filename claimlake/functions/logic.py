"""Building blocks for rule lists and array expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the code of the first rule whose condition is true, or null if none match."""
    return F.coalesce(
        *(F.when(condition, code) for code, condition in rules.items()), null("string")
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def null(data_type: str) -> Column:
    """Return a null literal of the given type."""
    return F.lit(None).cast(data_type)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth for long lists."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown through ``expr`` so that downstream filters don't recompute it."""
    return F.explode(F.array(expr))
