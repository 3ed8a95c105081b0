"""Running totals and previous/next non-null values within ordered groups of any size.

A window function processes each group in a single task, so group sizes are checked first. If the
largest group is too big, the rows are range-partitioned into evenly sized slices, the windows run
per slice, and values that carry over between slices are joined in from a small broadcast table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.operators.joins import join_lookup
from claimlake.operators.sizing import group_limit, has_hot_key
from claimlake.workspace import checkpoint, run_with_metrics

_ROW = "_row"
_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over the preceding or following rows of a group, excluding the current row."""

    value: Column
    is_total: bool
    looks_back: bool

    def over(
        self, partition_by: Sequence[str], order_by: Sequence[str], value: Column
    ) -> Column:
        direction = F.asc if self.looks_back else F.desc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        agg_expr = F.sum(value) if self.is_total else F.last(value, ignorenulls=True)
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self, order_by: Sequence[str]) -> Column:
        if self.is_total:
            return F.sum(self.value)
        agg_fn = F.max_by if self.looks_back else F.min_by
        return agg_fn(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def combine(self, *partials_nearest_first: Column) -> Column:
        if self.is_total:
            return sum(
                F.coalesce(partial, F.lit(0)) for partial in partials_nearest_first
            )
        return F.coalesce(*partials_nearest_first)


def sum_preceding(amount: Column) -> RunningAggregate:
    """Sum ``amount`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(amount, is_total=True, looks_back=True)


def sum_following(amount: Column) -> RunningAggregate:
    """Sum ``amount`` over the following rows; 0 for the last row."""
    return RunningAggregate(amount, is_total=True, looks_back=False)


def previous_non_null(value: Column) -> RunningAggregate:
    """Take the nearest non-null ``value`` from the preceding rows."""
    return RunningAggregate(value, is_total=False, looks_back=True)


def next_non_null(value: Column) -> RunningAggregate:
    """Take the nearest non-null ``value`` from the following rows."""
    return RunningAggregate(value, is_total=False, looks_back=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by``: ascending, nulls first, ties in arbitrary order."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Build ordered groups from ``df``. If ``keys`` is empty, all rows form one group."""
        # The row id lets duplicate rows fall into different slices; the checkpoint keeps it stable.
        order_by = (*order_by, _ROW)
        indexed_df = df.withColumn(_ROW, F.monotonically_increasing_id())
        df, metrics = run_with_metrics(checkpoint, indexed_df, rows=F.count("*"))
        needs_slicing = not keys or (
            metrics["rows"] > group_limit(df) and has_hot_key(df, keys)
        )
        if needs_slicing:
            # Range boundaries are sampled, so checkpoint to keep them stable when the result is read twice.
            df = checkpoint(
                df.repartitionByRange(*keys, *order_by).withColumn(
                    _SLICE, F.spark_partition_id()
                )
            )
        return cls(df, tuple(keys), order_by, needs_slicing)

    def where(self, condition: Column) -> OrderedGroups:
        """Return the groups with their rows filtered by ``condition``."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Return the groups with a column added for each named running aggregate."""
        if not self._is_sliced:
            window_exprs = {
                name: aggregate.combine(
                    aggregate.over(self._keys, self._order, aggregate.value)
                )
                for name, aggregate in aggregates.items()
            }
            return replace(self, _rows=self._rows.withColumns(window_exprs))
        slice_keys = (*self._keys, _SLICE)
        window_exprs = {
            name: aggregate.combine(
                aggregate.over(slice_keys, self._order, aggregate.value),
                F.col("_carried")[name],
            )
            for name, aggregate in aggregates.items()
        }
        joined_df = join_lookup(
            self._rows, F.broadcast(self._carried(aggregates)), slice_keys
        )
        return replace(self, _rows=joined_df.withColumns(window_exprs).drop("_carried"))

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far, dropping the internal helper columns."""
        return self._rows.drop(_ROW, _SLICE)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute each slice's carry-over values for groups that span multiple slices.

        Only the first and last group of a slice can cross its boundaries, so the result has at most two
        rows per slice, regardless of data size.
        """
        partials_df = self._rows.groupBy(*self._keys, _SLICE).agg(
            *(
                aggregate.of_slice(self._order).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        carry_over = F.struct(
            *(
                aggregate.over(self._keys, [_SLICE], F.col(name)).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        slice_count = F.count("*").over(Window.partitionBy(*self._keys))
        return (
            partials_df.select(
                *self._keys,
                _SLICE,
                carry_over.alias("_carried"),
                slice_count.alias("_pieces"),
            )
            .where(F.col("_pieces") > 1)
            .drop("_pieces")
        )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 1 in ``copy_no``.

    Counts must be positive. Large counts are first split into chunks, which are distributed across tasks.
    """
    chunk_size = group_limit(df)
    is_single = F.col(count_column) == 1
    chunks_df = df.where(~is_single).withColumn(
        "_start", F.explode(F.sequence(F.lit(1), count_column, F.lit(chunk_size)))
    )
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks_df.columns
    )
    chunk_end = F.least(F.col("_start") + (chunk_size - 1), F.col(count_column))
    repeated_df = repartitioned_df.withColumn(
        "copy_no", F.explode(F.sequence("_start", chunk_end))
    ).drop("_start")
    return repeated_df.unionByName(
        df.where(is_single).withColumn("copy_no", F.lit(1))
    ).drop(count_column)
