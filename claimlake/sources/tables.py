"""Parquet table abstractions and their write strategies.

All writes are native Spark appends or partition overwrites; a table's directory is never cleared
as a whole. Migrating to a transactional table format would only require changes to this module.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime, timezone
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from claimlake.sources import folders
from claimlake.sources.folders import escape_glob
from claimlake.workspace import checkpoint, run_with_metrics

MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


class Table:
    """A directory of Parquet files with a fixed schema. A table that was never written reads as empty.

    ``inherited`` rows are unioned in on read as if they were already stored. This lets a stage run on
    top of an extract without copying or modifying it. Replacing them only hides them from this instance.
    """

    partition_column: str | None = None
    writes_one_partition = False
    rebalances = True
    # A row group is the smallest unit that can be assigned to a read task.
    row_group_bytes = 16 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        inherited: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self._ddl = ddl
        self._inherited = inherited

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        folders.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table as of this call; later appends are not visible in the result."""
        return self._with_inherited(self.stored())

    def stored(self) -> DataFrame:
        """Like :meth:`read`, but without the inherited rows."""
        if not folders.is_non_empty_folder(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self._ddl)
            .parquet(escape_glob(self.path))
            .selectExpr(*self.schema.names)
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        return self._write(df, "append")["rows"]

    def _with_inherited(self, stored: DataFrame) -> DataFrame:
        if self._inherited is None:
            return stored
        return stored.unionByName(self._inherited, allowMissingColumns=True).select(
            *stored.columns
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to the table schema. Null or missing timestamps default to the write time."""
        input_columns = set(df.columns)
        select_exprs = []
        for field in self.schema:
            expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
            if isinstance(field.dataType, TimestampType):
                expr = (
                    f"coalesce({expr}, now())"
                    if field.name in input_columns
                    else "now()"
                )
            select_exprs.append(f"{expr} AS {field.name}")
        return df.selectExpr(*select_exprs)

    def _write(self, df: DataFrame, mode: str) -> dict:
        """Write ``df`` and return the row count and, for multi-partition overwrites, the partitions written.

        Rebalancing avoids small files and splits skewed partitions across tasks. A dynamic overwrite
        replaces only the partitions that receive rows, after all of them have been written.
        """
        rebalance_columns = (
            [self.partition_column]
            if self.partition_column and not self.writes_one_partition
            else []
        )

        def save(output_df: DataFrame) -> None:
            writer = output_df.write.mode(mode).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer = writer.option("parquet.block.size", self.row_group_bytes)
            writer.parquet(self.path, partitionBy=self.partition_column)

        partition_metrics = (
            {"partitions": F.collect_set(*rebalance_columns)}
            if rebalance_columns and mode == "overwrite"
            else {}
        )
        conformed = self._conform(df)
        prepared = (
            conformed.hint("rebalance", *rebalance_columns)
            if self.rebalances
            else conformed
        )
        return run_with_metrics(save, prepared, rows=F.count("*"), **partition_metrics)[
            1
        ]

    def _empty_partition(self, value: str) -> None:
        """Truncate a partition with a static overwrite, since a dynamic overwrite skips partitions with no new rows."""
        reader = self.spark.read.schema(self._ddl).option(
            "partitionOverwriteMode", "static"
        )
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({self.partition_column} = :value) SELECT * FROM {{nothing}}",
            args={"value": value},
            table=reader.parquet(escape_glob(self.path)),
            nothing=empty_dataframe(self.spark, self.schema).drop(
                self.partition_column
            ),
        )


class LoadOutputTable(Table):
    """A table that loads append to. Skips rebalancing because the load's joins already distribute rows evenly."""

    rebalances = False


class SnapshotTable(Table):
    """A full-refresh table. It uses a single partition, so the old rows remain until the new ones are written."""

    partition_column = "snapshot"
    writes_one_partition = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        inherited: DataFrame | None = None,
    ):
        super().__init__(spark, path, f"{ddl}, snapshot string", inherited)

    def read(self) -> DataFrame:
        return super().read().drop("snapshot")

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        row_count = self._write(
            df.withColumn("snapshot", F.lit("current")), "overwrite"
        )["rows"]
        if not row_count and folders.exists(
            self.spark, f"{self.path}/snapshot=current"
        ):
            self._empty_partition("current")
        self._inherited = None
        return row_count


class LotPartitionedTable(Table):
    """A table partitioned by lot, the unit of processing and reprocessing."""

    partition_column = "lot"

    def read_lots(self, lots: Collection[str]) -> DataFrame:
        """Read the given lots, using partition pruning to skip the rest."""
        return self.read().where(F.col("lot").isin(*lots))

    def covering(self, lots: Collection[str]) -> DataFrame:
        """Return a superset of the rows for the files indexed under ``lots``.

        Stored rows are always partitioned by their file's lot. Inherited rows have no such guarantee,
        so all of them are included.
        """
        return self._with_inherited(self.stored().where(F.col("lot").isin(*lots)))

    def stored_lots(self) -> set[str]:
        """Return the lots that have a partition directory."""
        names = folders.list_folder_names(self.spark, f"{escape_glob(self.path)}/lot=*")
        return {unquote(name.removeprefix("lot=")) for name in names}

    def replace_lots(self, df: DataFrame, lots: Collection[str]) -> int:
        """Overwrite only the partitions for ``lots`` with ``df`` and return the number of rows written.

        A row from any other lot fails the write before anything is replaced.
        """
        if not lots and df.isEmpty():
            return 0
        lot = F.col("lot")
        unexpected_lot_error = F.raise_error(
            F.format_string("lot %s is not among the lots being replaced", lot)
        )
        return self._replace(
            df.withColumn(
                "lot", F.when(lot.isin(*lots), lot).otherwise(unexpected_lot_error)
            ),
            lots,
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table with ``df``, partition by partition, and return the number of rows written."""
        return self._replace(df, None)

    def _replace(self, df: DataFrame, lots: Collection[str] | None) -> int:
        stale_lots = {lot for lot in self.stored_lots() if lots is None or lot in lots}
        metrics = self._write(df, "overwrite")
        for lot in sorted(stale_lots.difference(metrics["partitions"])):
            self._empty_partition(lot)
        if self._inherited is not None:
            self._inherited = (
                None
                if lots is None
                else self._inherited.where(~F.col("lot").isin(*lots))
            )
        return metrics["rows"]


class ArchiveTable(LotPartitionedTable):
    """A table of raw files. They compress well but parse slowly, so small row groups split a lot across tasks."""

    row_group_bytes = 2 << 20


class BatchTable(Table):
    """A streaming sink table. Each micro-batch overwrites its own partition, so replays are idempotent."""

    partition_column = "batch_id"
    writes_one_partition = True

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        super().__init__(spark, path, f"{ddl}, batch_id bigint")

    def write_batch(self, df: DataFrame, batch_id: int) -> int:
        """Write one micro-batch and return the number of rows written."""
        return self._write(df.withColumn("batch_id", F.lit(batch_id)), "overwrite")[
            "rows"
        ]

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given micro-batch."""
        return self.read().where(F.col("batch_id") == batch_id).drop("batch_id")

    def read_before(self, batch_id: int) -> DataFrame:
        """Read all earlier micro-batches, excluding any output from a failed attempt at ``batch_id``."""
        return self.read().where(F.col("batch_id") < batch_id).drop("batch_id")


class KeyedTable(Table):
    """A table with one row per key, partitioned by the UTC date on which the key was first stored.

    Most updates affect recent keys, so a merge reads only the key columns of older partitions and
    rewrites a few recent ones. A key never changes partition, so retrying a merge cannot duplicate it.
    """

    partition_column = "first_stored"

    def __init__(self, spark: SparkSession, path: str, ddl: str, keys: Sequence[str]):
        super().__init__(spark, path, f"{ddl}, first_stored date")
        self.keys = list(keys)

    def read(self) -> DataFrame:
        return super().read().drop("first_stored")

    def merge(
        self, df: DataFrame, merge_fn: MergeFunction, today: date | None = None
    ) -> None:
        """Merge ``df`` using ``merge_fn(stored, updates, keys)``, which must return one row per key in either input.

        An interrupted merge must be retried. Any incomplete partition swap is finished first.
        """
        folders.finish_partition_swaps(self.spark, self.path)
        stored = self.stored()
        today = today or datetime.now(timezone.utc).date()
        updates = df.join(stored.select(*self.keys, "first_stored"), self.keys, "left")
        updates = updates.withColumn(
            "first_stored", F.coalesce("first_stored", F.lit(today))
        )
        updates, metrics = run_with_metrics(
            checkpoint, updates, days=F.collect_set("first_stored")
        )
        if metrics["days"]:
            affected_partitions = stored.where(
                F.col("first_stored").isin(metrics["days"])
            )
            self._write(
                merge_fn(affected_partitions, updates, [*self.keys, "first_stored"]),
                "overwrite",
            )

    def upsert(self, df: DataFrame, today: date | None = None) -> None:
        """Insert the rows of ``df``, replacing stored rows with the same key."""
        self.merge(
            df,
            lambda stored, updates, keys: stored.join(
                updates, keys, "left_anti"
            ).unionByName(updates),
            today,
        )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
