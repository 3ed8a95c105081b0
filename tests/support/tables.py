"""Helpers for building small test tables as DataFrames or Parquet files and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from claimlake.plain_sql import SqlStatementCatalog
from claimlake.sources.extract import TABLE_SCHEMAS

STATEMENTS = SqlStatementCatalog()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return a timestamp offset from midnight UTC on 2025-03-07, shortly before a North American DST transition."""
    return datetime(2025, 3, 7, tzinfo=timezone.utc) + timedelta(**offset)


def arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns become null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, ddl.split(","))
        ]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(ddl, rows))


def write_extract(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write a Parquet extract with the given rows and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(ddl, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_reference_sql(
    folder: str, statement_name: str, statements: SqlStatementCatalog = STATEMENTS
) -> pa.Table:
    """Run the named reference SQL statement against an extract in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        return pa.table(conn.sql(statements[statement_name]))


def to_dicts(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in to_dicts(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | pa.Table | Iterable[dict]
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicate counts, ignoring row order."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert (
            actual.schema.simpleString()
            == from_arrow_schema(expected.schema).simpleString()
        )
    actual_counts, expected_counts = (
        Counter(
            tuple(
                (name, _normalize_value(value)) for name, value in sorted(row.items())
            )
            for row in to_dicts(rows)
        )
        for rows in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (len(unexpected), len(missing)) == (
        0,
        0,
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def data_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each non-hidden file under the folder to its modification time, so tests can detect writes."""
    files = (
        path
        for path in Path(str(folder).removeprefix("file:")).rglob("[!._]*")
        if path.is_file()
    )
    return {path: path.stat().st_mtime_ns for path in files}
