"""CSV exports from external systems: UTF-8, comma-delimited, with a header, doubled quotes and quoted line breaks.

Multiline CSV is not splittable, so each file is read by a single task. Supply a large export as a folder
of many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.text import empty_as_null
from claimlake.sources import folders, schemas
from claimlake.sources.folders import escape_glob
from claimlake.sources.tables import empty_dataframe

# Names of the two exports in the inbox.
REGISTRY_EXPORT = "registry.csv"
LEGACY_EXPORT = "legacy.csv"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files, with nulls as empty fields."""
    df.write.csv(path, **_CSV_OPTIONS)


def read_legacy_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the legacy export as six string columns, with empty fields as null. Supports LF and CRLF line endings.

    Spark's line ending auto-detection would also convert CRLF to LF inside values. Rows are therefore split on LF,
    and if the header then ends in CR, one trailing CR is stripped from each row. Only in such files can a value in
    the last column lose a trailing CR that was part of the data.
    """
    options = {"multiLine": True, "lineSep": "\n", **_CSV_OPTIONS}
    df = spark.read.csv(escape_glob(path), schema=schemas.LEGACY_RECORDINGS, **options)
    header = spark.read.csv(
        escape_glob(path), schema=df.schema, **{**options, "header": False}
    ).first()
    if not (header and (header[-1] or "").endswith("\r")):
        return df
    first, *rest = df.columns
    is_blank_line = F.col(first).eqNullSafe("\r") & F.coalesce(*rest).isNull()
    return df.where(~is_blank_line).withColumn(
        rest[-1], empty_as_null(F.regexp_replace(rest[-1], r"\r\z", ""))
    )


def read_registry_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry export's ``isrc`` column, or return an empty DataFrame if the export or column is missing."""
    if folders.is_non_empty_folder(spark, path):
        export = spark.read.csv(
            escape_glob(path), multiLine=True, enforceSchema=False, **_CSV_OPTIONS
        )
        if "isrc" in export.columns:
            return export.select("isrc")
    return empty_dataframe(spark, schemas.REGISTRY)
