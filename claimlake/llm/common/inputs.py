"""Read and prepare operator inputs, with consistent handling of null and duplicate ids."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.sources.folders import escape_glob
from claimlake.workspace import ensure_min_partitions


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table}.parquet")


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per non-null value of ``id_col``.

    Rows with a null id are dropped because no result could reference them. Among duplicates, the row that sorts
    last is kept, comparing ``text`` first. Only the ids are shuffled unless there are duplicates.
    """
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().agg(F.max("count")).first()[0] in (None, 1):
        return ensure_min_partitions(df)
    sort_cols = sorted(
        (name for name, dtype in df.dtypes if "map<" not in dtype),
        key=lambda name: name != "text",
    )
    row_number = F.row_number().over(
        Window.partitionBy(f"row.{id_col}").orderBy(
            *(F.col("row")[name].desc() for name in sort_cols)
        )
    )
    return (
        df.select(F.struct("*").alias("row"))
        .withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )


def prepare_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, then apply :func:`deduplicate_by_id`. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols),
        "doc_id",
    )


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read the bytes at ``path``, a local path or URI. Defaults to ``default_name`` in ``$TOKENIZER_DIR``."""
    path = path or f"{os.environ['TOKENIZER_DIR']}/{default_name}"
    if "://" not in path:
        return Path(path).read_bytes()
    return bytes(
        spark.read.format("binaryFile").load(escape_glob(path)).first()["content"]
    )
