"""Find documents that contain an exact or approximate match of a benchmark item; see :mod:`claimlake.llm.cgk`.

The search runs map-side, so only matches are shuffled. The benchmark is broadcast in blocks of bounded
size, each of which requires one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.cgk import ItemIndex, estimate_repetitions
from claimlake.llm.common.inputs import prepare_texts
from claimlake.llm.common.texts import LOWER_CASE, Texts, iter_chunks
from claimlake.llm.common.workers import WorkerSingleton
from claimlake.operators.joins import union_by_name
from claimlake.operators.ordered import OrderedGroups, sum_preceding
from claimlake.sources.tables import empty_dataframe
from claimlake.workspace import run_with_metrics, spool

_LEAK_COLUMNS = ("doc_id", "item_id", "distance", "end")
_LEAK_SCHEMA = ", ".join(f"{name} long" for name in _LEAK_COLUMNS)
_NORMALIZATION_TABLE = LOWER_CASE.translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))


class SearchConfig(NamedTuple):
    """Maximum edit distance as a fraction of item bytes, target recall at that distance, and item bytes per pass."""

    edit_share: float = 0.1
    recall: float = 0.99
    block_bytes: int = 1 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` with the minimum edit ``distance`` and that match's ``end``.

    ``distance`` and ``end`` are measured in UTF-8 bytes. Matching ignores ASCII case and the type of whitespace.
    Exact matches are always found, and no match beyond the maximum distance is reported.

    Null or blank items never match, duplicate items are deduplicated, and items without an id are reported with a
    null ``item_id``. Distinct item texts that share an id produce separate rows.
    Null or empty documents never match, and long documents are not truncated. Documents are deduplicated by id and
    dropped if it is null. Other columns are ignored, and empty input returns no rows.
    """
    return _search_benchmark(prepare_texts(docs), benchmark, config)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return every ``doc_id`` with a ``contaminated`` flag and the sorted ``item_ids`` found by :func:`find_leaks`."""
    texts = prepare_texts(docs)
    matches = (
        _search_benchmark(texts, benchmark, config)
        .groupBy("doc_id")
        .agg(F.collect_set("item_id").alias("items"))
    )
    return (
        texts.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
        )
    )


def with_fragments(benchmark: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Add rows, under the same item ids, for fragments that may remain in a corpus after line-level deduplication.

    A fragment is any single line, or the first and last lines joined, that is at least ``min_bytes`` long.
    """
    lines = F.split("text", "\n")
    first_and_last = F.when(
        F.size(lines) > 2,
        F.concat_ws("\n", F.element_at(lines, 1), F.element_at(lines, -1)),
    )
    fragments = F.filter(
        F.array_append(lines, first_and_last),
        lambda fragment: F.octet_length(fragment) >= min_bytes,
    )
    return benchmark.select(
        "item_id", F.explode(F.array_append(fragments, F.col("text"))).alias("text")
    )


def _search_benchmark(
    texts: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    block_matches = (
        _search_block(texts, block, config)
        for block in _blocks(benchmark, config.block_bytes)
    )
    return union_by_name(
        empty_dataframe(texts.sparkSession, _LEAK_SCHEMA), *block_matches
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items as Arrow tables that exceed ``block_bytes`` by less than one item."""
    text = F.btrim(F.col("text").cast("string"), F.lit(" \t\n\v\f\r"))
    items = (
        benchmark.select(F.col("item_id").cast("long"), text.alias("text"))
        .where(F.col("text") != "")
        .distinct()
    )
    items, metrics = run_with_metrics(spool, items, size=F.sum(F.octet_length("text")))
    total_bytes = metrics["size"] or 0
    if total_bytes > block_bytes:
        ordered = OrderedGroups.of(items, [], ["item_id", "text"])
        items = spool(ordered.scan(before=sum_preceding(F.octet_length("text"))).rows())
    else:
        items = items.withColumn("before", F.lit(0))
    for start in range(0, total_bytes, block_bytes):
        if block := items.where(
            F.col("before").between(start, start + block_bytes - 1)
        ).toArrow():
            yield block.sort_by("text")


def _search_block(texts: DataFrame, block: pa.Table, config: SearchConfig) -> DataFrame:
    spark = texts.sparkSession
    items = [
        text.encode().translate(_NORMALIZATION_TABLE)
        for text in block["text"].to_pylist()
    ]
    repetitions = estimate_repetitions(items, config.edit_share, config.recall)
    index = WorkerSingleton(spark, ItemIndex, items, config.edit_share, repetitions)
    item_ids = spark.sparkContext.broadcast(block["item_id"].to_pylist())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            if matches := index().search(
                Texts.of(chunk["text"]).translated(_NORMALIZATION_TABLE)
            ):
                row_indices, item_indices, distances, ends = zip(*matches)
                matched_ids = pa.array(
                    [item_ids.value[i] for i in item_indices], pa.int64()
                )
                yield pa.record_batch(
                    [
                        chunk["doc_id"].take(list(row_indices)),
                        matched_ids,
                        list(distances),
                        list(ends),
                    ],
                    _LEAK_COLUMNS,
                )

    leaks = spool(texts.mapInArrow(search_partition, _LEAK_SCHEMA))
    index.release()
    return leaks
