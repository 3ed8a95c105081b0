"""Score documents for toxicity with a convolutional classifier and reject them using per-language thresholds.

The classifier is trained on a bounded sample of labelled documents. Each full text is then scored map-side,
using only its words. Thresholds are calibrated on all labelled documents held out from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.common.arrays import gram_hashes, list_column, mix64
from claimlake.llm.common.inputs import prepare_texts
from claimlake.llm.common.texts import Texts, iter_chunks
from claimlake.llm.common.workers import WorkerSingleton
from claimlake.llm.convnet import ConvNet, Weights, hashed_words, train
from claimlake.operators.joins import first_per_key, join_lookup, union_by_name
from claimlake.workspace import spool

DEFAULT_THRESHOLD = 0.7

_THRESHOLD_STEPS = 100
_CALIBRATION_ONE_IN = 8


class SampleLimits(NamedTuple):
    """Per-label limits on the training sample: the maximum number of documents and bytes of text."""

    documents: int = 5000
    text_bytes: int = 16 << 20


def screen_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` (0 to 1), the language's ``threshold`` and ``rejected`` (score >= threshold).

    ``labels`` has columns ``doc_id`` and ``toxic``. Labels other than 0 and 1 are ignored, and a document with both
    is treated as toxic. Unless both classes have examples, every score is 0.5 and nothing is rejected.

    A null or empty text is scored as having no words, and long texts are not truncated. A null or missing
    ``lang`` is treated as a separate language. Rows with a null ``doc_id`` are dropped, rows are deduplicated by
    ``doc_id``, and other columns are ignored.
    """
    has_language = "lang" in map(str.lower, docs.columns)
    texts = prepare_texts(
        docs if has_language else docs.withColumn("lang", F.lit(None).cast("string")),
        "lang",
    )
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).where(F.col("toxic").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    train_labels = F.broadcast(spool(_training_sample(texts, labels, limits)))
    scored = spool(_score_texts(texts, _fit(texts.join(train_labels, "doc_id"))))
    thresholds = calibrate_thresholds(
        scored.join(labels, "doc_id").join(train_labels, "doc_id", "left_anti")
    )
    with_thresholds = join_lookup(scored, thresholds, ["lang"]).fillna(
        DEFAULT_THRESHOLD, "threshold"
    )
    return with_thresholds.withColumn("rejected", F.col("score") >= F.col("threshold"))


def calibrate_thresholds(scored: DataFrame, min_examples: int = 20) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 per ``lang``, in steps of 0.01, given ``score`` and ``toxic``.

    Ties are broken by distance from the default threshold. Languages with fewer than
    ``min_examples`` of either label are omitted.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = scored.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    toxic_count = F.sum("toxic").over(lang_window)
    total_count = F.sum("all").over(lang_window)
    # All thresholds above the next lower non-empty bin, up to this bin, reject the same documents.
    min_step = F.lead("step", default=-1).over(desc_window) + 1
    nearest_step = F.greatest(
        min_step, F.least("step", F.lit(round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)))
    )
    candidates = histogram.select(
        "lang",
        (nearest_step / _THRESHOLD_STEPS).alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("all").over(desc_window) + toxic_count)
        ).alias("f1"),
        F.least(toxic_count, total_count - toxic_count).alias("examples"),
    )
    sort_keys = [
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    ]
    return first_per_key(
        candidates.where(F.col("examples") >= min_examples), ["lang"], sort_keys
    ).select("lang", "threshold")


def _training_sample(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample ``doc_id`` and ``toxic`` in hash order, always holding out a fraction for threshold calibration."""
    eligible_labels = labels.where(F.pmod(F.hash("doc_id"), _CALIBRATION_ONE_IN) != 0)
    doc_sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(
        eligible_labels, "doc_id"
    )
    doc_sizes = spool(doc_sizes.where(F.col("size") <= limits.text_bytes))
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sampled = union_by_name(
        *(
            doc_sizes.where(F.col("toxic") == label)
            .orderBy(*sort_keys)
            .limit(limits.documents)
            for label in (0, 1)
        )
    )
    running_totals = sampled.withColumn(
        "total", F.sum("size").over(Window.partitionBy("toxic").orderBy(*sort_keys))
    )
    return running_totals.where(F.col("total") <= limits.text_bytes).select(
        "doc_id", "toxic"
    )


def _fit(examples: DataFrame) -> Weights:
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            buckets, bounds = hashed_words(Texts.of(chunk["text"]))
            yield chunk.drop_columns("text").append_column(
                "buckets", list_column(2 * bounds, buckets.ravel())
            )

    schema = "doc_id long, toxic int, buckets array<int>"
    table = (
        examples.select("doc_id", "toxic", "text")
        .mapInArrow(hash_words, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    # Deduplicate by label and MinHash: many copies of one text would make all its words look predictive.
    unique_examples = {}
    for label, row in zip(table["toxic"].to_pylist(), table["buckets"]):
        word_buckets = row.values.to_numpy().reshape(-1, 2)
        shingle_hashes = gram_hashes(mix64(word_buckets[:, 0].astype(np.uint64)), 4)
        unique_examples.setdefault(
            (
                label,
                shingle_hashes.min() if len(shingle_hashes) else word_buckets.tobytes(),
            ),
            word_buckets,
        )
    return train(
        list(unique_examples.values()),
        np.array([label for label, _ in unique_examples], np.int64),
    )


def _score_texts(texts: DataFrame, weights: Weights) -> DataFrame:
    model = WorkerSingleton(texts.sparkSession, ConvNet, *weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            scores = model().scores(*hashed_words(Texts.of(chunk["text"])))
            yield chunk.drop_columns("text").append_column("score", pa.array(scores))

    inputs = texts.select("doc_id", F.col("lang").cast("string"), "text")
    return inputs.mapInArrow(score_batches, "doc_id long, lang string, score double")
