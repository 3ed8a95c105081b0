"""Test toxicity classification on held-out documents and threshold calibration. The toxic terms are synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from claimlake.llm.common.texts import Texts
from claimlake.llm.convnet import ConvNet, hashed_words, train
from claimlake.llm.toxicity import SampleLimits, calibrate_thresholds, screen_toxicity
from tests.llm.corpora import index_by_id, documents, edge_case_texts, prose
from tests.support.tables import make_df, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_classifies_unlabelled_documents_using_full_text(spark):
    texts = {
        n: f"{prose(n, 30)} {['Blorf!', 'snarg', '', '', '', ''][n % 6]} {prose(-n, n % 9)}"
        for n in range(600)
    }
    texts |= edge_case_texts() | {1000: f"{prose(1, 50_000)} blorf"}
    labels = [(n, int(n % 6 < 2)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (2, None),
        (3, 7),
        (9999, 1),
    ]
    docs_df = documents(spark, texts).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 0, "xx")
    )
    actual = index_by_id(
        screen_toxicity(
            docs_df, make_df(spark, LABELS_SCHEMA, labels), SampleLimits(documents=150)
        )
    )
    assert actual.keys() == texts.keys() and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )
    assert {doc_id for doc_id, row in actual.items() if row["rejected"]} == {
        n for n in range(600) if n % 6 < 2
    } | {1000}


def test_wide_conv_filters_learn_word_order():
    texts = [
        f"{prose(n, 6)} {'you rotten' if n % 2 else 'rotten you'} {prose(-n, 6)}"
        for n in range(500)
    ]
    buckets, bounds = hashed_words(Texts.of(pa.array(texts)))
    labels = np.arange(500) % 2
    scores = ConvNet(
        *train(np.split(buckets, bounds[1:-1])[:400], labels[:400])
    ).scores(buckets, bounds)
    assert ((scores >= 0.7) == labels)[400:].mean() >= 0.95


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {"shy": (0.1, 0.405), "loud": (0.855, 1.0), None: (0.2, 0.9)}
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 20 + [("rare", 0.1, 1)]
    thresholds_df = calibrate_thresholds(
        make_df(spark, "lang string, score double, toxic int", rows)
    )
    assert to_sorted_tuples(thresholds_df) == [
        (None, 0.7),
        ("loud", 0.86),
        ("shy", 0.4),
    ]


def test_rejects_no_documents_without_labels(spark):
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    assert to_sorted_tuples(
        screen_toxicity(documents(spark, {1: "blorf"}), empty_labels_df),
        "score",
        "rejected",
    ) == [(0.5, False)]
    assert screen_toxicity(documents(spark, {}), empty_labels_df).count() == 0
