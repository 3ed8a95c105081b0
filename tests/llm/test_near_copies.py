"""Tests for near-duplicate detection of documents, lines and vectors, checked against all-pairs comparison."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimlake.llm import embedding_dedup, jaccard_join
from claimlake.llm.common.union_find import find_roots
from claimlake.llm.embedding_dedup import embedding_components, link_recall
from claimlake.llm.jaccard_join import cheapest_level, jaccard_components, jaccard_links
from claimlake.llm.line_dedup import remove_similar_lines
from claimlake.operators.sizing import BROADCAST_LIMIT_SETTING
from claimlake.workspace import session_settings, spool
from tests.llm.corpora import (
    index_by_id,
    documents,
    edge_case_texts,
    prose,
    perturb_text,
    reference_connected_components,
)
from tests.support.tables import make_df, to_sorted_tuples

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_union_find_merges_chains_and_cycles(spark):
    nodes = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(nodes, nodes[1:]), (50, 51), (51, 52), (52, 50), (50, 51), (60, 60)]
    roots_df = find_roots(make_df(spark, "a bigint, b bigint", edges), spool)
    assert to_sorted_tuples(roots_df) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
        (52, 50),
    ]


def make_shingled_corpus() -> tuple[dict, dict, list]:
    base_text, chain = prose(2, 100), [prose(3, 100)]
    for step in range(8):
        chain.append(perturb_text(chain[-1], 2, step))
    texts = (
        [perturb_text(base_text, 1 + n % 4, n) for n in range(60)]
        + chain
        + [chain[0].replace("ka", "KA"), chain[0].upper()]
    )
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "p q r s t u v",
        "p q r s t u",
        "one  TWO",
        "two one",
    ]
    texts += [f"{prose(4, 12)} {prose(1000 + n, n % 5)}" for n in range(600)]
    texts = edge_case_texts() | dict(enumerate(texts))
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        i: {
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, 1))
            if words
        }
        for i, words in words_by_doc.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    return (
        texts,
        shingles,
        [
            (a, b)
            for a, b, n in overlaps
            if n and 4 * n >= 3 * (len(shingles[a]) + len(shingles[b]) - n)
        ],
    )


@pytest.mark.parametrize("block_documents", [512, 16])
def test_jaccard_components_are_exact_regardless_of_block_size(
    spark, monkeypatch, block_documents
):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block_documents)
    texts, shingles, edges = make_shingled_corpus()
    roots = reference_connected_components(texts, edges)
    expected = {
        doc_id: {"n_shingles": len(shingles[doc_id]), "component_id": roots[doc_id]}
        for doc_id in texts
    }
    assert index_by_id(jaccard_components(documents(spark, texts))) == expected


def test_jaccard_join_returns_all_edges_between_distinct_shingle_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 64)
    texts, shingles, edges = make_shingled_corpus()
    min_id_by_set = {
        frozenset(shingles[doc_id]): doc_id
        for doc_id in sorted(shingles, reverse=True)
        if shingles[doc_id]
    }
    class_by_doc = {
        doc_id: min_id_by_set.get(frozenset(doc_shingles), doc_id)
        for doc_id, doc_shingles in shingles.items()
    }
    classes_df, edges_df = jaccard_links(documents(spark, texts))
    assert dict(to_sorted_tuples(classes_df, "doc_id", "class_id")) == class_by_doc
    assert to_sorted_tuples(edges_df, "a", "b") == [
        (a, b) for a, b in edges if (class_by_doc[a], class_by_doc[b]) == (a, b)
    ]


def test_prefix_extends_only_while_posting_lists_are_short():
    assert cheapest_level(np.array([2] * 2 + [10_000] * 98), 2) == 1
    assert cheapest_level(np.array([5] * 24 + [10_000] * 76), 20) == 5


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def test_line_dedup_keeps_one_line_per_component(spark, settings):
    base_text, chain = prose(2, 40), [prose(3, 40)]
    for step in range(8):
        chain.append(perturb_text(chain[-1], 1, step))
    texts = [
        f"{prose(100 + n, 12)}\n\n{perturb_text(base_text, n % 2 + 6 * (n % 5 == 4), n)}\nRead more"
        for n in range(30)
    ]
    texts += [
        *reversed(chain),
        "same\nsame\n \nsame",
        f"{prose(9, 30)}\r\n{prose(9, 30)}",
    ]
    texts += ["😀" * 30 + "é", "😀" * 20 + "é"]
    texts = edge_case_texts() | dict(enumerate(texts))
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    nonblank_lines = {
        (i, pos): line
        for i, lines in lines_by_doc.items()
        for pos, line in enumerate(lines)
        if line.encode().strip()
    }
    shingles = {
        key: {line[pos : pos + 8] for pos in range(max(len(line) - 7, 1))}
        for key, line in nonblank_lines.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    roots = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b, n in overlaps
            if 4 * n >= 3 * (len(shingles[a]) + len(shingles[b]) - n)
        ],
    )
    expected = {}
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for pos, line in enumerate(lines)
            if roots.get((doc_id, pos), (doc_id, pos)) == (doc_id, pos)
        ]
        num_nonblank = sum(key[0] == doc_id for key in nonblank_lines)
        expected[doc_id] = {
            "n_lines": num_nonblank,
            "n_removed": len(lines) - len(retained_lines),
            "text": "\n".join(retained_lines),
        }
    with session_settings(spark, settings):
        assert index_by_id(remove_similar_lines(documents(spark, texts))) == expected


def test_line_dedup_matches_at_threshold_but_not_below(spark):
    alphabet = [chr(code) for code in range(0x4E00, 0x4F00)]
    lines = [
        "".join(row) for row in np.random.default_rng(0).choice(alphabet, (600, 87))
    ]
    # Each line has 80 shingles. Its 67-character prefix has 60, exactly the threshold; the 66-character one has 59.
    texts = {
        n: f"{line}\n{line[: 67 if n < 500 else 66]}" for n, line in enumerate(lines)
    }
    actual = index_by_id(remove_similar_lines(documents(spark, texts)))
    assert sum(actual[n]["n_removed"] for n in range(500)) >= 0.98 * 500
    assert not any(actual[n]["n_removed"] for n in range(500, 600))


def embeddings(spark, vectors: dict):
    ids = [*vectors, *list(vectors)[:1], None]
    values = [*vectors.values(), *list(vectors.values())[:1], [1.0]]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(values, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(
        pa.table(columns | {"pivots": columns["vec_id"], "copies": columns["vec_id"]})
    )


def test_embedding_components_match_brute_force_cosine_similarity(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 32)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 32))
    matrix[100:200] = matrix[0] + rng.normal(0, 0.03, (100, 32))
    matrix[200:210], matrix[210] = matrix[1], matrix[1] * 3
    cosines = matrix @ matrix.T / np.outer(*[np.linalg.norm(matrix, axis=1)] * 2)
    edges = [
        (a, b) for a, b in combinations(range(300), 2) if cosines[a, b] >= 0.95
    ] + [(-2, -1)]
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 1.0, 0.0]]
    vectors = dict(enumerate([*matrix.tolist(), *edge_cases])) | {
        -1: [1e300, 1e300],
        -2: [1e-300, 1e-300],
    }
    roots = reference_connected_components(vectors, edges)
    expected = {
        i: {
            "n_links": sum(i in edge for edge in edges),
            "component_id": roots[i],
            "kept": roots[i] == i,
        }
        for i in vectors
    }
    assert (
        index_by_id(embedding_components(embeddings(spark, vectors)), "vec_id")
        == expected
    )


@pytest.mark.parametrize(("near_copies", "others"), [(2, 0), (1000, 2000)])
def test_near_duplicate_cluster_keeps_all_edges_regardless_of_relative_size(
    spark, near_copies, others
):
    matrix = np.random.default_rng(3).normal(size=(near_copies + others, 64))
    matrix[:near_copies] = 1 + 0.05 * matrix[:near_copies]
    components_df = embedding_components(
        embeddings(spark, dict(enumerate(matrix.tolist())))
    )
    assert (
        to_sorted_tuples(components_df, "n_links")
        == [(0,)] * others + [(near_copies - 1,)] * near_copies
    )


def test_recall_of_pairs_just_above_cosine_threshold(spark):
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(1200, 64, 2)))[0]
    cosines = np.where(np.arange(1200) < 1000, 0.9501, 0.9499)[:, None]
    matrix = np.vstack(
        [
            bases[:, :, 0],
            cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1],
        ]
    )
    embeddings_df = embeddings(spark, dict(enumerate(matrix.tolist())))
    components_df = embedding_components(embeddings_df)
    actual = index_by_id(components_df, "vec_id")
    assert sum(actual[n]["n_links"] for n in range(1000)) >= 980
    assert not any(actual[n]["n_links"] for n in range(1000, 1200))
    metrics = link_recall(embeddings_df, components_df).first()
    assert metrics["expected"] == 20 and metrics["recall"] >= 0.9


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, {})).count() == 0
    assert remove_similar_lines(documents(spark, {})).count() == 0
    assert embedding_components(embeddings(spark, {})).count() == 0
