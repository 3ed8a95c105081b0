"""Tests for the queries on the sample tables and for the corpus pipeline. Texts built by the tests are synthetic."""

import html
import re
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from claimlake.llm import plain_sql, queries
from claimlake.llm.pieces import DEFAULT_MODEL
from claimlake.llm.token_shards import DEFAULT_TOKENIZER
from claimlake.workspace import spool
from tests.llm.corpora import (
    index_by_id,
    documents,
    edge_case_texts,
    prose,
    tokenizer_path,
)
from tests.llm.test_repeats import reference_substring_dedup
from tests.support.tables import (
    arrow_table,
    assert_same_rows,
    read_rows,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def small_texts(small_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
        )
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, plain_sql.REPEATED_PASSAGES),
        (queries.similar_documents, plain_sql.SIMILAR_DOCUMENTS),
    ],
    ids=["passages", "documents"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert_same_rows(query(spark, sample_dir), pa.table(conn.sql(statement)))


def test_repeated_bytes_digests_match_reference(spark, small_dir, small_texts):
    expected = [
        (
            i,
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["removed"]),
            sha256(row["kept"]).hexdigest(),
        )
        for i, row in reference_substring_dedup(small_texts, 200).items()
    ]
    assert to_sorted_tuples(queries.repeated_bytes(spark, small_dir)) == expected


def test_round_trip_digests_match_sentencepiece(spark, small_dir, small_texts):
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_path(DEFAULT_MODEL)))
    expected = []
    for doc_id, text in small_texts.items():
        ids = tokenizer.encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), tokenizer.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert to_sorted_tuples(queries.piece_round_trip(spark, small_dir)) == expected


def test_stored_token_checksums_match_tokenizer(spark, small_dir, small_texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(DEFAULT_TOKENIZER)))
    expected = []
    offset = 0
    for doc_id, text in small_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert to_sorted_tuples(queries.stored_tokens(spark, small_dir)) == expected


def test_main_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.main_texts(spark, sample_dir)) == sorted(expected)


def test_toxicity_f1_score_on_held_out_set(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores = index_by_id(queries.toxicity_scores(spark, folder))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels = [
        row for row in read_rows(folder, "labels") if scores[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], scores[row["doc_id"]]["predicted"]) for row in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.85


def write_side_tables(folder, labels, items) -> str:
    pq.write_table(
        arrow_table("doc_id bigint, toxic int", labels), folder / "labels.parquet"
    )
    pq.write_table(
        arrow_table("item_id bigint, text string", items), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {n: prose(100 + n, 60) for n in range(100)}
    benchmark_item = prose(7, 25)
    toxic_texts = {n: f"{prose(100 + n, 20)} blorf" for n in range(100, 130)}
    rewrapped_text = re.sub(r"((?:\S+ ){5}\S+) ", "\\1\n", clean_texts[1])
    injected_texts = {
        200: f"{clean_texts[0]}\nits own line",
        201: rewrapped_text,
        202: f"{prose(8, 40)} {benchmark_item}",
    }
    texts = edge_case_texts() | clean_texts | toxic_texts | injected_texts
    folder = write_side_tables(
        tmp_path,
        [(n, int(n in toxic_texts)) for n in range(20, 125)],
        [(1, benchmark_item)],
    )
    docs_df = documents(spark, texts).selectExpr(
        "*", "length(text) AS n_chars", "map(1, 2) AS `odd.name`"
    )
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(toxic_texts), {2**63 - 1}, {201, -16}, {202}]
    ):
        output_df, remaining_ids = (
            spool(stage(spark, docs_df, folder)),
            remaining_ids - dropped_ids,
        )
        assert (
            output_df.dtypes == docs_df.dtypes
            and index_by_id(output_df).keys() == remaining_ids
        )
        docs_df = output_df
    assert to_sorted_tuples(
        docs_df.where("doc_id IN (-20, 200)"), "text", "n_chars"
    ) == [(None, None), ("its own line", 12)]
    decoded = dict(
        to_sorted_tuples(
            corpus_pipeline.encode(spark, docs_df, folder), "doc_id", "decoded"
        )
    )
    assert decoded == {doc_id: texts[doc_id] or "" for doc_id in remaining_ids} | {
        200: "its own line"
    }


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    pq.write_table(
        arrow_table("doc_id bigint, text string, lang string", []),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, write_side_tables(tmp_path, [], [])).count() == 0
