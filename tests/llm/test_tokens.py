"""Test SentencePiece encoding and token shards against the reference tokenizer libraries."""

from importlib.resources import files

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimlake.llm.common.texts import Texts
from claimlake.llm.common.word_cache import WordCache
from claimlake.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from claimlake.llm.token_shards import DEFAULT_TOKENIZER, write_token_shards
from claimlake.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    index_by_id,
    documents,
    edge_case_texts,
    prose,
    tokenizer_path,
)
from tests.support.tables import to_sorted_tuples

TOKENIZER_EDGE_CASES = [
    " ",
    "  a  b ",
    "a▁b ▁",
    "\u00a0 x \u2003 y",
    "ﬁx ①Ａ e\u0323\u0301 \x01",
]
TOKENIZER_EDGE_CASES += ["a  <|endoftext|> b", "it's  'll\t", " y"]
TEXTS = edge_case_texts() | dict(enumerate(TOKENIZER_EDGE_CASES))


def encode_length_delimited(field_number: int, payload: bytes) -> bytes:
    varint_groups = [
        len(payload) >> shift & 0x7F for shift in range(0, len(payload).bit_length(), 7)
    ]
    return (
        bytes(
            [
                field_number << 3 | 2,
                *(group | 0x80 for group in varint_groups[:-1]),
                varint_groups[-1],
            ]
        )
        + payload
    )


# Protobuf fields appended to a model override its settings: here, a compiled NFKC map and extra whitespace removal.
COMPILED_MAP = (files("sentencepiece") / "package_data/nmt_nfkc.bin").read_bytes()
NFKC = encode_length_delimited(
    3, encode_length_delimited(2, COMPILED_MAP) + bytes([4 << 3, True])
)


@pytest.mark.parametrize("override", [b"", NFKC], ids=["identity", "nfkc"])
def test_ids_offsets_and_decoding_match_sentencepiece(spark, tmp_path, override):
    (model_path := tmp_path / "pieces.model").write_bytes(
        tokenizer_path(DEFAULT_MODEL).read_bytes() + override
    )
    processor = SentencePieceProcessor(model_file=str(model_path))
    actual = index_by_id(
        encode_pieces(documents(spark, TEXTS), str(model_path), round_trip=True)
    )
    assert actual.keys() == TEXTS.keys()
    for doc_id, row in actual.items():
        text = TEXTS[doc_id] or ""
        expected, text_bytes = processor.encode_as_offset_mapping(text), text.encode()
        assert (row["ids"], row["decoded"]) == (
            expected["ids"],
            processor.decode(expected["ids"]),
        )
        token_texts = [
            text_bytes[start:end].decode()
            for start, end in zip(row["offsets"], row["offsets"][1:])
        ]
        assert token_texts == [text[start:end] for start, end in expected["offsets"]]


def test_decoding_skips_nulls(spark):
    ids = SentencePieceProcessor(model_file=str(tokenizer_path(DEFAULT_MODEL))).encode(
        "déjà 😀"
    )
    df = spark.createDataFrame(
        [(1, [None, *ids]), (2, None), (None, [])], "doc_id long, ids array<long>"
    )
    assert to_sorted_tuples(decode_pieces(df)) == [(None, ""), (1, "déjà 😀"), (2, "")]


def test_undersized_word_cache_encodes_correctly():
    cache = WordCache(
        lambda words: (words.data.astype(np.int32), words.bounds), slot_bits=3
    )
    for seed in range(20):
        data = np.frombuffer(
            f"{prose(seed % 3, 50)} {'x' * 15}{seed} a\0 a".encode(), np.uint8
        )
        ids, bounds = cache.encode(
            Texts(data, np.array([0, 0, len(data)])), data == ord(" ")
        )
        assert (ids.tolist(), bounds.tolist()) == (data.tolist(), [0, 0, len(data)])


@pytest.mark.parametrize(
    ("length", "vocabulary"), [(0, 2), (1, 1), (512, 5), (513, 256), (70_000, 100_000)]
)
def test_wavelet_matrix_queries_match_source_array(length, vocabulary):
    ids = np.random.default_rng(length).zipf(1.2, length) % vocabulary
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in (-1, 0, 1, 4, 255, 2**20):
        positions = np.flatnonzero(ids == token_id)
        assert matrix.rank(token_id, length // 2) == (positions < length // 2).sum()
        assert (
            matrix.select(token_id, np.arange(matrix.rank(token_id, length))).tolist()
            == positions.tolist()
        )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_shard_reads_and_searches_match_reference_tokenizer(spark, tmp_path, name):
    path = str(tokenizer_path(name))
    texts = TEXTS | {100 + n: prose(n, 60) for n in range(40)}
    tokenizer, expected_docs, expected_tokens = Tokenizer.from_file(path), {}, []
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected_docs[doc_id] = {
            "start": len(expected_tokens),
            "n_tokens": len(ids),
            "ids": ids,
        }
        expected_tokens += [
            (len(expected_tokens) + offset, doc_id, offset, token_id)
            for offset, token_id in enumerate(ids)
        ]
    shards = write_token_shards(
        documents(spark, texts), str(tmp_path), 2, path, shard_tokens=1000
    )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 3
    assert index_by_id(shards.documents()) == expected_docs
    assert (
        to_sorted_tuples(
            shards.tokens(len(expected_tokens) - 3000, len(expected_tokens) + 5)
        )
        == expected_tokens[-3000:]
    )
    eos_occurrences = [token[:3] for token in expected_tokens if token[3] == 2]
    assert to_sorted_tuples(shards.occurrences(2)) == eos_occurrences
    assert to_sorted_tuples(shards.counts([2, 70_000])) == [
        (2, len(eos_occurrences)),
        (70_000, 0),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert encode_pieces(documents(spark, {})).count() == 0
    assert (
        write_token_shards(documents(spark, {}), str(tmp_path), 2).documents().count()
        == 0
    )
