"""SentencePiece encoding with source byte offsets for each piece, and decoding.

Text is normalised with the model's compiled character map, which records the source offset of each byte.
The model then segments the normalised text, and that alignment maps each piece's boundaries back to the
source. Encoding runs map-side, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimlake.llm.character_map import (
    SPACE,
    SPACE_MARK,
    Normalizer,
    disable_normalizer,
)
from claimlake.llm.common.arrays import lengths_to_bounds, list_column
from claimlake.llm.common.inputs import prepare_texts, read_tokenizer_file
from claimlake.llm.common.texts import Texts, iter_chunks
from claimlake.llm.common.word_cache import WordCache
from claimlake.llm.common.workers import WorkerSingleton

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``ids`` and ``offsets``. The ids match sentencepiece on the full text.

    Piece ``i`` covers the UTF-8 bytes ``offsets[i]:offsets[i + 1]`` of the text. When one character produces
    several pieces, the last gets its span and the others get empty spans. With ``round_trip`` the ids are
    also decoded into a ``decoded`` column. No BOS or EOS ids are added, and sampling is disabled.

    Null or empty text yields no ids and the single offset 0. Text is never truncated. Rows with a null id
    are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    spark = docs.sparkSession
    codec = WorkerSingleton(
        spark,
        _SentencePieceCodec,
        read_tokenizer_file(spark, model_path, DEFAULT_MODEL),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids, offsets = codec().encode(Texts.of(chunk["text"]))
            decoded = {"decoded": codec().decode(ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, "offsets": offsets, **decoded}
            )

    schema = "doc_id long, ids array<int>, offsets array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return prepare_texts(docs).mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null ids are skipped, and a null or empty list decodes to an empty string. An out-of-vocabulary id is an error.
    """
    spark = encoded.sparkSession
    codec = WorkerSingleton(
        spark,
        _SentencePieceCodec,
        read_tokenizer_file(spark, model_path, DEFAULT_MODEL),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec().decode(batch["ids"])}
            )

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return encoded.select(F.col("doc_id").cast("long"), ids.alias("ids")).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class _SentencePieceCodec:
    def __init__(self, model: bytes):
        self._normalizer = Normalizer(model)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=disable_normalizer(model)
        )
        self._cache = WordCache(self._segment)
        pieces = [
            segmenter.id_to_piece(piece_id)
            for piece_id in range(segmenter.vocab_size())
        ]
        self._widths = np.array(
            [
                1 if segmenter.is_byte(i) else _piece_byte_length(piece)
                for i, piece in enumerate(pieces)
            ]
        )
        # Words can be segmented independently if no piece crosses a word boundary.
        self._splits_words = SPACE_MARK in pieces and not any(
            SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces
        )

    def encode(self, texts: Texts) -> tuple[pa.ListArray, pa.ListArray]:
        normalized, source_offsets, source_ends = self._normalizer.normalize(texts)
        is_space = (normalized.data == SPACE) & self._splits_words
        ids, bounds = self._cache.encode(normalized, is_space > np.roll(is_space, 1))
        byte_lengths = self._widths.take(ids, mode="clip")
        unk_indices = np.flatnonzero(ids < 0)
        byte_lengths[unk_indices], ids[unk_indices] = (
            -ids[unk_indices],
            self._segmenter.unk_id(),
        )
        offset_counts = np.diff(bounds) + 1
        offsets = np.insert(
            source_offsets.take(lengths_to_bounds(byte_lengths)[:-1]),
            bounds[1:],
            source_ends,
        )
        offsets -= np.repeat(texts.bounds[:-1].astype(np.int32), offset_counts)
        return list_column(bounds, ids), list_column(
            lengths_to_bounds(offset_counts), offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        texts = [
            self._decoder.decode(row.values.to_numpy().tolist()) if len(row) else ""
            for row in ids
        ]
        return pa.array(texts, pa.string())

    def _segment(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's piece ids. An unknown piece varies in length, so it is encoded as its negated byte length."""
        words = texts.column().cast(pa.string()).to_pylist()
        encoded = self._segmenter.encode(words, num_threads=1)
        unk_id = self._segmenter.unk_id()
        for word, ids in zip(words, encoded):
            if unk_id in ids:
                pieces = self._segmenter.encode_as_pieces(word)
                ids[:] = [
                    -_piece_byte_length(piece) if piece_id == unk_id else piece_id
                    for piece_id, piece in zip(ids, pieces)
                ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), lengths_to_bounds(
            list(map(len, encoded))
        )


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_MARK, " ").encode())
