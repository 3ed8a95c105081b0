"""Store a tokenized corpus in shards that support reads, random access and search without being unpacked.

Under the store's folder, ``shards`` holds one compressed Parquet file per shard. Its single row contains the
shard's wavelet matrix, document ids and document boundaries. Each write task covers one range partition of
document ids, and ``parts`` records the starting token position of each partition.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimlake.llm.common.arrays import (
    lengths_to_bounds,
    list_column,
    sequence_indices,
    batch_slices,
)
from claimlake.llm.common.inputs import prepare_texts, read_tokenizer_file
from claimlake.llm.common.texts import Texts, iter_chunks
from claimlake.llm.common.word_cache import WordCache
from claimlake.llm.common.workers import WorkerSingleton
from claimlake.llm.wavelet import WaveletMatrix
from claimlake.sources.folders import escape_glob

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SHARD_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, bounds array<long>, planes binary, ranks binary"
_TOKENS_PER_BATCH = 1 << 18
_WORDS_PER_RUN = 128


def write_token_shards(
    docs: DataFrame,
    folder: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 21,
) -> TokenShards:
    """Tokenize each full text, append ``eos_token_id``, and write the token ids to a new folder in ``doc_id`` order.

    The tokenizer adds no special tokens. A shard is flushed at a document boundary once it reaches
    ``shard_tokens`` tokens, so a very long text produces a larger shard and is never split.

    A null or empty text is stored as just ``eos_token_id``, and empty input produces a store with no shards. Rows
    with a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id``, and other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = WorkerSingleton(
        spark,
        _CachingEncoder,
        read_tokenizer_file(spark, tokenizer_path, DEFAULT_TOKENIZER),
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def tokenize_into_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[tuple]]:
        buffer, buffered_tokens = [], 0
        for chunk in iter_chunks(batches, size=max(shard_tokens // 4, 1)):
            ids, bounds = encoder().encode(Texts.of(chunk["text"]))
            buffer.append(
                (
                    chunk["doc_id"].to_numpy(),
                    np.diff(bounds) + 1,
                    np.insert(ids, bounds[1:], eos_token_id),
                )
            )
            buffered_tokens += len(ids) + len(chunk)
            if buffered_tokens >= shard_tokens:
                yield buffer
                buffer, buffered_tokens = [], 0
        if buffer:
            yield buffer

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard in tokenize_into_shards(batches):
            doc_ids, lengths, ids = map(np.concatenate, zip(*shard))
            matrix = WaveletMatrix.build(ids)
            row = (
                partition_id,
                offset,
                len(ids),
                doc_ids,
                lengths_to_bounds(lengths),
                matrix.planes.tobytes(),
                matrix.ranks.tobytes(),
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)
            offset += len(ids)

    shards = (
        prepare_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**options).parquet(f"{folder}/shards")

    # There is one row per write task, so the unpartitioned window stays small regardless of corpus size.
    partition_sizes = (
        _read(spark, folder, "shards", _SHARD_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    partition_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    partition_sizes.select("part", partition_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )
    return TokenShards(spark, folder)


class _Shard(NamedTuple):
    start: int
    doc_ids: np.ndarray
    bounds: np.ndarray
    matrix: WaveletMatrix

    def describe(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        doc_indices = sequence_indices(self.bounds, positions)
        offsets = positions - self.bounds[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids[doc_indices],
            "offset": offsets,
        }


class TokenShards:
    """Reader for the store in ``folder``. ``position`` is a token's index in the corpus, ``offset`` in its document."""

    def __init__(self, spark: SparkSession, folder: str):
        partition_starts = F.broadcast(
            _read(spark, folder, "parts", "part int, part_start long")
        )
        shards = _read(spark, folder, "shards", _SHARD_SCHEMA).join(
            partition_starts, "part"
        )
        self._shards = shards.withColumn("start", F.col("part_start") + F.col("offset"))

    def documents(self, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (an array, or little-endian int32 bytes if ``packed``)."""

        def unpack_documents(shard: _Shard) -> Iterator[dict[str, Any]]:
            ids = shard.matrix.to_array()
            lengths = np.diff(shard.bounds)
            for doc_slice in batch_slices(lengths, _TOKENS_PER_BATCH):
                bounds = lengths_to_bounds(lengths[doc_slice])
                batch_ids = ids[
                    shard.bounds[doc_slice.start] : shard.bounds[doc_slice.stop]
                ].astype("<i4")
                yield {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": shard.start + shard.bounds[doc_slice],
                    "n_tokens": lengths[doc_slice],
                    "ids": (
                        Texts(batch_ids.view(np.uint8), 4 * bounds).column()
                        if packed
                        else list_column(bounds, batch_ids)
                    ),
                }

        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return _map_shards(self._shards, unpack_documents, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position``, ``doc_id``, ``offset`` and ``token_id`` for ``[start, stop)``, using access queries."""

        def read_tokens(shard: _Shard) -> Iterator[dict[str, Any]]:
            for positions in _position_batches(
                max(start - shard.start, 0),
                min(stop - shard.start, shard.matrix.length),
            ):
                yield {
                    **shard.describe(positions),
                    "token_id": shard.matrix.access(positions),
                }

        overlapping_shards = self._shards.where(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return _map_shards(
            overlapping_shards,
            read_tokens,
            "position long, doc_id long, offset long, token_id long",
        )

    def counts(self, token_ids: Collection[int]) -> DataFrame:
        """Return ``n_occurrences`` for each given ``token_id``, using rank queries. An empty store returns no rows."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[dict[str, Any]]:
            token_counts = [
                shard.matrix.rank(token_id, shard.matrix.length)
                for token_id in unique_ids
            ]
            yield {
                "token_id": np.array(unique_ids, np.int64),
                "found": np.array(token_counts, np.int64),
            }

        shard_counts = _map_shards(
            self._shards, count_tokens, "token_id long, found long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("found").alias("n_occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``offset`` for every occurrence of ``token_id``, using select queries."""

        def find_occurrences(shard: _Shard) -> Iterator[dict[str, Any]]:
            for occurrence_indices in _position_batches(
                0, shard.matrix.rank(token_id, shard.matrix.length)
            ):
                yield shard.describe(shard.matrix.select(token_id, occurrence_indices))

        return _map_shards(
            self._shards, find_occurrences, "position long, doc_id long, offset long"
        )


def _read(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{escape_glob(folder)}/{table}")


def _position_batches(start: int, stop: int) -> Iterator[np.ndarray]:
    return (
        np.arange(first, min(first + _TOKENS_PER_BATCH, stop))
        for first in range(start, stop, _TOKENS_PER_BATCH)
    )


def _map_shards(
    shards: DataFrame,
    shard_fn: Callable[[_Shard], Iterator[dict[str, Any]]],
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, bounds, length, planes, ranks in zip(*batch.columns):
                matrix = WaveletMatrix.from_bytes(
                    length.as_py(), planes.as_py(), ranks.as_py()
                )
                shard = _Shard(
                    start.as_py(),
                    doc_ids.values.to_numpy(),
                    bounds.values.to_numpy(),
                    matrix,
                )
                yield from map(pa.record_batch, shard_fn(shard))

    return shards.select(
        "start", "doc_ids", "bounds", "n_tokens", "planes", "ranks"
    ).mapInArrow(process_partition, schema)


class _CachingEncoder:
    """A tokenizer wrapper that encodes only uncached words when that provably matches encoding the full text.

    The byte-level regex always starts a token at a space followed by a visible character, regardless of what
    precedes it. Texts can be split at these spaces, and words that start with one can be concatenated and
    encoded together. All other tokenizers fall back to encoding full texts.
    """

    # UTF-8 lead bytes of all non-ASCII whitespace characters.
    _WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._splits_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space)
            == (True, False)
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens.values()
            )
        )
        self._is_visible = np.arange(256) > ord(" ")
        self._is_visible[
            [
                *self._WIDE_SPACE_LEADS,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False
        self._widths = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        self._widths[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._cache.encode(texts, self._safe_cuts(texts))
            if self._splits_words
            else self._encode_whole(texts)
        )

    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        is_split_point = texts.data == ord(" ")
        is_split_point[texts.firsts() - 1] = False
        space_positions = np.flatnonzero(is_split_point)
        is_split_point[space_positions] = self._is_visible[
            texts.data[space_positions + 1]
        ]
        return is_split_point

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.column().cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return np.concatenate(
            [np.array(enc.ids, np.int32) for enc in encodings]
        ), lengths_to_bounds(list(map(len, encodings)))

    def _encode_words(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        is_run_start = np.append(~self._safe_cuts(words)[words.bounds[:-1]], True)
        is_run_start[::_WORDS_PER_RUN] = True
        ids, _ = self._encode_whole(Texts(words.data, words.bounds[is_run_start]))
        return ids, np.searchsorted(lengths_to_bounds(self._widths[ids]), words.bounds)
