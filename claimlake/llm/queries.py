"""Run each operator with production settings on its full table in a data directory, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.common.inputs import read_table
from claimlake.llm.decontamination import flag_contaminated
from claimlake.llm.embedding_dedup import embedding_components
from claimlake.llm.html_extraction import extract_main_text
from claimlake.llm.jaccard_join import jaccard_components
from claimlake.llm.line_dedup import remove_similar_lines
from claimlake.llm.pieces import encode_pieces
from claimlake.llm.substring_dedup import remove_repeated_passages
from claimlake.llm.suffix_dedup import remove_repeated_bytes
from claimlake.llm.token_shards import write_token_shards
from claimlake.llm.toxicity import DEFAULT_THRESHOLD, screen_toxicity
from claimlake.sources.folders import TemporaryFolder
from claimlake.workspace import get_shared_folder

END_OF_DOCUMENT = 2


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report which one."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's SentencePiece ids and decoded text, with token and spanned byte counts."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1))
        .cast("long")
        .alias("n_spanned_bytes"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 50-word passages from an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and report its length in characters."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third.

    ``predicted`` applies a global threshold, while ``rejected`` applies the threshold for the document's language.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    return screen_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, then read them back and report each document's offset, length and checksum."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), "tokens").path
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"), folder, END_OF_DOCUMENT
    )
    return shards.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's edges at cosine similarity >= 0.95, its connected component, and whether it is retained."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return remove_similar_lines(read_table(spark, data_dir, "documents"))
