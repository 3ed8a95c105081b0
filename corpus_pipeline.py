"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization of raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping the text that sorts last.
Null or empty text passes all filters and encodes to an empty list of IDs. Nulls in other columns and extra
columns of any name are passed through. Texts are never truncated, ties are broken by the smallest ID, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.common.inputs import deduplicate_by_id, read_table
from claimlake.llm.decontamination import find_leaks, with_fragments
from claimlake.llm.jaccard_join import jaccard_components
from claimlake.llm.line_dedup import remove_similar_lines
from claimlake.llm.pieces import encode_pieces
from claimlake.llm.toxicity import screen_toxicity
from claimlake.operators.sizing import broadcast_if_small
from claimlake.workspace import scratch, spool


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that score below the toxicity threshold for their language."""
    return _exclude_documents(
        docs,
        screen_toxicity(docs, read_table(spark, sf_dir, "labels")).where("rejected"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence. Drop documents that lose all their lines."""
    deduped_df = remove_similar_lines(docs).where(
        (F.col("n_removed") < F.col("n_lines")) | (F.col("n_lines") == 0)
    )
    source_df = deduplicate_by_id(docs, "doc_id").withColumn(
        "text", F.col("text").isNotNull()
    )
    text_col = F.when(F.col("given.text"), F.col("new.text"))
    updated_cols = {"text": text_col}
    if "n_chars" in docs.columns:
        length_col = F.length(text_col).cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.when(
            F.col("new.n_removed") > 0, length_col
        ).otherwise(F.col("given.n_chars"))
    joined_df = source_df.alias("given").join(deduped_df.alias("new"), "doc_id")
    return joined_df.select(
        *(
            updated_cols.get(name, F.col(f"given.`{name}`")).alias(name)
            for name in docs.columns
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the smallest ID in each cluster."""
    return _exclude_documents(
        docs, jaccard_components(docs).where(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or a fragment of one left by line deduplication."""
    return _exclude_documents(
        docs, find_leaks(docs, with_fragments(read_table(spark, sf_dir, "benchmark")))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning SentencePiece ``ids``, text ``offsets``, token count and ``decoded`` text."""
    return encode_pieces(docs, round_trip=True).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing to Parquet between stages."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as materialize:
        for stage_number, (_, stage) in enumerate(filter_stages, 1):
            docs = (spool if stage_number == len(filter_stages) else materialize)(
                stage(spark, docs, sf_dir)
            )
    return final_stage(spark, docs, sf_dir)


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids_df = excluded_df.select("doc_id")
    remaining_df = deduplicate_by_id(docs, "doc_id").join(
        broadcast_if_small(ids_df, ids_df.count()), "doc_id", "left_anti"
    )
    return remaining_df.select(*(f"`{name}`" for name in docs.columns))
