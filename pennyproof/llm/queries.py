"""Training data queries over a directory with `documents`, `benchmark`, `labels` and `conversations` tables."""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyproof.llm.decontamination import find_contamination
from pennyproof.llm.json_schema import Schema
from pennyproof.llm.language import identify_language, train_language_models
from pennyproof.llm.mixing import mix_sources
from pennyproof.llm.near_duplicates import cluster_near_duplicates
from pennyproof.llm.quality_classifier import score_quality
from pennyproof.llm.quality_rules import apply_quality_rules
from pennyproof.llm.repeated_passages import remove_repeated_passages
from pennyproof.llm.sharding import assign_shards, stored_size
from pennyproof.llm.token_counts import count_tokens, read_vocabulary
from pennyproof.llm.tool_calls import link_tool_calls, build_transcripts

SHARDS = 8
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC-32 of `doc_id` as a string. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated document and benchmark item pair, with the passage and its distance from the item."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for verifying written shards.

    Shards are balanced by bytes (the strategy recorded in `law`), and identical texts are co-located. `grown_shard`
    is null because adding a shard requires rebuilding the tree. Null text has the size and checksum of empty text.
    """
    metadata = read_table(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        stored_size().alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return (
        assign_shards(
            metadata, shards=shards, size=F.col("size"), group=F.col("text_hash")
        )
        .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count words and greedy subword tokens per document. `vocabulary` defaults to a file in `TOKENIZER_DIR`."""
    vocabulary = vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return count_tokens(read_table(spark, data_dir), read_vocabulary(vocabulary))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, quality filter result and probability of being high quality."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(read_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier. A third of the labels are `held_out` for evaluation."""
    held_out = in_fold(1, folds=3)
    scores = score_quality(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~held_out),
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest ID in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read order for a more uniform source mixture, with one row for each time a document is sampled."""
    mixed = mix_sources(read_table(spark, data_dir))
    return mixed.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` for evaluation."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, folds=4)
    predictions = identify_language(docs, train_language_models(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a lower ID, and report the removed spans."""
    return remove_repeated_passages(read_table(spark, data_dir))


def chat_transcripts(
    spark: SparkSession, data_dir: str, tools: Mapping[str, Schema]
) -> DataFrame:
    """Return conversations as canonical JSON, with tool calls linked to results and validated against the schemas."""
    return build_transcripts(
        link_tool_calls(read_table(spark, data_dir, "conversations"), tools)
    )
