"""Runnable jobs over a folder of tables (``documents``, ``benchmark``,
``labels``): each takes a session and the folder and returns a DataFrame.
Tokenizer files are looked for in the folder named by TOKENIZER_DIR."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    contamination, exact_copies, hidden_markov, lexical_search, licences, line_rules, line_templates, packed_ids, packing, quality_score,
    sharding, shingle_join,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the packed token files."""
    return packed_ids.token_index(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-by-line cleaning for each document."""
    found = line_rules.clean_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into eight shards with equal numbers of rows.
    Texts tell documents with equal ids or none apart, so that a task that runs
    again places them alike."""
    placed = sharding.shuffle_into_shards(read_table(spark, data_dir, "documents"), ["doc_id", "text"], 8)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = contamination.find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal and near-equal texts, and its links."""
    return shingle_join.similar_texts(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that earlier documents have."""
    found = line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_dropped_words", "clean_text")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states or quotes."""
    return licences.find_licences(read_table(spark, data_dir, "documents")).select("doc_id", "licences", "licence_sentences")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt from four fifths of the labels."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = quality_score.score_quality(docs, labels, "quality", learn=fold != 0, calibrate=fold == 4)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document, learnt from six sevenths of them."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    return hidden_markov.score_texts(read_table(spark, data_dir, "documents"), fold == 2)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one stays of those with the same text."""
    found = exact_copies.exact_copies(spark, f"{data_dir.rstrip('/')}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
