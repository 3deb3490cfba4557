"""Turns raw documents into packed training sequences.

``run`` applies the stages one after the other; each is written as Parquet
under the checkpoint folder and read back by the next, so a lost executor
never repeats an earlier stage.  All stages but the last return documents
(doc_id, text, lang, source, n_chars) with cleaned texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import contamination, line_rules, line_templates, packing, shingle_join
from starmart.operators.materialize import materialize

#: The quality rules ask as many words of a document.
LEAST_WORDS = 50
#: So many words in a row that a benchmark item has too are taken from it.
PASSAGE_WORDS = 10


def _with_text(docs: DataFrame, text: Column, like: list[str]) -> DataFrame:
    """Documents with a new text, its length brought up to date."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*(f"`{c}`" for c in like))


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out bad lines, and documents that are short, repetitive or lose
    most of their text."""
    kept = line_rules.clean_lines(docs, min_words=LEAST_WORDS).filter("kept")
    return _with_text(kept, F.col("clean_text"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that earlier documents have, and documents of which less
    than a fifth, and fewer words than a document needs, is left.  Copies of one
    earlier document without a passage of their own stay whole: the next stage
    compares them with it."""
    found = line_templates.drop_recurring_lines(docs, keep_copies=LEAST_WORDS)
    left = F.col("n_words") - F.col("n_dropped_words")
    kept = found.filter((left > 0) & ((5 * left >= F.col("n_words")) | (left >= LEAST_WORDS)))
    return _with_text(kept, F.col("clean_text"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row, the first document, of each group of similar ones."""
    return shingle_join.one_of_each_group(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts; documents that are
    nothing else go.  Items shorter than a passage, such as "yes", are common
    words and no sign of copying."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    long = benchmark.filter(F.regexp_count("text", F.lit(contamination.WORD_PATTERN)) >= PASSAGE_WORDS)
    found = contamination.find_benchmark(docs, long, window=PASSAGE_WORDS).filter("n_hit < n_words")
    text = F.when(F.size("spans") > 0, contamination.without_spans(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return _with_text(found, text, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=0)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmark),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
