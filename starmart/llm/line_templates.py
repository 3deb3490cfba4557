"""Removing lines that recur across documents, variable parts aside.

Lines are parsed as logs are, by a tree of fixed depth: the number of words,
then the leading words, then what follows.  Words with digits are variable
fields; as sentences that state different facts differ in them too, lines that
are equal but for such fields recur only once several documents have them, and
never if they are nothing but fields.  In long lines any one quarter of what
follows the leading words may vary, which finds lines that differ in a name or
an edit.  A template that recurs stays in the first document that has it and
is dropped from the others.

Text often has a paragraph on a line, so each sentence is also parsed as a
line of its own."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from starmart.operators.materialize import materialize

SENTENCE_GAP = re.compile("(?<=[.!?]) ")
FIELD = re.compile(r"\S*\d\S*")
DIGIT = re.compile(r"\d")
WORD = re.compile(r"[^\W\d_]")
#: So many documents must have a line before it recurs with other fields.
FIELD_DOCS = 5
LEADING = 3
LEAST_WORDS = 5  # shorter ones recur by chance
LONG_WORDS = 20
#: A document that has so much of its lines from one other is a copy of it.
COPY_PERCENT = 80


def number(text: str, varied: bool = False) -> int:
    """A hash that is odd for templates with fields, and else even."""
    value = xxh3_64_intdigest(text) & ~1 | varied
    return value - (1 << 64) if value >= 1 << 63 else value


def numbers(line: str) -> list[int]:
    """The templates of a line or sentence: itself, and with its fields open."""
    if DIGIT.search(line) and WORD.search(masked := FIELD.sub("<*>", line)):
        return [number(line), number(masked, True)]
    return [number(line)]


def open_templates(line: str) -> list[int]:
    """The templates of a long line that leave a quarter open."""
    words = line.split()
    if len(words) < LONG_WORDS:
        return []
    lead, rest = " ".join(words[:LEADING]), words[LEADING:]
    cuts = [len(rest) * i // 4 for i in range(5)]
    parts = [" ".join(rest[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [number(f"{len(words)} {lead} " + " ".join(p if i != j else "<*>" for i, p in enumerate(parts))) for j in range(4)]


def templates(text: str) -> list[tuple[int, int | None]]:
    """(template, line) of every line and sentence; the line is None where
    the template leaves nothing open and so stands for it."""
    found = {}
    for line in text.split("\n"):
        if opened := open_templates(line):
            found |= dict.fromkeys(opened, number(line))
        found |= {x: None for s in SENTENCE_GAP.split(line) if s.count(" ") + 1 >= LEAST_WORDS for x in numbers(s)}
    return list(found.items())


def without(text: str, dropped: set[int]) -> str:
    """The text without its dropped lines and sentences.  Sentences too short
    to judge go where all they stand between goes."""
    kept = []
    for line in text.split("\n"):
        if line and number(line) in dropped:
            continue
        sentences = SENTENCE_GAP.split(line)
        stays = [None if s.count(" ") + 1 < LEAST_WORDS else dropped.isdisjoint(numbers(s)) for s in sentences]
        if False in stays:
            judged = [i for i, s in enumerate(stays) if s is not None]
            near = lambda i: [stays[j] for j in (max((j for j in judged if j < i), default=None), min((j for j in judged if j > i), default=None)) if j is not None]
            sentences = [s for i, s in enumerate(sentences) if (any(near(i)) if stays[i] is None else stays[i])]
            if not sentences:
                continue
        kept.append(" ".join(sentences))
    return "\n".join(kept)


def own_run(text: str, dropped: set[int]) -> int:
    """The most words in a row that are not dropped."""
    most = run = 0
    for line in text.split("\n"):
        gone = number(line) in dropped
        for sentence in SENTENCE_GAP.split(line):
            words = sentence.count(" ") + 1
            run = 0 if gone or words >= LEAST_WORDS and not dropped.isdisjoint(numbers(sentence)) else run + words
            most = max(most, run)
    return most


def drop_recurring_lines(docs: DataFrame, keep_copies: int = 0) -> DataFrame:
    """Adds ``clean_text`` (without lines whose template an earlier document
    has), n_words and n_dropped_words to each document.

    Documents come in the order of doc_id.  Rows with the same doc_id are one
    document, so a line that they share stays in all of them; rows without a
    doc_id are one for each different text.  Lines repeated within a document
    stay, and so do lines and sentences of fewer than five words, which recur by
    chance.  A NULL text is as an empty one.  Of two equal documents the later
    is left without text, or with its short sentences.  Documents that have
    most of their lines from one earlier document, and fewer than ``keep_copies``
    words of their own in a row, are left whole, for a comparison of whole
    documents to judge.  Columns of the added names are replaced."""
    given = docs.drop("clean_text", "n_words", "n_dropped_words")
    names = given.columns
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(text))

    def parse(batches):
        for batch in batches:
            keys, texts = batch.column("key").to_numpy(), batch.column("text").to_pylist()
            for a in range(0, len(texts), 500):
                found = [templates(x) for x in texts[a : a + 500]]
                owner = np.repeat(keys[a : a + 500], np.fromiter(map(len, found), np.int64, len(found)))
                rows = [x for own in found for x in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner), pa.array([x for x, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.int64())],
                    ["key", "template", "line"],
                )

    rows = materialize(docs.select(key.alias("key"), text.alias("text")).mapInArrow(parse, "key bigint, template bigint, line bigint"), "templates")
    recurring = rows.groupBy("template").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count(F.lit(1)).alias("docs"))
    recurring = recurring.filter(f"first != last and (template & 1 = 0 or docs >= {FIELD_DOCS})").select("template", "first")
    repeated = rows.join(recurring, "template").filter("key != first").select("key", "first", F.coalesce("line", "template").alias("line"))
    if not keep_copies:
        dropped = repeated.groupBy("key").agg(F.collect_set("line").alias("_dropped"), F.lit(False).alias("_copy"))
    else:
        by_first = repeated.groupBy("key", "first").agg(F.collect_set("line").alias("lines"))
        dropped = by_first.groupBy("key").agg(F.flatten(F.collect_list("lines")).alias("_dropped"), F.max(F.size("lines")).alias("shared"))
        # Long lines count once, as their four templates stand for one line.
        parts = rows.filter("template & 1 = 0").groupBy("key").agg(F.count_distinct(F.coalesce("line", "template")).alias("parts"))
        dropped = dropped.join(parts, "key").select("key", "_dropped", (100 * F.col("shared") >= COPY_PERCENT * F.col("parts")).alias("_copy"))
    joined = given.withColumns({"_key": key, "_text": text}).join(dropped.withColumnRenamed("key", "_key"), "_key", "left").drop("_key")

    def clean(batches):
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            drops = [set(d or ()) for d in batch.column("_dropped").to_pylist()]
            drops = [set() if copy and own_run(x, d) < keep_copies else d for x, d, copy in zip(texts, drops, batch.column("_copy").to_pylist())]
            left = [without(x, d) if d else x for x, d in zip(texts, drops)]
            words = [len(x.split()) for x in texts]
            gone = [n - len(x.split()) if d else 0 for n, x, d in zip(words, left, drops)]
            arrays = [batch.column(c) for c in names] + [pa.array(left, pa.string()), pa.array(words, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "clean_text", "n_words", "n_dropped_words"])

    added = [T.StructField("clean_text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_dropped_words", T.LongType())]
    return joined.select(*(f"`{c}`" for c in names), "_text", "_dropped", "_copy").mapInArrow(clean, T.StructType([*given.schema.fields, *added]))
