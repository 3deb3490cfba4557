"""Ranked search of all documents for many queries at once.

The impact of a term on a document's score depends on how rare the term is,
how often the document has it and how long the document is.  Each document's
impacts are folded into a sketch of fixed width: a term falls on one of its
places by a hash, and a place keeps the largest impact.  Looking up a query's
terms there gives an upper bound of the document's score.  Documents are then
scored exactly in descending order of the bound, until no bound reaches the
scores already found.

Only terms that some query has can count, so others are not folded in; they
could only raise the bounds."""

from __future__ import annotations

from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.contamination import words_of

WIDTH = 1024
SLICE_DOCS, SLICE_CHARS = 4_000, 8_000_000
#: Documents scored exactly at a time.
STEP = 64
#: Share of a document's score that its length changes, in hundredths.
LENGTH_SHARE = 75
NO_ID = np.iinfo(np.int64).max


class Queries:
    """Queries as codes of their terms, with the number of times each occurs."""

    def __init__(self, texts: list[str | None]):
        self.codes: dict[bytes, int] = {}
        self.terms = []
        for text in texts:
            codes = [self.codes.setdefault(w, len(self.codes) + 1) for w in words_of(text)]
            self.terms.append(np.unique(np.array(codes, np.int64), return_counts=True))
        self.n = len(self.codes) + 1

    def counted(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms of each text; and for each query term that a text
        has, ``text * n + code`` in ascending order and how often it occurs."""
        words = [words_of(x) for x in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.concatenate([np.fromiter(map(self.codes.get, w, repeat(0)), np.int64, len(w)) for w in words])
        pairs = np.repeat(np.arange(len(words)) * self.n, sizes) + codes
        return sizes, *np.unique(pairs[codes > 0], return_counts=True)


def slices(texts: list[str | None]):
    """Runs of texts, short enough for their sketches to fit in memory."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > SLICE_CHARS or i - first + 1 == SLICE_DOCS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def weight(documents: int, having: int) -> int:
    """How much a term counts that ``having`` of all documents have."""
    return floor(1000 * log((2 * documents + 2) / (2 * having + 1)))


class Best:
    """The ``k`` best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document needs this score to get in; with an equal one its id decides."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def search_slice(queries: Queries, weights: np.ndarray, best: list[Best], ids: np.ndarray, texts: list[str | None], documents: int, total_terms: int) -> None:
    """Puts the documents of one slice that are good enough among the best."""
    sizes, pairs, times = queries.counted(texts)
    if not len(pairs):
        return
    doc, code = pairs // queries.n, pairs % queries.n
    length = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * int(n) * documents // total_terms for n in sizes], np.int64)
    impacts = weights[code] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
    sketches = np.zeros((WIDTH, len(texts)), np.int64)
    np.maximum.at(sketches, (code * 0x9E3779B1 % (1 << 32) % WIDTH, doc), impacts)
    pairs, impacts = np.append(pairs, -1), np.append(impacts, 0)
    for (codes, repeats), found in zip(queries.terms, best):
        if not len(codes):
            continue
        bounds = repeats @ sketches[codes * 0x9E3779B1 % (1 << 32) % WIDTH]
        open_ = np.flatnonzero(bounds >= found.least())
        open_ = open_[np.argsort(-bounds[open_], kind="stable")]
        for i in range(0, len(open_), STEP):
            some = open_[i : i + STEP]
            if bounds[some[0]] < found.least():
                break
            wanted = some[:, None] * queries.n + codes
            at = np.searchsorted(pairs[:-1], wanted)
            scores = np.where(pairs[at] == wanted, impacts[at], 0) @ repeats
            found.add(scores, ids[some])


def _search(docs: DataFrame, items: list[tuple], id_type: T.DataType, k: int) -> DataFrame:
    """The best documents of each task for some of the queries."""
    spark = docs.sparkSession
    queries = spark.sparkContext.broadcast(Queries([text for _, text in items]))

    def count(batches):
        known = queries.value
        having, documents, terms = np.zeros(known.n, np.int64), 0, 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                sizes, pairs, _ = known.counted(texts[a:b])
                having += np.bincount(pairs % known.n, minlength=known.n)
                documents, terms = documents + int((sizes > 0).sum()), terms + int(sizes.sum())
        found = np.flatnonzero(having)
        numbers = np.concatenate([[-2, -1], found]), np.concatenate([[documents, terms], having[found]])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in numbers], ["code", "n"])

    # As many rows as the queries have terms, and two.
    counted = docs.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n")).collect()
    having = dict(map(tuple, counted))
    documents, total_terms = having.pop(-2, 0), having.pop(-1, 0)
    weights = np.zeros(queries.value.n, np.int64)
    for code, n in having.items():
        weights[code] = weight(documents, n)
    numbers = {i: item_id for i, (item_id, _) in enumerate(items)}

    def look(batches):
        best = [Best(k) for _ in numbers]
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                search_slice(queries.value, weights, best, ids[a:b], texts[a:b], documents, total_terms)
        rows = [(i, None if x == NO_ID else int(x), int(score)) for i, found in enumerate(best) for x, score in zip(found.ids, found.scores)]
        arrays = [pa.array([r[j] for r in rows], t) for j, t in enumerate((pa.int64(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["item", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(look, "item bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    kind = T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)])
    names = spark.createDataFrame(list(numbers.items()), kind)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")  # the queries of one block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 2_000_000) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: item_id, rank
    (from 1), doc_id and score, equal scores by ascending doc_id.  Items find
    fewer if fewer documents share a term with them.

    Terms are runs of letters and digits, A-Z in lower case.  Queries are sent
    to the tasks in blocks of about ``block_chars`` characters, with two passes
    over the documents for each.  NULL and empty texts have no terms: as items
    they find nothing, as documents they are not found.  Items equal in id and
    text count once; those equal only in id are ranked apart.  Repeated
    documents each have a rank, and those without a doc_id come last among
    equals.  Other columns are not looked at."""
    asked = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    total = asked.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    given = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        ranked = _search(given, [tuple(r) for r in part.collect()], asked.schema["item_id"].dataType, k)
        found = ranked if found is None else found.union(ranked)
    return found
