"""Joining documents whose sets of five-word runs are alike.

Equal texts are one class from the start.  Each different text gets a
MinHash signature cut into bands; texts that agree on a band meet in a
bucket, where every pair is compared on its full sets.  A large bucket is cut
into chunks, and each pair of chunks is one unit of work.  A pair that meets
in several buckets counts in the first only.  Units give back a row for each
text, never one for each pair: how many texts it is linked to, and one link
to its group.  Groups are then joined up with repeated star contractions."""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import in_slices
from starmart.operators.materialize import materialize

RUN = 5
CHUNK = 1000
ODD = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band: the most rows with which texts of the given
    similarity still meet with probability ``recall``."""
    options = [(ceil(log(1 - recall) / log(1 - similarity**rows)), rows) for rows in range(1, 17)]
    return max((x for x in options if x[0] * x[1] <= most_hashes), key=lambda x: x[1])


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the runs of five words of each text, one after the
    other, and the number for each text.  A text of one to four words has one
    run."""
    if len(_hashes) > 500_000:  # bounds memory; hashes stay the same
        _hashes.clear()
    words = [(x or "").lower().split() for x in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    padded = np.maximum(sizes, np.minimum(sizes, 1) * RUN)  # short texts are filled up with zeros
    values = np.zeros(int(padded.sum()) + RUN, np.uint64)
    ends = np.cumsum(padded)
    for end, n, w in zip(ends, padded, words):
        values[end - n : end - n + len(w)] = np.fromiter(map(_hashes.__getitem__, w), np.uint64, len(w))
    runs = np.zeros(int(padded.sum()), np.uint64)
    for i in range(RUN):
        runs = (runs ^ (runs >> np.uint64(29))) * ODD + values[i : i + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * ODD
    counts = np.maximum(padded - RUN + 1, 0)
    whole = np.repeat(ends - padded - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    return runs[whole], counts


def band_hashes(runs: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A row of ``bands`` hashes for each text that has runs."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    small = (runs >> np.uint64(32)).astype(np.uint32)
    draw = np.random.default_rng(0).integers(1, 1 << 32, (bands * rows, 2), dtype=np.uint64).astype(np.uint32)
    out = np.zeros((len(starts), bands), np.uint64)
    for i, (times, plus) in enumerate(draw):
        least = np.minimum.reduceat(small * (times | np.uint32(1)) + plus, starts)
        band = out[:, i // rows]
        band ^= band >> np.uint64(31)
        band *= ODD
        band += least
    return out


def linked(sets: list[np.ndarray], bands: np.ndarray, band: int, left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the ``left`` texts are alike which of the ``right`` ones,
    leaving out pairs that also meet in an earlier band."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(shared.sum()), 4096):  # some columns at a time
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has[left] @ has[right].T
    # as whole numbers: common / union >= similarity, free of rounding
    alike = common * (1 + similarity) + 1e-3 >= similarity * (sizes[left][:, None] + sizes[right][None, :])
    for i in range(band):
        alike &= bands[left, i][:, None] != bands[right, i][None, :]
    return alike


def local_groups(alike: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts the smallest text it is joined to by links."""
    group = np.arange(n)
    while True:
        new = group.copy()
        np.minimum.at(new, left, np.where(alike, group[right][None, :], n).min(axis=1, initial=n))
        np.minimum.at(new, right, np.where(alike, group[left][:, None], n).min(axis=0, initial=n))
        new = np.minimum(new, new[new])
        if (new == group).all():
            return group
        group = new


def connected(links: DataFrame) -> DataFrame:
    """Groups of nodes joined by ``links`` (a, b): each node with the smallest
    node of its group, for nodes that are not that one themselves.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest; rounds end when nothing changes."""

    def tied(links: DataFrame, larger: bool) -> DataFrame:
        both = links if not larger else links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        out = both.join(least, "a")
        if larger:
            out = out.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = out.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        return out.filter("a != b").distinct()

    state = None
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    while True:
        down = materialize(down, "links")
        new = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.shiftright(F.xxhash64("b", "a"), 24))).first()
        if new == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("least"))
        state, down = new, tied(tied(down, True), False)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("key"))


def _grouped_texts(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """For each different text (its hash is ``key``): the number of rows n, the
    ``first`` doc_id, n_links and the ``group``, which is NULL without words."""
    bands, rows = choose_bands(similarity, recall)
    keyed = _keyed(docs)

    def sign(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts, 500_000):
                runs, counts = shingles(texts[a:b])
                has = np.flatnonzero(counts)
                if len(has):
                    found = band_hashes(runs, counts, bands, rows).view(np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, bands), pa.int32()), found.reshape(-1))
                    yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(has + a)), lists], ["key", "bands"])

    # One row for each different text with words; copies are told apart by count only.
    signed = keyed.select("key", "text").mapInArrow(sign, "key binary, bands array<bigint>").dropDuplicates(["key"])
    signed = materialize(signed.withColumn("id", F.monotonically_increasing_id()), "signatures")
    met = signed.select("id", F.posexplode("bands").alias("band", "hash"))
    buckets = met.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(F.xxhash64("id"), 20)).alias("s"), F.bit_xor(F.xxhash64("id")).alias("x")).filter("n > 1")
    # Buckets of the same texts: the first band's is enough.
    buckets = buckets.groupBy("n", "s", "x").agg(F.min(F.struct("band", "hash")).alias("b")).select("n", "b.*")
    members = materialize(met.join(buckets, ["band", "hash"]), "buckets")

    def collect_runs(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts, 500_000):
                runs, counts = shingles(texts[a:b])
                sets = [np.unique(x).tobytes() for x in np.split(runs, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(a, b - a) for c in ("id", "bands")), pa.array(sets, pa.binary())], ["id", "bands", "runs"])

    # Copies are combined before the shuffle, so a text with many is no burden.
    wanted = signed.join(members.select("id").distinct(), "id")
    sets = keyed.select("key", "text").dropDuplicates(["key"]).join(wanted, "key").select("id", "text", "bands").mapInArrow(collect_runs, "id bigint, bands array<bigint>, runs binary")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("id"), chunks).cast("int")
    units = members.select("band", "hash", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    units = units.select("band", "hash", "id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(unit: pa.Table) -> pa.Table:
        ids, own, low, high = (unit.column(c).to_numpy() for c in ("id", "own", "low", "high"))
        left, right = np.flatnonzero(own == low[0]), np.flatnonzero(own == high[0])
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(left) and len(right):
            runs = [np.frombuffer(x, np.uint64) for x in unit.column("runs").to_pylist()]
            alike = linked(runs, np.array(unit.column("bands").to_pylist(), np.int64), unit.column("band")[0].as_py(), left, right, similarity)
            if low[0] == high[0]:
                np.fill_diagonal(alike, False)
                links[left] = alike.sum(axis=1)
            else:
                links[left], links[right] = alike.sum(axis=1), alike.sum(axis=0)
            group = local_groups(alike, left, right, len(ids))
        return pa.table({"id": ids, "links": links, "least": ids[group]})

    found = units.join(sets, "id").groupBy("band", "hash", "low", "high").applyInArrow(compare, "id bigint, links bigint, least bigint")
    found = materialize(found, "links")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected(found.select(F.col("id").alias("a"), F.col("least").alias("b")))

    copies = keyed.select("doc_id", "key").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    grouped = signed.select("key", "id").join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    texts = copies.join(grouped.select("key", "n_links", F.coalesce("least", "id").alias("group")), "key", "left")
    return materialize(texts, "texts")


def similar_texts(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """For every row: ``class_id``, the smallest doc_id of its group;
    ``n_links``, how many other texts are alike to at least ``similarity``
    (Jaccard, on sets of five-word runs in lower case); and ``n_copies``, how
    many other rows have the same text.

    Groups hold all rows joined by links or equal texts.  Pairs at exactly
    ``similarity`` are found with probability ``recall``, closer ones with
    more; none reported is less alike.  NULL counts as an empty text; texts
    without words equal each other and are like no others.  Rows without a
    doc_id take part, and are a group's id only if none has one."""
    texts = _grouped_texts(docs, similarity, recall)
    classes = texts.filter("group is not null").groupBy("group").agg(F.min("first").alias("class_id"))
    texts = texts.join(classes, "group", "left").select(
        "key", F.when(F.col("group").isNull(), F.col("first")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("n") - 1).alias("n_copies"),
    )
    return _keyed(docs).select("doc_id", "key").join(texts, "key").drop("key")


def one_of_each_group(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Exactly one row of each group that ``similar_texts`` finds: one with the
    smallest doc_id, or any if none has one.  Different texts without words are
    groups of their own."""
    row = lambda doc_id, key: F.concat(key, F.coalesce(F.concat(F.lit("="), doc_id.cast("string")), F.lit("")).cast("binary"))
    texts = _grouped_texts(docs, similarity, recall)
    wordless = F.when(F.col("group").isNull(), F.col("key"))
    chosen = texts.groupBy("group", wordless.alias("wordless")).agg(F.min(F.struct(F.col("first").isNull().alias("no_id"), "first", "key")).alias("x"))
    chosen = chosen.select(row(F.col("x.first"), F.col("x.key")).alias("_row"))
    key = F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    # rows of equal doc_id and text are told apart by nothing, so they are combined
    return docs.withColumn("_row", row(F.col("doc_id"), key)).join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select(*(f"`{c}`" for c in docs.columns))
