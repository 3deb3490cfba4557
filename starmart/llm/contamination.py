"""Finding passages of benchmark items in training documents.

Every run of ten words of an item is searched for in all documents.  Each
shard of documents (a slice of a partition) gets an FM-index: its suffixes
sorted, the words before them in a wavelet matrix for fast rank queries, and
the position of every eighth suffix.  All phrases are then searched backwards
at once, and found ones are located by walking to the next known position.

Only words of the benchmark can be part of a hit, so runs of such words too
short for a phrase are left out of the index; every place that could match
is in it."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.tokens import in_slices

#: Letters become lower case; ASCII other than letters and digits parts words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD_PATTERN = "[0-9A-Za-z\x80-\U0010ffff]+"
WORD = re.compile(WORD_PATTERN)
GAP, FIRST_CODE = 1, 2  # 0 ends the indexed text
ADDED = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in sorted order, by doubling the
    length compared until no two are equal.  Its last word must be unique."""
    rank, step = text.astype(np.int64), 1
    while True:
        later = np.zeros(len(text), np.int64)
        later[:-step] = rank[step:] + 1
        key = rank * (int(later.max()) + 1) + later
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[-1] == len(text) - 1:
            return order
        rank[order] = new
        step *= 2


class FMIndex:
    """Counts and locates phrases in ``text``, an array of word codes that
    ends in a 0 found nowhere else."""

    def __init__(self, text: np.ndarray, codes: int, every: int = 8):
        order = suffix_order(text)
        before = text[order - 1]
        self.n = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=codes))])
        self.last = before
        self.levels = []
        for bit in reversed(range(max(1, (codes - 1).bit_length()))):
            ones = (before >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int64)]), self.n - int(ones.sum())))
            before = np.concatenate([before[ones == 0], before[ones == 1]])
        known = order % every == 0
        self.known = known
        self.known_before = np.concatenate([[0], np.cumsum(known)])
        self.positions = order[known]

    def rank(self, code: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each code stands among the first ``upto`` of the words
        that precede the sorted suffixes."""
        start = np.zeros_like(upto)
        for bit, ones, zeros in self.levels:
            one = (code >> bit) & 1 == 1
            upto = np.where(one, zeros + ones[upto], upto - ones[upto])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return upto - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of sorted suffixes that begin with each row of ``phrases``."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            code = phrases[live, column]
            low[live] = self.first[code] + self.rank(code, low[live])
            high[live] = self.first[code] + self.rank(code, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions in the text of the given places in the sorted order."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        live = np.flatnonzero(~self.known[at])
        while len(live):
            code = self.last[at[live]]
            at[live] = self.first[code] + self.rank(code, at[live])
            steps[live] += 1
            live = live[~self.known[at[live]]]
        return self.positions[self.known_before[at]] + steps


class Phrases:
    """The phrases of some items, by length, with the items of each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.codes: dict[bytes, int] = {}
        of: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            codes = [self.codes.setdefault(w, len(self.codes) + FIRST_CODE) for w in words_of(text)]
            for i in range(max(1, len(codes) - window + 1) if codes else 0):
                of.setdefault(tuple(codes[i : i + window]), set()).add(item)
        self.by_length = {
            n: (np.array(found, np.int64), [sorted(x for x in of[f] if x is not None) for f in found])
            for n in sorted({len(x) for x in of})
            for found in [[x for x in of if len(x) == n]]
        }

    def find(self, texts: list[list[bytes]]):
        """For texts given as words: their first words' places in the whole,
        whether each word is in a phrase, and the items found in each text."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        starts = np.cumsum(sizes) - sizes
        codes = np.full(int(sizes.sum()), GAP, np.int64)
        for start, words in zip(starts, texts):
            codes[start : start + len(words)] = np.fromiter(map(self.codes.get, words, repeat(GAP)), np.int64, len(words))
        edges = np.zeros(len(codes) + 1, np.int64)
        items: dict[int, set[str]] = {}
        # runs of words that items have, long enough for the shortest phrase
        change = np.diff((codes != GAP).astype(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        long = last - first >= min(self.by_length, default=1)
        first, sizes_ = first[long], (last - first)[long] + 1  # each with the gap after it
        if len(first) and self.by_length:
            ends = np.cumsum(sizes_)
            place = np.repeat(first - (ends - sizes_), sizes_) + np.arange(ends[-1])
            index = FMIndex(np.append(codes[place], 0), len(self.codes) + FIRST_CODE)
            for n, (phrases, owners) in self.by_length.items():
                low, high = index.search(phrases)
                times = high - low
                which = np.repeat(np.arange(len(phrases)), times)
                suffixes = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))
                at = place[index.locate(suffixes)]
                np.add.at(edges, at, 1)
                np.add.at(edges, at + n, -1)
                pairs = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, which]), axis=1)
                for text, phrase in pairs.T:
                    items.setdefault(int(text), set()).update(owners[phrase])
        return starts, np.cumsum(edges[:-1]) > 0, items


def merged(text: str, hit: np.ndarray, earlier: list[dict]) -> tuple[int, list[dict]]:
    """Number of words hit now or by earlier spans, and the spans of characters
    that runs of such words take up."""
    at = [m.span() for m in WORD.finditer(text)]
    hit = hit.copy()
    for span in earlier:
        hit |= np.fromiter((span["start"] <= a < span["end"] for a, _ in at), bool, len(at))
    change = np.diff(hit.astype(np.int8), prepend=0, append=0)
    runs = zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1))
    return int(hit.sum()), [{"start": at[a][0], "end": at[b - 1][1]} for a, b in runs]


def _search(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    """One pass over all documents for some of the items; adds to what earlier
    passes found."""
    given = [f for f in docs.schema.fields if f.name not in ADDED.names]
    spark = docs.sparkSession
    phrases = spark.sparkContext.broadcast(Phrases(items, window))
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]

    def look(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts, 8_000_000):
                part = batch.slice(a, b - a)
                words = [words_of(x) for x in texts[a:b]]
                starts, hit, found = phrases.value.find(words)
                spans, names = part.column("spans").to_pylist(), part.column("items").to_pylist()
                counts = part.column("n_hit").to_pylist()
                for i, ids in found.items():
                    counts[i], spans[i] = merged(texts[a + i], hit[starts[i] : starts[i] + len(words[i])], spans[i])
                    names[i] = sorted({*names[i], *ids})
                new = [list(map(len, words)), counts, spans, names]
                arrays = [part.column(f.name) for f in given] + [pa.array(x, k) for x, k in zip(new, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, [f.name for f in given] + ADDED.names)

    return docs.select(*(f"`{f.name}`" for f in given), *ADDED.names).mapInArrow(look, T.StructType(given + ADDED.fields))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 20_000_000) -> DataFrame:
    """Adds to each document n_words, n_hit (words inside any occurrence of a
    phrase), ``spans`` (merged passages as character positions) and ``items``
    (item_ids as text, sorted, of which a phrase occurs).

    A phrase is ``window`` consecutive words of an item, or all words of a
    shorter one.  Items are sent to the tasks in blocks of about
    ``block_chars`` characters, with a pass over the documents for each.
    NULL and empty texts have no words and match nothing; an item without an
    id marks words but is not listed; repeated rows count alike.  Columns of
    the added names are replaced."""
    total = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    found = docs.withColumns({f.name: F.lit(0 if isinstance(f.dataType, T.LongType) else None).cast(f.dataType) for f in ADDED.fields})
    found = found.withColumns({"spans": F.coalesce("spans", F.array()), "items": F.coalesce("items", F.array())})
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = _search(found, [tuple(r) for r in part.collect()], window)
    return found


def without_spans(text, spans):
    """Text with the passages cut out; what stood around them is parted by a
    line feed."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text)))
    return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a)), "\n")
