"""Packing documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut; all pieces are then packed by a
grouping genetic algorithm.  Only lengths matter to a packing, so it works on
how many pieces there are of each length: a group is a *pattern* of lengths
with the number of sequences filled that way.  The work is the same for any
number of documents, and the plan fits every piece exactly once.

Crossover puts the well-filled patterns of one parent into the other, takes
out what is now there twice, and places the displaced lengths by best fit.
Islands evolve in separate tasks, and their best packings move on to the next
island between rounds."""

from __future__ import annotations

import pickle
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tokens import encoder, in_slices, read_tokenizer
from starmart.operators.materialize import materialize

Packing = Counter  # pattern (lengths, longest first) -> number of sequences


def best_fit(lengths: Counter, packing: Packing, capacity: int) -> Packing:
    """``packing`` with ``lengths`` (length -> pieces) added, longest first,
    each piece to the fullest sequence with room for it."""
    by_room: dict[int, Counter] = defaultdict(Counter)
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], times: int) -> None:
        room = capacity - sum(pattern)
        if room not in by_room:
            insort(rooms, room)
        by_room[room][pattern] += times

    for pattern, times in packing.items():
        put(pattern, times)
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                pattern, times, room = (), left, capacity
            else:
                room = rooms[at]
                pattern, times = by_room[room].popitem()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            each = min(room // length, left)
            filled = min(times, left // each)
            put(pattern + (length,) * each, filled)
            left -= filled * each
            if pattern and times > filled:
                put(pattern, times - filled)
    return Counter({p: n for found in by_room.values() for p, n in found.items()})


def cross(lengths: Counter, giver: Packing, taker: Packing, capacity: int, chance: random.Random) -> Packing:
    """A packing with some of the full patterns of ``giver`` and what still
    fits of ``taker``; displaced pieces are placed anew."""
    left, child = Counter(lengths), Counter()

    def take(patterns: list[tuple[tuple[int, ...], int]]) -> None:
        for pattern, times in patterns:
            needs = Counter(pattern)
            times = min(times, *(left[x] // n for x, n in needs.items()))
            if times:
                child[pattern] += times
                for x, n in needs.items():
                    left[x] -= n * times

    full = sorted(giver.items(), key=lambda x: -sum(x[0]))
    take([x for x in full[: len(full) // 2] if chance.random() < 0.5])
    take([x for x in sorted(taker.items(), key=lambda x: -sum(x[0])) if sum(x[0]) == capacity or chance.random() < 0.8])
    return best_fit(+left, child, capacity)


def fitness(packing: Packing) -> tuple[int, int]:
    """Fewer sequences are better; among equals, those with fuller ones."""
    return sum(packing.values()), -sum(n * sum(p) ** 2 for p, n in packing.items())


def evolve(lengths: Counter, packings: list[Packing], capacity: int, seed: int, size: int, generations: int) -> list[Packing]:
    """The best ``size`` packings after some generations, best first."""
    chance = random.Random(seed)
    packings = packings or [best_fit(lengths, Counter(), capacity)]
    while len(packings) < size:  # variety: fill some random sequences first
        some = Counter({x: chance.randint(0, n) for x, n in lengths.items()})
        packings.append(best_fit(lengths - some, best_fit(+some, Counter(), capacity), capacity))
    for _ in range(generations):
        giver, taker = chance.sample(packings, 2)
        packings = sorted([*packings, cross(lengths, giver, taker, capacity, chance)], key=fitness)[:size]
    return packings


def plan_packing(spark, lengths: Counter, capacity: int, islands: int = 3, rounds: int = 2, size: int = 4, generations: int = 6) -> Packing:
    """The best packing found for ``lengths``.  Stops early at one that no
    other can beat (all sequences but the last full)."""
    fewest = -(-sum(x * n for x, n in lengths.items()) // capacity)

    def island(rows: pa.Table) -> pa.Table:
        number, turn = rows.column("island")[0].as_py(), rows.column("turn")[0].as_py()
        given = [pickle.loads(x) for x in rows.column("packing").to_pylist() if x]
        found = evolve(lengths, sorted(given, key=fitness), capacity, turn * islands + number, size, generations)
        return pa.table({
            "island": pa.array([number] * len(found), pa.int64()), "turn": pa.array([turn + 1] * len(found), pa.int32()),
            "place": pa.array(range(len(found)), pa.int32()), "sequences": pa.array([fitness(x)[0] for x in found], pa.int64()),
            "packing": pa.array([pickle.dumps(x) for x in found], pa.binary()),
        })

    state = spark.range(islands).select(F.col("id").alias("island"), F.lit(0).alias("turn"), F.lit(None).cast("binary").alias("packing"))
    for _ in range(rounds):
        state = materialize(state.groupBy("island").applyInArrow(island, "island bigint, turn int, place int, sequences bigint, packing binary"), "islands")
        best = state.orderBy("sequences", "place", "island").first()
        if best is None or best["sequences"] == fewest:
            break
        moved = state.filter("place = 0").withColumn("island", (F.col("island") + 1) % islands)
        state = state.union(moved).select("island", "turn", "packing")
    return pickle.loads(best["packing"])


class Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, packing: Packing):
        rows, first = [], 0
        for pattern, times in sorted(packing.items(), reverse=True):
            offset = 0
            for length in pattern:
                rows.append((length, times, first, offset))
                offset += length
            first += times
        table = pd.DataFrame(rows, columns=["length", "times", "sequence", "offset"], dtype="int64").sort_values("length", kind="stable")
        start = table.groupby("length")["times"].cumsum() - table["times"]
        self.keys = (table["length"].to_numpy() << 48) + start.to_numpy()
        self.start, self.sequence, self.offset = start.to_numpy(), table["sequence"].to_numpy(), table["offset"].to_numpy()

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (length << 48) + nth, "right") - 1
        return self.sequence[at] + nth - self.start[at], self.offset[at]


PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint, task int, nth bigint"


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """The token ids of every text, followed by ``end_id``, in pieces of at
    most ``capacity``.  ``nth`` numbers the pieces of each length within a
    write task."""
    from zlib import crc32

    spec = read_tokenizer(tokenizer_path)

    def cut(batches):
        coder, task = encoder(spec, max_words=1_200_000), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            keys, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for a, b in in_slices(texts):
                ids, sizes = coder.encode([x or "" for x in texts[a:b]])
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4"), sizes + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(b - a), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[doc] - piece * capacity, capacity)
                ends = np.cumsum(length)
                parts = [ids[e - n : e].tobytes() for e, n in zip(ends, length)]
                # number equal lengths in order, going on from earlier slices
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                nth = np.empty_like(length)
                nth[order] = np.arange(len(order)) - first + seen[length[order]]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(doc + a)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length),
                    pa.array(parts if with_ids else [None] * len(parts), pa.binary()), pa.array(list(map(crc32, parts)), pa.int64()),
                    pa.array([task] * len(parts), pa.int32()), pa.array(nth),
                ], ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "nth"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECE)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """One row for each piece: doc_id, piece, start (in the document), length,
    ids (32-bit little-endian; NULL without ``with_ids``), ids_crc32, and its
    sequence_id and offset there.

    Every row of ``docs`` is packed, repeated ones and those without a doc_id
    too; a NULL text counts as empty and has the end id only.  Only documents
    longer than ``capacity`` are cut.  No rows give no pieces."""
    spark = docs.sparkSession
    pieces = materialize(cut_documents(docs, tokenizer_path, end_id, capacity, with_ids), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    lengths = Counter({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()})  # a row a length
    whole = lengths.pop(capacity, 0)
    packing = plan_packing(spark, lengths, capacity) if lengths else Counter()
    if whole:
        packing[(capacity,)] = whole
    places = spark.sparkContext.broadcast(Places(packing))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).withColumn("nth", F.col("nth") + F.col("before"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return numbered.withColumn("at", place("length", "nth")).select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "at.*")
