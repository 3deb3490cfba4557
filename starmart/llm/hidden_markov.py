"""A hidden Markov language model, trained and scored on all documents.

Hidden states emit classes of words, and classes emit words.  Each frequent
word is a class of its own; the others share classes by their last letters.
This keeps the model's size fixed while every word counts: how likely a word
is within its class comes from its count in the whole training text.

Training is Baum-Welch: partitions count how often states are expected to
follow each other and to emit each class; the sums give the next model.
Texts are cut into segments that are worked on side by side.  The effect of a
segment on the state is a small matrix, so states and likelihoods are carried
over segment borders exactly, however long a text is."""

from __future__ import annotations

from array import array
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.partial_sums import summed
from starmart.llm.tokens import in_slices
from starmart.operators.materialize import materialize

ENDINGS = 1024  # classes of less frequent words
SEGMENT = 64
SIGN = 1 << 63


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def number(word: bytes) -> int:
    return xxh3_64_intdigest(word) - SIGN


def ending(word: bytes) -> int:
    return xxh3_64_intdigest(word[-3:]) % ENDINGS


def count_words(docs: DataFrame, most: int = 200_000) -> DataFrame:
    """word (a 64-bit hash), ending and n for all words of ``text``."""

    def count(batches):
        seen = Counter()

        def flush():
            return pa.RecordBatch.from_arrays(
                [pa.array(map(number, seen), pa.int64()), pa.array(map(ending, seen), pa.int32()), pa.array(seen.values(), pa.int64())],
                ["word", "ending", "n"],
            )

        for batch in batches:
            for text in batch.column("text"):
                seen.update(words_of(text.as_py()))
                if len(seen) > most:
                    yield flush()
                    seen.clear()
        yield flush()

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word bigint, ending int, n bigint")
    return parts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


class _Known(dict):
    """Numbers words in the order met; keeps class and hash of each."""

    def __init__(self, frequent: dict[int, int]):
        super().__init__()
        self.frequent, self.classes, self.words = frequent, array("q"), array("q")

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        value = number(word)
        self.words.append(value)
        self.classes.append(self.frequent[value] if value in self.frequent else len(self.frequent) + ending(word))
        return code


@dataclass
class Markov:
    """``start``: chances of the first state; ``follow``: of the next state;
    ``emit``: of each class, a row for each class."""

    start: np.ndarray
    follow: np.ndarray
    emit: np.ndarray


def first_model(states: int, classes: np.ndarray, seed: int = 0) -> Markov:
    """States that tend to last, each with its own random leaning."""
    chance = np.random.default_rng(seed)
    emit = classes[:, None] * np.exp(chance.normal(0, 1, (len(classes), states)))
    follow = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Markov(np.full(states, 1 / states), follow, emit / emit.sum(axis=0))


class Segments:
    """Texts, given as classes one after the other, cut for work side by side.
    Longer segments come first, so those with a t-th word are the first
    ``at_least[t]`` rows."""

    def __init__(self, classes: np.ndarray, sizes: np.ndarray):
        counts = -(-sizes // SEGMENT)
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        length = np.minimum(sizes[text] - nth * SEGMENT, SEGMENT)
        begin = (np.cumsum(sizes) - sizes)[text] + nth * SEGMENT
        order = np.argsort(-length, kind="stable")
        self.length = length[order]
        self.at_least = np.searchsorted(-self.length, -np.arange(SEGMENT), "left")
        self.steps = int(self.length[0]) if len(order) else 0
        self.classes = classes[np.minimum(begin[order][:, None] + np.arange(SEGMENT), len(classes) - 1)]
        self.last = (nth == counts[text] - 1)[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.rows = [place[nth == i] for i in range(int(counts.max()) if len(counts) else 0)]  # of each text's i-th segment
        self.texts = [text[nth == i] for i in range(len(self.rows))]

    def chances(self, model: Markov) -> tuple[np.ndarray, np.ndarray]:
        """How each state favours the t-th class of each segment, as a share of
        the most favourable state; and the logarithm of what that leaves out.
        Products of such shares stay near 1 and need scaling now and then only."""
        top = model.emit.max(axis=1)
        inside = np.arange(SEGMENT) < self.length[:, None]
        return (model.emit / top[:, None]).astype(np.float32)[self.classes.T[: self.steps]], np.where(inside, np.log(top)[self.classes], 0).sum(axis=1)

    def carry(self, model: Markov, chances: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """State chances before each segment, its effect on them, and the
        natural logarithm of each text's likelihood."""
        n, k = self.classes.shape[0], len(model.start)
        chances, scale = chances or self.chances(model)
        effect = np.tile(np.eye(k, dtype=np.float32), (n, 1, 1))
        follow, ones = model.follow.astype(np.float32), np.ones(k * k, np.float32)
        for t in range(self.steps):
            m = self.at_least[t]
            now = effect[:m] * chances[t, :m, None, :]
            np.matmul(now.reshape(-1, k), follow, out=effect[:m].reshape(-1, k))
            if t % 4 == 3 or t == self.steps - 1:
                size = effect.reshape(n, -1) @ ones
                effect /= size[:, None, None]
                scale = scale + np.log(size)
        before = np.zeros((n, k), np.float32)
        state = np.tile(model.start, (len(self.texts[0]) if self.texts else 0, 1))
        likelihood = np.zeros(len(state))
        for rows, texts in zip(self.rows, self.texts):
            before[rows] = state[texts]
            after = np.einsum("ij,ijk->ik", state[texts], effect[rows])
            total = after.sum(axis=1)
            state[texts] = after / total[:, None]
            likelihood[texts] += np.log(total) + scale[rows]
        return before, effect, likelihood

    def expect(self, model: Markov) -> list[np.ndarray]:
        """Expected counts, a row for each: first states, followers of each
        state, and each state's emissions of every class."""
        chances, scale = self.chances(model)
        before, effect, likelihood = self.carry(model, (chances, scale))
        k, n = len(model.start), len(before)
        later = np.ones((n, k), np.float32)  # how well each next state explains what follows
        for i in range(len(self.rows) - 2, -1, -1):
            after = np.full(len(likelihood), -1)
            after[self.texts[i + 1]] = self.rows[i + 1]
            has = after[self.texts[i]] >= 0
            rows, next_ = self.rows[i][has], after[self.texts[i]][has]
            value = np.einsum("ijk,ik->ij", effect[next_], later[next_])
            later[rows] = value / value.max(axis=1)[:, None]
        follow, ones = model.follow.astype(np.float32), np.ones(k, np.float32)
        back = np.ascontiguousarray(follow.T)
        states = np.zeros((self.steps, n, k), np.float32)
        state = before
        for t in range(self.steps):
            m = self.at_least[t]
            now = np.multiply(state[:m], chances[t, :m], out=states[t, :m])
            if t % 4 == 3:
                now /= (now @ ones)[:, None]
            state = now @ follow
        followers = np.zeros((k, k))
        for t in range(self.steps - 1, -1, -1):
            m = self.at_least[t]
            value, now = later[:m] @ back, states[t, :m]
            now /= ((now * value) @ ones)[:, None]
            ended = self.last[:m] & (self.length[:m] == t + 1)
            followers += now.T @ later[:m] - now[ended].T @ later[:m][ended]
            now *= value
            np.multiply(value, chances[t, :m], out=later[:m])
            if t % 4 == 0:
                later[:m] /= (later[:m] @ ones)[:, None]
        inside = np.arange(self.steps)[:, None] < self.length
        classes, weights = self.classes.T[: self.steps][inside], states[inside]
        emitted = [np.bincount(classes, weights[:, i], len(model.emit)) for i in range(k)]
        first = states[0, self.rows[0]].sum(axis=0)
        return [first, *(model.follow * followers), *emitted]


def _texts(batch: pa.RecordBatch, tokens: int = 200_000):
    """Classes and sizes of some texts at a time."""
    sizes = batch.column("n_tokens").to_numpy()
    ends = np.cumsum(sizes)
    a = 0
    while a < len(sizes):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - sizes[a] + tokens)))
        yield a, b, np.frombuffer(b"".join(batch.column("classes").slice(a, b - a).to_pylist()), np.uint16).astype(np.int64), sizes[a:b]
        a = b


def train(texts: DataFrame, model: Markov, classes: np.ndarray, rounds: int, trust: float = 100.0) -> Markov:
    """Baum-Welch over all ``texts``.  Each state's emissions lean on the
    overall shares of the ``classes`` as if ``trust`` more words had been seen."""
    k = len(model.start)
    for _ in range(rounds):
        now = texts.sparkSession.sparkContext.broadcast(model)

        def count(batches, now=now):
            total = None
            for batch in batches:
                for _, _, found, sizes in _texts(batch):
                    part = Segments(found, sizes).expect(now.value)
                    total = part if total is None else [a + b for a, b in zip(total, part)]
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total, pa.list_(pa.float64()))], ["row", "values"])

        sums = summed(texts.mapInArrow(count, "row int, values array<double>"))
        now.unpersist()
        if not sums:
            break
        share = lambda x: (x + 1) / (x + 1).sum()
        emit = np.array([sums[1 + k + i] for i in range(k)]).T + trust * classes[:, None]
        model = Markov(share(sums[0]), np.array([share(sums[1 + i]) for i in range(k)]), emit / emit.sum(axis=0))
    return model


def score_texts(docs: DataFrame, held_out: Column, states: int = 8, rounds: int = 5, frequent: int = 20_000) -> DataFrame:
    """The log10 probability of every text (``score``) under a model trained on
    the rows for which ``held_out``, a condition on doc_id, isn't true.

    Tokens are the words and one end.  Also given: n_tokens, n_known (tokens
    seen in training), train_tokens and ``base_score``, the log10 probability
    by single token counts with one added.  Words that make up one
    ``frequent``-th of the training text or more, at most that many, are
    classes of their own and are looked up in memory; the counts of all others
    are joined to their texts.  A NULL text has an end only.  All rows are
    scored, repeated ones and those without a doc_id too."""
    spark = docs.sparkSession
    base = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = materialize(count_words(base.filter("not held_out")), "words")
    ends = base.filter("not held_out").count()
    whole = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    train_tokens, distinct = (whole[0] or 0) + ends, whole[1] + (ends > 0)
    often = counts.filter(F.col("n") * frequent >= train_tokens)
    top = {r["word"]: (i, r["n"]) for i, r in enumerate(often.orderBy(F.desc("n"), "word").collect())}  # at most ``frequent`` rows
    rest = counts.join(often.select("word"), "word", "left_anti") if top else counts
    shared = {r["ending"]: (r["n"], r["v"]) for r in rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}  # a row an ending
    sizes = np.zeros(len(top) + ENDINGS + 1)
    room = np.zeros(len(top) + ENDINGS + 1)  # what the counts of a class's words add up to, with one added to each and one for new words
    for i, n in top.values():
        sizes[i] = n
    room[: len(top)] = sizes[: len(top)] + 1
    room[len(top) : -1] = 1
    for i, (n, v) in shared.items():
        sizes[len(top) + i], room[len(top) + i] = n, n + v + 1
    sizes[-1], room[-1] = ends, ends + 1
    classes = (sizes + 1) / (sizes + 1).sum()
    table = spark.sparkContext.broadcast(({w: i for w, (i, _) in top.items()}, np.log10(sizes + 1), np.log10(room)))

    def encode(batches):
        frequent_words, count_log, room_log = table.value
        end, own, task, row = len(room_log) - 1, len(frequent_words), TaskContext.get().partitionId(), 0
        known = _Known(frequent_words)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts):
                if len(known) > 500_000:
                    known = _Known(frequent_words)
                words = [words_of(x) for x in texts[a:b]]
                lengths = np.fromiter(map(len, words), np.int64, len(words))
                codes = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, int(lengths.sum()))
                kind, word = np.frombuffer(known.classes, np.int64)[codes], np.frombuffer(known.words, np.int64)[codes]
                text = np.repeat(np.arange(b - a), lengths)
                rare = kind >= own
                weigh = lambda x: np.bincount(text, x, b - a)
                seen = np.bincount(text[~rare], minlength=b - a) + (count_log[end] > 0)
                rare_ends = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=b - a))])
                sequence = np.insert(kind, np.cumsum(lengths), end).astype(np.uint16)
                cuts = np.cumsum(lengths + 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array((task << 40) + row + np.arange(b - a)), batch.column("doc_id").slice(a, b - a), batch.column("held_out").slice(a, b - a),
                    pa.array(lengths + 1), pa.array(seen, pa.int64()), pa.array(weigh(np.where(rare, 0, count_log[kind])) + count_log[end]),
                    pa.array(weigh(np.where(rare, room_log[kind], 0))), pa.array([sequence[e - n : e].tobytes() for e, n in zip(cuts, lengths + 1)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(word[rare])),
                ], ["row", "doc_id", "held_out", "n_tokens", "n_often", "often_log", "room_log", "classes", "rare"])
                row += b - a

    kind = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_often bigint, often_log double, room_log double, classes binary, rare array<bigint>"
    texts = materialize(base.mapInArrow(encode, kind), "classes")
    model = train(texts.filter("not held_out").select("n_tokens", "classes"), first_model(states, classes), classes, rounds)
    final = spark.sparkContext.broadcast(model)

    # Less frequent words only: no word has many rows.
    found = texts.select("row", F.explode("rare").alias("word")).join(rest.select("word", "n"), "word")
    found = found.groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))

    def likelihood(batches):
        for batch in batches:
            logs = [Segments(found, sizes).carry(final.value)[2] for _, _, found, sizes in _texts(batch)]
            columns = ["row", "doc_id", "held_out", "n_tokens", "n_often", "often_log", "room_log"]
            if logs:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(np.concatenate(logs) / np.log(10))], [*columns, "class_log"])

    scored = texts.drop("rare").mapInArrow(likelihood, kind.split(", classes")[0] + ", class_log double").join(found, "row", "left")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_often") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("often_log") + rare_log - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (F.col("class_log") + rare_log - F.col("room_log")).alias("score"),
    )
