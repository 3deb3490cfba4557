"""Grouping the spelling variants of words.

A word is marked with an end sign and turned through all its rotations.
Where two words differ in one letter, the rotations that begin right after it
are equal up to that letter: it comes last, and is skipped.  A word that lacks
the letter has that same rotation whole.  With all rotations sorted, the words
one edit apart therefore stand next to each other, and each such group holds
at most one word for each letter of the alphabet.

A word's form is its most frequent neighbour, if that is much more frequent
than the word itself; following forms to the end gives its root."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize

#: Letters of Latin-1; A-Z become lower case, all else parts words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
END = "$"
#: Different words that a task remembers before it passes their counts on.
MOST_WORDS = 150_000


def folded(text: str | None) -> bytes:
    """One byte for each character: a letter, or a blank between words."""
    return (text or "").encode("latin-1", "replace").translate(FOLD)


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Words of all texts with the number of times they occur (``word``, ``n``),
    without shorter and rarer ones.

    Words are runs of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case.  NULL and empty texts have none; repeated rows count each time."""
    long = re.compile(rb"[^ ]{%d,}" % least_length)

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for word, n in Counter(long.findall(folded(text.as_py()))).items():
                    found[word] += n
                if len(found) > MOST_WORDS:
                    yield _counts(found)
                    found = Counter()
        yield _counts(found)

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _counts(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def rotations(words: DataFrame) -> DataFrame:
    """A row for each rotation of each word: ``turned`` is the rotation whole, or
    without the letter that comes last.  ``skips`` tells which: 0 whole, 1 for
    a letter, 2 for a letter equal to the one before it.  Leaving out either
    of two equal letters gives the same word, so only one of them counts."""
    size, at, word = F.char_length("word"), F.col("at"), F.col("word")
    part = lambda first, n: F.substring(word, first, n)
    turned = words.select("word", "n", size.alias("size"), F.explode(F.sequence(F.lit(0), size)).alias("at"))
    whole = F.struct(F.concat(part(at + 1, F.col("size")), F.lit(END), part(F.lit(1), at)).alias("turned"), F.lit(0).alias("skips"))
    again = (at > 0) & (part(at, F.lit(1)) == part(at + 1, F.lit(1)))
    skipped = F.struct(F.concat(part(at + 2, F.col("size")), F.lit(END), part(F.lit(1), at)).alias("turned"), F.when(again, 2).otherwise(1).alias("skips"))
    both = F.when(at < F.col("size"), F.array(whole, skipped)).otherwise(F.array(whole))
    return turned.select("word", "n", F.inline(both))


def neighbours(words: DataFrame) -> DataFrame:
    """For each word that has any: n_near, how many words are one inserted,
    deleted or replaced letter away, and the most frequent of them (``near``,
    ``near_n``; of equally frequent ones the first in code-point order)."""
    member = F.struct((-F.col("n")).alias("order"), "word", "skips")
    groups = rotations(words).groupBy("turned").agg(F.collect_list(member).alias("members")).filter(F.size("members") > 1)
    # Two words that skip a letter, or one that skips it and the one that is whole.
    meet = lambda a, b: (a["word"] != b["word"]) & ((a["skips"] * b["skips"] > 0) | (a["skips"] + b["skips"] == 1))
    near = F.transform("members", lambda a: F.struct(a["word"].alias("word"), F.filter("members", lambda b: meet(a, b)).alias("near")))
    found = groups.select(F.inline(near)).filter(F.size("near") > 0).select("word", F.size("near").alias("n"), F.array_min("near").alias("best"))
    best = found.groupBy("word").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))
    return best.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.order")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``, which must
    not lead in a circle.  Every round doubles the steps taken."""
    reached = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if further.filter("moved").isEmpty():
            return further.select("word", "root")
        reached = further.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """For each different word of ``words`` (``word``, ``n``): n_near, how many
    others are one letter away; ``form``, the most frequent of them if it is at
    least ``times`` as frequent (else NULL), and its count form_n; and ``root``,
    where forms lead in the end (the word itself if it has none).

    ``times`` must be over 1.  Rows without a word or count are left out, and
    counts of repeated words added up.  No words give no rows."""
    words = materialize(words.filter("word is not null and n is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    chosen = F.col("near_n") >= times * F.col("n")
    joined = words.join(neighbours(words), "word", "left").select(
        "word", F.when(chosen, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(chosen, F.col("near_n")).alias("form_n")
    )
    joined = materialize(joined, "forms")
    found = roots(joined.filter("form is not null"))
    return joined.join(found, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
