"""The as-of join against a plain search, and the likeness of titles."""

from __future__ import annotations

import random
import re

import pytest

from starmart.operators.asof import as_of
from starmart.plans import likeness


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_earlier_row(spark, partitions):
    rng = random.Random(3)
    users = ["busy"] * 6 + ["a", "b", None]
    plays = [(i, rng.choice(users), rng.choice([None, *range(60)])) for i in range(500)]
    plays += plays[:20]
    starts = [("busy", t, f"v{t}") for t in range(5, 60, 9)] + [("a", 30, None), ("a", 30, "x"), ("c", 1, "y"), (None, 1, "z"), ("b", None, "w")]
    left = spark.createDataFrame(plays, "n int, user string, t int")
    right = spark.createDataFrame(starts, "user string, since int, value string")

    def latest(user, t):
        found = [(s, v is not None, v) for u, s, v in starts if None not in (u, s, user, t) and u == user and s <= t]
        s, _, v = max(found, default=(None, None, None))
        return s, v

    got = as_of(left, right, "user", "t", "since", partitions)
    assert got.columns == ["n", "user", "t", "since", "value"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((n, u, t, *latest(u, t)) for n, u, t in plays), key=repr)


def test_as_of_without_rows_on_a_side(spark):
    left, right = spark.createDataFrame([("a", 1)], "user string, t int"), spark.createDataFrame([("a", 0)], "user string, since int")
    assert [tuple(r) for r in as_of(left, right.limit(0), "user", "t", "since").collect()] == [("a", 1, None)]
    assert as_of(left.limit(0), right, "user", "t", "since").collect() == []


@pytest.mark.parametrize("at_least", [0.3, 0.5, 0.8, 1.0])
def test_likely_songs_equal_a_full_comparison(spark, at_least):
    rng = random.Random(5)
    words = ["the", "the", "of", "love", "night", "été", "ete", "ночь", "7", "rain"]
    text = lambda: rng.choice([" ", "-", ", "]).join(rng.choices(words, k=rng.randint(0, 5)))
    songs = [(f"S{rng.randint(0, 90):02}", text(), text(), rng.choice([None, 0.5, 200.0, 200.0, 200.0])) for _ in range(150)] + [("S0", None, "the", 9.0)]
    plays = list({(text().upper(), text()) for _ in range(80)} | {(t.upper(), a + "!") for _, t, a, _ in songs[:20]}) + [(None, "the"), ("the", None)]
    got = likeness.likely_songs(
        spark.createDataFrame([(s, a, 2) for s, a in plays], "song string, artist string, plays long"),
        spark.createDataFrame(songs, "song_id string, title string, artist_name string, duration double"), at_least,
    )
    split = lambda t: set(re.split(r"[-,! ]+", t.lower().strip("!, -"))) - {""}
    alike = lambda a, b: len(split(a) & split(b)) / max(1, len(split(a) | split(b)))
    want = []
    for song, artist in plays:
        if None in (song, artist):
            continue
        found = [(-min(alike(song, t), alike(artist, a)), i, t, a) for i, t, a, d in songs if (d or 0) >= 1 and None not in (t, a)]
        less, *record = min(found)
        if -less >= at_least:
            want.append((song, artist, 2, *record, -less))
    assert len(want) > 5
    assert sorted(map(tuple, got.collect())) == sorted(want)
