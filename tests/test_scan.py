"""The balanced ordered scan against a plain sequential scan."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.operators.scan import ordered_scan


def _data(seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        # one hot group holds a third of the rows
        g = "hot" if i % 3 == 0 else f"u{rnd.randint(0, 40)}"
        rows.append((g, rnd.randint(0, 500), rnd.choice(["free", "paid", None]), i))
    rows.append((None, 5, "free", 99999))
    return rows


def test_scan_matches_sequential(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "g string, t int, level string, id int")
    got = ordered_scan(
        df, ["g"], ["t", "id"], ["level", "t"],
        new_segment=lambda p, c: (c("t") - p("t") > 20) | ~p("level").eqNullSafe(c("level")),
        partitions=7,
    ).collect()
    got = {r.id: r for r in got}

    key = lambda r: ((r[0] is not None, r[0] or ""), r[1], r[3])
    ordered = sorted(rows, key=key)
    seg = None
    for gidx, r in enumerate(ordered):
        prev = ordered[gidx - 1] if gidx else None
        first = prev is None or prev[0] != r[0]
        if first or (r[1] - prev[1] > 20) or prev[2] != r[2]:
            seg = gidx
        g = got[r[3]]
        assert g._gidx == gidx
        assert g._first == first
        assert g.prev_level == (None if first else prev[2])
        assert g.prev_t == (None if first else prev[1])
        assert g._segment == seg
