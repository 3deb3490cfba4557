"""Approximate answers against exact counts, and the repeatable sample."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions import utc_date
from starmart.plans import approx, audience
from starmart.plans.reports import PLAY
from starmart.sources.tables import Warehouse


def test_listeners_per_song_within_bounds(spark, sf_mid):
    got = {(r.song, r.artist): r for r in jobs.approx_listeners_per_song(spark, sf_mid).collect()}
    ev = spark.read.parquet(f"{sf_mid}/app_events.parquet")
    exact = (
        ev.where((F.col("page") == PLAY) & F.col("song").isNotNull() & F.col("artist").isNotNull()
                 & F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    within5 = 0
    for r in exact:
        g = got[(r.song, r.artist)]
        assert g.plays == r.plays
        err = abs(g.listeners_est - r.n) / r.n
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.99 * len(exact)


def test_daily_users_within_three_percent(spark, sf_mid):
    got = {r.day: r for r in jobs.approx_daily_users(spark, sf_mid).collect()}
    exact = jobs.daily_active_users(spark, sf_mid).groupBy("day").agg(F.sum("events").alias("events")).collect()
    ev = spark.read.parquet(f"{sf_mid}/app_events.parquet").where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != "")
    )
    users = {r.day: r.n for r in ev.groupBy(utc_date("ts").alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(got) == set(users)
    for r in exact:
        assert got[r.day].events == r.events
        assert abs(got[r.day].users_est - users[r.day]) <= 0.03 * users[r.day]


def test_rolling_audience_within_three_percent(spark, sf_mid):
    ev = spark.read.parquet(f"{sf_mid}/app_events.parquet")
    rows = ev.where((F.col("page") == PLAY) & (F.col("user_id") != "") & F.col("ts").isNotNull()).select(utc_date("ts").alias("day"), "user_id").distinct().collect()
    listeners = defaultdict(set)
    for r in rows:
        listeners[r.day].add(r.user_id)
    got = {r.day: r for r in jobs.rolling_audience(spark, sf_mid).collect()}
    assert set(got) == set(listeners)
    for day, r in got.items():
        for estimate, span in ((r.listeners_7d, 7), (r.listeners_28d, 28)):
            exact = len(set().union(*(listeners.get(day - dt.timedelta(n), ()) for n in range(span))))
            assert abs(estimate - exact) <= max(1, 0.03 * exact)


def test_daily_listeners_merge_late_and_repeated_events(spark):
    day = 86_400_000
    # 100,000 listeners on the first day: far more than a sketch holds one by one.
    many = spark.range(100_000).select(F.lit(PLAY).alias("page"), F.col("id").cast("string").alias("user_id"), F.lit(0).cast("long").alias("ts"))
    late = spark.createDataFrame([(PLAY, "x", 0), (PLAY, "5", 6 * day), (PLAY, "y", 7 * day), (PLAY, "", 9 * day), (PLAY, None, 9 * day), ("Home", "z", 9 * day), (PLAY, "z", None)], "page string, user_id string, ts long")
    wh = Warehouse(spark)
    for events in (many, late, late, many):
        days = audience.store_daily_listeners(wh, events)
    first, sixth, seventh = sorted(map(tuple, audience.rolling_audience(days).collect()))
    assert days.selectExpr("max(length(listeners))").first()[0] < 70_000
    assert abs(first[1] - 100_001) < 3_000 and first[1:] == (first[1], first[1])
    assert sixth[1:] == first[1:] and seventh[1] == 2 and abs(seventh[2] - 100_002) < 3_000


def test_heavy_hitters_among_more_pairs_than_are_tracked(spark):
    # With a share of 0.01 a sketch tracks 1,000 pairs; here are 50,000.
    rare = spark.range(50_000).selectExpr("concat('s', id) song", "'a' artist")
    some = spark.range(100_000).selectExpr("concat('h', id % 50) song", "if(id % 50 < 25, 'a', 'b') artist")
    edge = spark.range(1_500).selectExpr("'1:a' song", "'' artist").union(spark.range(1_490).selectExpr("'1:' song", "'a' artist"))
    plays = rare.union(some).union(edge).withColumn("page", F.lit(PLAY)).repartition(6)
    share = 1_500 / 152_990
    got = {(r.song, r.artist): r.plays_est for r in approx.heavy_hitter_songs(plays, share).collect()}
    assert got == {**{(f"h{i}", "a" if i < 25 else "b"): 2_000 for i in range(50)}, ("1:a", ""): 1_500}
    assert approx.heavy_hitter_songs(plays.limit(0)).collect() == []


def test_session_quantiles_rank_error(spark, sf_mid):
    sessions = jobs.session_summary(spark, sf_mid)
    ev = spark.read.parquet(f"{sf_mid}/app_events.parquet").where(F.col("session_id").isNotNull())
    levels = ev.groupBy("session_id").agg(F.max(F.struct("ts", "level")).alias("l")).select(
        "session_id", F.col("l.level").alias("level"))
    rows = sessions.join(levels, "session_id").collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r.level, []).append(r)
    got = jobs.approx_session_length_quantiles(spark, sf_mid).collect()
    assert len(got) == 3 * len(by_level)
    for g in got:
        group = by_level[g.level]
        n = len(group)
        assert g.session_count == n
        for value, field in ((g.seconds_q, "seconds"), (g.plays_q, "plays")):
            vals = sorted(getattr(r, field) for r in group if getattr(r, field) is not None)
            target = math.ceil(g.q * len(vals))
            lo = sum(v < value for v in vals)
            hi = sum(v <= value for v in vals)
            # some rank of the value lies within 1% of n of the exact rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_repeatable_and_sized(spark, sf_mid):
    a = jobs.sample_plays(spark, sf_mid, fraction=0.1, seed=7)
    b = jobs.sample_plays(spark, sf_mid, fraction=0.1, seed=7)
    ra = sorted(tuple(r)[1:] for r in a.collect())
    assert ra == sorted(tuple(r)[1:] for r in b.collect())
    n = jobs.fact_songplays(spark, sf_mid).count()
    k = len(ra)
    sd = math.sqrt(n * 0.1 * 0.9)
    assert abs(k - 0.1 * n) <= 4 * sd
    other = jobs.sample_plays(spark, sf_mid, fraction=0.1, seed=8).count()
    assert other != k or sorted(tuple(r)[1:] for r in jobs.sample_plays(spark, sf_mid, 0.1, 8).collect()) != ra
