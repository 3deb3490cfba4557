"""Properties of the star builds: repeated or repartitioned input and the
session time zone do not change the tables."""

from __future__ import annotations

from starmart import jobs
from starmart.plans import star


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_and_repartitioned_input_gives_same_fact(spark, sf_small):
    events = jobs.read_table(spark, sf_small, "app_events")
    songs = jobs.read_table(spark, sf_small, "song_records")
    base = _rows(star.fact_songplays(events, songs))
    noisy_events = events.unionByName(events).repartition(7)
    noisy_songs = songs.unionByName(songs).repartition(3)
    assert _rows(star.fact_songplays(noisy_events, noisy_songs)) == base


def test_session_time_zone_has_no_effect(spark, sf_small):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_rows(jobs.dim_time(spark, sf_small)), _rows(jobs.daily_active_users(spark, sf_small))]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = [_rows(jobs.dim_time(spark, sf_small)), _rows(jobs.daily_active_users(spark, sf_small))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
