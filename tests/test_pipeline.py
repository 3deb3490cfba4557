"""Staging loads, the star build and the full refresh on stored tables."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.sources.events import BadRecordsError
from starmart.sources.tables import Warehouse
from starmart.spec import ALL_TABLES, SONGPLAYS


def _snapshot(wh):
    out = {}
    for spec in ALL_TABLES:
        out[spec.name] = sorted((tuple(r) for r in wh.table(spec.name).collect()), key=repr)
    return out


def test_full_refresh_fails_before_dropping(spark, odd_dir):
    wh = Warehouse(spark)
    jobs.full_refresh(spark, odd_dir, warehouse=wh)
    before = wh.table("songplays").count()
    with pytest.raises(BadRecordsError):
        jobs.full_refresh(spark, odd_dir, max_bad=0, warehouse=wh)
    assert wh.table("songplays").count() == before


def test_build_star_twice_keeps_ids_unique(spark, sf_small):
    wh = Warehouse(spark)
    counts = {r.table_name: (r.row_count, r.distinct_keys) for r in jobs.build_star(spark, sf_small, warehouse=wh).collect()}
    n = counts["songplays"][0]
    assert counts["songplays"] == (n, n)
    jobs.build_star(spark, sf_small, warehouse=wh)
    ids = wh.table("songplays").select("songplay_id")
    assert ids.count() == 2 * n and ids.distinct().count() == 2 * n


def test_fact_layout_is_bucketed(spark, sf_small):
    wh = Warehouse(spark)
    jobs.build_star(spark, sf_small, warehouse=wh)
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('songplays')}").collect()}
    assert "song_id" in desc.get("Bucket Columns", "")
    assert "start_time" in desc.get("Sort Columns", "")
    # joining two tables bucketed on song_id needs no shuffle of the bucketed side
    plan = wh.table("songplays").groupBy("song_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_not_null_enforced(spark):
    wh = Warehouse(spark)
    bad = spark.createDataFrame([(None, "x")], "song_id string, artist_id string")
    from starmart.spec import SONGS
    with pytest.raises(Exception, match="NOT NULL violated: songs.song_id"):
        wh.append(SONGS, bad.selectExpr("song_id", "'t' as title", "artist_id", "1 as year", "cast(1 as decimal(18,0)) as duration"))


def test_load_staging_counts(spark, odd_dir):
    sf_small = odd_dir
    wh = Warehouse(spark)
    out = {r.table_name: r for r in jobs.load_staging(spark, sf_small, max_bad=10**9, warehouse=wh).collect()}
    assert out["staging_events"].rows_loaded == wh.table("staging_events").count()
    assert out["staging_events"].bad_records > 0
    again = {r.table_name: r for r in jobs.load_staging(spark, sf_small, max_bad=10**9, warehouse=wh).collect()}
    assert wh.table("staging_events").count() == 2 * again["staging_events"].rows_loaded
    with pytest.raises(BadRecordsError):
        jobs.load_staging(spark, sf_small, max_bad=0, warehouse=Warehouse(spark))


def test_users_current_upsert_keeps_latest(spark, sf_small):
    from starmart.plans import history
    wh = Warehouse(spark)
    events = spark.read.parquet(f"{sf_small}/app_events.parquet")
    first = events.where("ts < 1800000000000")
    later = events.where("ts >= 1800000000000 or ts is null")
    history.upsert_users_current(wh, first)
    merged = {r.user_id: tuple(r) for r in history.upsert_users_current(wh, later).collect()}
    direct = {r.user_id: tuple(r) for r in history.users_current(events).collect()}
    assert merged == direct
