"""Inserts by position, nightly loads and erasure on stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.constraints import coerce_to_schema
from starmart.plans import erasure, incremental, star
from starmart.sources.tables import Warehouse
from starmart.spec import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from tests.compare import rows_of_spark

DIMENSIONS = ((USERS, star.dim_users, STAGING_EVENTS), (TIME, star.dim_time, STAGING_EVENTS), (SONGS, star.dim_songs, STAGING_SONGS), (ARTISTS, star.dim_artists, STAGING_SONGS))


def assert_star_equals_a_rebuild(wh):
    facts = star.fact_rows(wh.rows(STAGING_EVENTS), wh.rows(STAGING_SONGS))
    assert rows_of_spark(wh.rows(SONGPLAYS), star.FACT_COLUMNS) == rows_of_spark(facts, star.FACT_COLUMNS)
    ids = [r[0] for r in wh.rows(SONGPLAYS).select("songplay_id").collect()]
    assert len(set(ids)) == len(ids)
    for spec, build, staged in DIMENSIONS:
        assert rows_of_spark(wh.rows(spec)) == rows_of_spark(build(wh.rows(staged))), spec.name


def fact_ids(wh):
    return {tuple(r)[1:]: r[0] for r in wh.rows(SONGPLAYS).collect()}


# --- inserts by position ------------------------------------------------------------

LISTED = ["user_agent", "session_id", "artist_id", "song_id", "user_id", "start_time"]


def plays(spark, users):
    """Columns have names of other columns, as a query's result may."""
    rows = [("agent", 7, "AR1", "SO1", u, "2027-01-01 00:00:00") for u in users]
    return spark.createDataFrame(rows, "user_id string, level int, song_id string, artist_id string, a string, a2 string").toDF("user_id", "level", "song_id", "artist_id", "x", "X")


def test_insert_matches_by_position_and_numbers_rows(spark):
    wh = Warehouse(spark)
    wh.insert_select(SONGPLAYS, LISTED, plays(spark, ["b", "a", "a"]))
    wh.insert_select(SONGPLAYS, LISTED, plays(spark, ["0"]))
    wh.insert_select(SONGPLAYS, LISTED, plays(spark, ["0"]).limit(0))
    rows = sorted(wh.rows(SONGPLAYS).collect())
    assert [(r.songplay_id, r.user_id) for r in rows] == [(0, "a"), (1, "a"), (2, "b"), (3, "0")]
    assert {(r.user_agent, r.session_id, r.artist_id, r.song_id, r.level, r.location, str(r.start_time)) for r in rows} == {
        ("agent", "7", "AR1", "SO1", None, None, "2027-01-01 00:00:00")}


def test_insert_with_listed_identity_and_without_one(spark):
    wh = Warehouse(spark)
    given = plays(spark, ["a"]).select(F.lit(40), "*")
    wh.insert_select(SONGPLAYS, ["songplay_id", *LISTED], given)
    wh.insert_select(SONGPLAYS, LISTED, plays(spark, ["b"]))
    assert {(r.songplay_id, r.user_id) for r in wh.rows(SONGPLAYS).collect()} == {(40, "a"), (41, "b")}
    wh.insert_select(SONGS, ["artist_id", "song_id"], spark.createDataFrame([("AR1", "SO1")], "song_id string, artist_id string"))
    assert tuple(wh.rows(SONGS).first()) == ("SO1", None, "AR1", None, None)


@pytest.mark.parametrize(("columns", "users", "error"), [
    (LISTED[:-1], ["a"], "5 columns are listed"), ([*LISTED, "level"], ["a"], "7 columns are listed"), ([*LISTED[:-1], "nothing"], ["a"], "nothing"),
    ([*LISTED[:-1], "user_id"], ["a"], "twice"), (LISTED, ["a", None], "NOT NULL violated: songplays.user_id"),
])
def test_failed_insert_adds_nothing(spark, columns, users, error):
    wh = Warehouse(spark)
    wh.insert_select(SONGPLAYS, LISTED, plays(spark, ["first"]))
    with pytest.raises(Exception, match=error):
        wh.insert_select(SONGPLAYS, columns, plays(spark, users))
    assert [r.user_id for r in wh.rows(SONGPLAYS).collect()] == ["first"]


# --- nightly loads ------------------------------------------------------------------

def delivery(spark, folder):
    return [jobs.read_table(spark, folder, name) for name in ("event_files", "log_jsonpaths", "song_files")]


def test_earlier_plays_match_songs_delivered_later(spark):
    wh = Warehouse(spark)
    incremental._ensure_tables(wh)
    columns = STAGING_EVENTS.column_names
    play = {"page": "NextSong", "user_id": "1", "session_id": "2", "song": "Late", "artist": "Band", "ts": 1000}
    event = spark.createDataFrame([tuple(play.get(c) for c in columns)], ", ".join(f"{c} {'bigint' if c == 'ts' else 'string'}" for c in columns))
    wh.append(STAGING_EVENTS, event)
    lines = spark.createDataFrame([], "path string, line_no int, line string")
    paths = spark.createDataFrame([(i + 1, f"$['{c}']") for i, c in enumerate(columns)], "position int, json_path string")
    song = '{"song_id": "SO1", "artist_id": "AR1", "num_songs": 1, "title": "Late", "artist_name": "Band", "duration": 9.5}'
    files = spark.createDataFrame([("a.json", song), ("b.json", "{broken")], "path string, content string")
    incremental.incremental_star_load(wh, lines, paths, files)
    assert [(r.song_id, r.user_id) for r in wh.rows(SONGPLAYS).collect()] == [("SO1", "1")]
    assert [r.path for r in wh.table(incremental.RECORD_REJECTS).collect()] == ["b.json"]


# --- erasure --------------------------------------------------------------------------


def test_days_without_other_plays_are_dropped(spark):
    wh = Warehouse(spark)
    for user, day in (("a", 1), ("b", 1), ("a", 2), ("b", None)):
        play = ("agent", "7", "AR1", "SO1", user, f"2027-01-0{day} 00:00:00" if day else None)
        wh.insert_select(SONGPLAYS, LISTED, spark.createDataFrame([play], ", ".join(f"c{i} string" for i in range(6))))
    users = spark.createDataFrame([("a",)], "user_id string")
    assert wh.delete_rows(SONGPLAYS, users) == 2
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.name('songplays')}").collect()] == ["start_date=2027-01-01", "start_date=__HIVE_DEFAULT_PARTITION__"]
    assert wh.delete_rows(SONGPLAYS, spark.createDataFrame([("b",)], "user_id string")) == 2
    assert wh.row_count("songplays") == 0
