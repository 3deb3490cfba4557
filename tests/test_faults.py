"""Odd input and overlapping work that must not change or lose data."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starmart.functions import epoch_ms_to_timestamp
from starmart.operators import constraints
from starmart.plans import history, quality, reports
from starmart.sources.events import BadRecordsError
from starmart.sources.files import read_log_lines
from starmart.sources.jsonrecords import parse_object_sequence, parse_single_object
from starmart.sources.tables import Warehouse, replace_partition
from starmart.streaming import jobs as streams

EVENT = "user_id string, ts bigint, page string, level string, session_id string, song string, artist string, firstName string, lastName string, gender string"


def events(spark, *rows):
    """(user_id, ts, page, level) with empty other columns."""
    return spark.createDataFrame([(*r, "1", "s", "a", None, None, None) for r in rows], EVENT)


@pytest.mark.parametrize(("text", "one", "several"), [
    ('{"a":1}', True, 1), ('{"a":1}]xyz', False, None), ('{"a":1}]', False, None), ('{"a":1},{"b":2}', False, None), ('{"a":1} \n{"b":2}', False, 2),
    (' {"t":"a} {b"}\n', True, 1), ('{"t":"a} {b"}{"t":"\\"} {"}', False, 2), ("[1]", False, None), ("", False, None), ('{"a":1},9', False, None), (None, False, None),
])
def test_only_whole_objects_are_records(spark, text, one, several):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_single_object(F.col("t"))[1].alias("one"), parse_object_sequence(F.col("t")).cast("array<string>").alias("all")
    ).first()
    assert row.one == one and (None if row["all"] is None else len(row["all"])) == several
    if several and "t" in text:
        assert json.loads(row["all"][0])["t"] == "a} {b"


def test_times_beyond_the_usual(spark):
    found = spark.createDataFrame([(1_770_000_000_000_000,), (2**62,), (-1,)], "ts bigint").select(epoch_ms_to_timestamp("ts").cast("string")).collect()
    assert [r[0] for r in found] == ["+58059-01-25 02:40:00", None, "1969-12-31 23:59:59"]


def test_minutes_weeks_and_keys_do_not_follow_the_session_zone(spark):
    at = 1_520_734_500_000  # 2018-03-11 02:15 UTC, an hour that Los Angeles skips
    rows = events(spark, ("u", at, "NextSong", "free"))
    assert reports.active_listeners_per_minute(rows).first()["minute"] == dt.datetime(2018, 3, 11, 2, 15)
    assert reports.weekly_retention(rows).first()["cohort"] == dt.date(2018, 3, 5)
    time = rows.union(rows).select(epoch_ms_to_timestamp("ts").alias("start_time"))
    assert constraints.primary_key_audit({"time": time}, {"time": "start_time"}).first()["key_value"] == "2018-03-11 02:15:00"


def test_late_lines_go_by_the_name_of_the_file(spark):
    line = '{"ts":1520734500000}'
    paths = ["2018-03-11/2018-03-12-events.json", "2018-03-12/2018-03-11-events.json", "2018-03-12/events.json", "2018-99-99.json"]
    found = quality.late_log_lines(spark.createDataFrame([(p, 1, line) for p in paths], "path string, line_no int, line string")).collect()
    assert [(r.path, r.max_lag_days) for r in found] == [(paths[0], 1)]


def test_latest_event_of_a_second_wins(spark):
    wh = Warehouse(spark)
    history.upsert_users_current(wh, events(spark, ("u", 10_100, "Home", "paid")))
    assert history.upsert_users_current(wh, events(spark, ("u", 10_900, "Home", "free"))).first()["level"] == "free"
    assert history.upsert_users_current(wh, events(spark, ("u", 10_500, "Home", "paid"))).first()["level"] == "free"


def test_a_partition_is_replaced_alone(spark):
    wh = Warehouse(spark)
    table = wh.name("parts")
    spark.sql(f"CREATE TABLE {table} (a int, p string) USING parquet PARTITIONED BY (p)")
    for value, part in ((1, "x"), (2, "y"), (3, "x")):
        replace_partition(spark.createDataFrame([(value,)], "a int"), table, p=part)
    assert sorted(map(tuple, wh.table("parts").collect())) == [(2, "y"), (3, "x")]


def paths_table(spark):
    keys = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page",
            "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
    return spark.createDataFrame([(i + 1, f"$['{k}']") for i, k in enumerate(keys)], "position int, json_path string")


def test_two_streams_share_a_table(spark, tmp_path):
    wh = Warehouse(spark)
    for name in ("one", "two"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "2020-01-01-events.json").write_text(json.dumps({"userId": name, "ts": 1}))
        for _ in range(2):  # the second run finds nothing new
            streams.start_event_ingest(wh, str(tmp_path / name), paths_table(spark), str(tmp_path / f"{name}-checkpoint"))
    assert sorted(r.user_id for r in streams.event_ingest_result(wh).collect()) == ["one", "two"]


def test_activity_before_cancelling(spark):
    day = 86_400_000
    rows = events(
        spark, ("u", day, "NextSong", "paid"), ("u", 2 * day, "NextSong", "paid"), ("u", 2 * day + 5, "Thumbs Up", "paid"),
        ("u", 3 * day, "Cancellation Confirmation", "paid"), ("u", 4 * day, "NextSong", "free"), ("v", day, "NextSong", "free"), ("v", None, "NextSong", "free"),
    )
    gone = reports.churned_users(rows).collect()
    assert [(r.user_id, r.plays_before, r.active_days, r.level) for r in gone] == [("u", 2, 2, "paid")]
    found = {r.user_id: (r.label, r.events, r.plays, r.thumbs_up) for r in reports.churn_features(rows).collect()}
    assert found == {"u": (1, 3, 2, 1), "v": (0, 1, 1, 0)}


def test_busy_users_and_songs_are_summed_before_they_meet(spark):
    rows = events(spark, ("u", 1, "NextSong", "paid"))
    songs = spark.createDataFrame([("s", "a", 9.0)], "title string, artist_name string, duration double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
        features = plan(reports.churn_features(rows))
        assert features.index("Exchange hashpartitioning(user_id") < features.index("SortMergeJoin")  # above the join
        unmatched = plan(reports.unmatched_plays(rows, songs))
        assert "HashAggregate" in unmatched[unmatched.index("LeftAnti"):]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_small_first_load_does_not_hold_later_ones(spark):
    wh = Warehouse(spark, buckets=3)
    fact = lambda n: spark.range(n).selectExpr(
        "id songplay_id", "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, 0, 599 - id % 600) start_time", "'u' user_id", "'free' level",
        "'S' || id % 50 song_id", "'A' artist_id", "'' || id % 7 session_id", "'x' location", "'y' user_agent",
    )
    from starmart.spec import SONGPLAYS
    wh.append(SONGPLAYS, fact(5))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        wh.append(SONGPLAYS, fact(60_000).withColumn("songplay_id", F.col("songplay_id") + 5))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = wh.table("songplays").select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("i"))
    rows = stored.collect()
    files = {}
    for r in sorted(rows, key=lambda r: (r.file, r.i)):
        files.setdefault(r.file, []).append((r.start_time, r.session_id))
    assert len(rows) == 60_005 and len(files) > 3 * 3
    assert all(x == sorted(x) for x in files.values())


def test_parts_of_a_large_log_are_numbered_through(spark, tmp_path):
    folder = tmp_path / "a b+c"
    folder.mkdir()
    for name, n in (("x.json", 5000), ("y.json", 3)):
        (folder / name).write_text("".join(f"line {i + 1}\n" for i in range(n)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        lines = read_log_lines(spark, str(tmp_path))
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 3
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5003 and all(r.line == f"line {r.line_no}" for r in rows)
    assert {r.path.partition(str(tmp_path))[2] for r in rows} == {"/a b+c/x.json", "/a b+c/y.json"}


def test_stored_faults_are_counted(spark):
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    tables = {
        "songplays": table([(1, "u", "S", "A", "1", 5), (1, "gone", "S", None, "1", 5), (2, "gone", "S", "A", None, 6)],
                           "songplay_id int, user_id string, song_id string, artist_id string, session_id string, start_time int"),
        "users": table([("u",), ("u",), (None,)], "user_id string"), "songs": table([("S", "A")], "song_id string, artist_id string"),
        "artists": table([("A",)], "artist_id string"), "time": table([(5,)], "start_time int"),
    }
    rows = [tuple(r) for r in quality.stored_star_audit(tables).collect()]
    assert len(rows) == 19
    assert {r for r in rows if r[4]} == {
        ("songplays", "artist_id", "null", 0, 1), ("songplays", "session_id", "null", 0, 1), ("users", "user_id", "null", 0, 1),
        ("songplays", "songplay_id", "repeated", 1, 2), ("users", "user_id", "repeated", 1, 2),
        ("songplays", "user_id", "orphan", 1, 2), ("songplays", "start_time", "orphan", 1, 1),
    }
