"""A small edge-case input loaded from JSON files through the whole batch
job, checked against hand-derived star tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from starmart.operators.constraints import primary_key_audit
from starmart.sources import events as event_source
from starmart.spec import STAGING_EVENTS

# Made-up catalog records and log lines for the test.
SONGS = [
    '{"song_id":"SO1","num_songs":1,"title":"Alpha","artist_name":"Ann","artist_id":"AR1","artist_latitude":40.71,"artist_longitude":-73.99,"artist_location":"Harbor","year":2009,"duration":213.94}',
    '{"song_id":"SO1","num_songs":1,"title":"Alpha","artist_name":"Ann","artist_id":"AR1","artist_latitude":40.71,"artist_longitude":-73.99,"artist_location":"Harbor","year":2009,"duration":213.94}',
    '{"song_id":"SO2","num_songs":1,"title":"Alpha","artist_name":"Ann","artist_id":"AR1","artist_latitude":null,"artist_longitude":null,"artist_location":"","year":0,"duration":180.2}',
    '{"song_id":"SO3","num_songs":1,"title":"Blip","artist_name":"Bo","artist_id":"AR2","year":2001,"duration":0.6}',
    '{"song_id":"SO4","num_songs":1,"title":"Gamma","artist_name":"Bo","artist_id":"AR2","genre":"unknown key"}',
    '{"song_id":"SO5","num_songs":1,"title":"Delta","artist_name":"Cy","artist_id":"AR3","year":"1999","duration":99.5}',
]
EVENTS = [
    '{"userId":"1","level":"free","sessionId":10,"page":"NextSong","song":"Alpha","artist":"Ann","ts":1541105830796,"registration":1540919166796.0}',
    '{"userId":"1","level":"free","sessionId":10,"page":"NextSong","song":"Alpha","artist":"Ann","ts":1541105830999,"itemInSession":1}',
    '{"userId":"1","level":"paid","sessionId":11,"page":"NextSong","song":"Delta","artist":"Cy","ts":1546214400000,"length":500.5}',
    '{"userId":"","level":"free","sessionId":12,"page":"Home","song":"Delta","artist":"Cy","ts":1609459200000}',
    '{"userId":null,"level":"free","sessionId":13,"page":"NextSong","song":"Delta","artist":"Cy","ts":1541105831000}',
    '{"userId":"2","level":"free","sessionId":20,"page":"NextSong","song":"Blip","artist":"Bo","ts":1541105831000}',
    '{"userId":"2","level":"free","sessionId":20,"page":"NextSong","song":"Gamma","artist":"Bo","ts":1541105831000}',
    '{"userId":"2","level":"free","sessionId":20,"page":"NextSong","song":"alpha","artist":"Ann","ts":1541105831000}',
    '{"userId":"2","level":"free","page":"NextSong","song":"Delta","artist":"Cy","ts":1541105831000}',
    '{"userId":"2","level":"free","sessionId":20,"page":"NextSong","song":"Delta","artist":"Cy"}',
]
KEYS = {"session_id": "sessionId", "user_id": "userId"}

T = dt.datetime
EXPECTED = {
    "songplays": {
        (0, None, "2", "free", "SO5", "AR3", "20", None, None),
        (1, T(2018, 11, 1, 20, 57, 10), "1", "free", "SO1", "AR1", "10", None, None),
        (2, T(2018, 11, 1, 20, 57, 10), "1", "free", "SO2", "AR1", "10", None, None),
        (3, T(2018, 12, 31, 0, 0, 0), "1", "paid", "SO5", "AR3", "11", None, None),
    },
    "users": {("", None, None, None, "free"), ("1", None, None, None, "free"),
              ("1", None, None, None, "paid"), ("2", None, None, None, "free")},
    "songs": {("SO1", "Alpha", "AR1", 2009, 213), ("SO2", "Alpha", "AR1", 0, 180), ("SO3", "Blip", "AR2", 2001, 0),
              ("SO4", "Gamma", "AR2", None, None), ("SO5", "Delta", "AR3", 1999, 99)},
    "artists": {("AR1", "Ann", "Harbor", 40, -73), ("AR1", "Ann", "", None, None), ("AR2", "Bo", None, None, None),
                ("AR3", "Cy", None, None, None)},
    "time": {(T(2018, 11, 1, 20, 57, 10), 20, 1, 44, 11, 2018, "Thursday "),
             (T(2018, 11, 1, 20, 57, 11), 20, 1, 44, 11, 2018, "Thursday "),
             (T(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, "Monday   "),
             (T(2021, 1, 1, 0, 0, 0), 0, 1, 53, 1, 2021, "Friday   ")},
}


def _plain(v):
    if hasattr(v, "to_integral_value"):
        return int(v)
    return v


def test_long_text_rejected_with_byte_limit(spark):
    # Made-up log line for the test: 129 two-byte characters.
    lines = spark.createDataFrame([("f", 1, json.dumps({"artist": "é" * 129}, ensure_ascii=False))],
                                  "path string, line_no int, line string")
    paths = spark.createDataFrame([(i + 1, f"$['{c}']") for i, c in enumerate(STAGING_EVENTS.column_names)],
                                  "position int, json_path string")
    parsed = event_source.parse_event_lines(lines, paths, max_bytes=256)
    assert [r.reason for r in parsed.collect()] == ["bad_value:artist"]
    assert event_source.parse_event_lines(lines, paths).first().reason is None


def test_nested_paths(spark):
    # Made-up log line for the test.
    lines = spark.createDataFrame([("f", 1, '{"u": {"id": "7"}, "tags": [3, 4], "ts": 5}')],
                                  "path string, line_no int, line string")
    mapping = {"user_id": "$.u.id", "status": "$.tags[1]", "ts": "$.ts"}
    paths = spark.createDataFrame(
        [(i + 1, mapping.get(c, f"$.missing{i}")) for i, c in enumerate(STAGING_EVENTS.column_names)],
        "position int, json_path string",
    )
    row = event_source.load_staging_events(lines, paths).first()
    assert (row.user_id, row.status, row.ts) == ("7", 4, 5)
