"""JSON loads and quarantines against plain-Python statements of the rules."""

from __future__ import annotations

import json
import os

import pytest

from starmart.operators.keys import assign_row_ids
from starmart.sources import events
from starmart.sources.files import read_log_lines
from starmart.sources.jsonrecords import spread
from starmart.spec import STAGING_EVENTS, STAGING_SONGS
from tests.brute_json import BAD, convert, loads, objects_in
from tests.compare import _norm


def _read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def brute_events(lines, paths):
    keys = [p.split("'")[1] for p in paths]
    good, bad = [], []
    for path, line_no, line in lines:
        if line is None or line.strip() == "":
            continue
        try:
            obj = loads(line)
        except ValueError:
            bad.append((path, line_no, line, "malformed"))
            continue
        if not isinstance(obj, dict):
            bad.append((path, line_no, line, "malformed"))
            continue
        row, reason = [], None
        for (name, dtype), key in zip(STAGING_EVENTS.columns, keys):
            v = convert(obj.get(key), "decimal" if dtype.startswith("decimal") else dtype)
            if v is BAD:
                reason = reason or f"bad_value:{name}"
                v = None
            row.append(v)
        if reason:
            bad.append((path, line_no, line, reason))
        else:
            good.append(tuple(row))
    return good, bad


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_event_load_matches_rules(spark, request, folder):
    data = request.getfixturevalue(folder)
    lines = _read(spark, data, "event_files")
    paths_df = _read(spark, data, "log_jsonpaths")
    paths = [r.json_path for r in paths_df.orderBy("position").collect()]
    want_good, want_bad = brute_events([tuple(r) for r in lines.collect()], paths)
    got = events.load_staging_events(lines, paths_df, max_bad=None)
    assert got.columns == STAGING_EVENTS.column_names
    got_rows = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=repr)
    assert got_rows == sorted(want_good, key=repr)
    q = events.quarantine_event_lines(lines, paths_df)
    assert sorted(tuple(r) for r in q.collect()) == sorted(want_bad)
    assert want_bad, "the input is expected to hold bad lines"


def test_event_load_keeps_number_text_and_fails_on_bad(spark, scratch):
    # Made-up log lines for the test.
    rows = [
        ("f1", 1, json.dumps({"userId": "1", "sessionId": 10, "registration": 1540919166796.0, "ts": 1541105830796,
                              "length": 213.94, "status": 200})),
        ("f1", 2, ""),
        ("f1", 3, '{"userId": "2", "ts": 5} {"userId": "3"}'),
        ("f1", 4, '{"status": "abc"}'),
        ("f1", 5, '{"status": 3000000000}'),
        ("f1", 6, '{"userId": "4", "extra": {"kind": "x"}, "length": -0.5}'),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    key_of = {"session_id": "sessionId", "user_id": "userId"}
    paths = spark.createDataFrame(
        [(i + 1, f"$['{key_of.get(c, c)}']") for i, c in enumerate(STAGING_EVENTS.column_names)],
        "position int, json_path string",
    )
    good = {r.user_id: r for r in events.load_staging_events(lines, paths, max_bad=None).collect()}
    assert good["1"].registration == "1540919166796.0"
    assert good["1"].session_id == "10"
    assert int(good["1"].length) == 213
    assert int(good["4"].length) == 0
    reasons = {r.line_no: r.reason for r in events.quarantine_event_lines(lines, paths).collect()}
    assert reasons == {3: "malformed", 4: "bad_value:status", 5: "bad_value:status"}
    with pytest.raises(events.BadRecordsError):
        events.load_staging_events(lines, paths, max_bad=0)
    assert events.load_staging_events(lines, paths, max_bad=3).count() == 2


def brute_songs(files):
    good, bad_files = [], {}
    order = STAGING_SONGS.column_names
    for path, content in files:
        try:
            objs = objects_in(content)
            if not objs or not all(isinstance(o, dict) for o in objs):
                raise ValueError
        except ValueError:
            bad_files[path] = (0, "malformed")
            continue
        for obj in objs:
            row, first = [], None
            for i, (name, dtype) in enumerate(STAGING_SONGS.columns):
                kind = "decimal" if dtype.startswith("decimal") else dtype
                v = convert(obj.get(name), kind, numbers_only=kind == "decimal")
                if v is BAD:
                    first = first or (i + 1, f"bad_value:{name}")
                    v = None
                elif v is None and name in STAGING_SONGS.not_null:
                    first = first or (i + 1, f"missing:{name}")
                row.append(v)
            if first:
                if path not in bad_files or first < bad_files[path]:
                    bad_files[path] = first
            else:
                good.append(tuple(row))
    return good, {p: r for p, (_, r) in bad_files.items()}


def test_log_lines_from_folder(spark, scratch):
    root = os.path.join(scratch, "logs_in", "2027", "01")
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, "a.json"), "w") as f:
        f.write('{"ts": 1}\n\n{"ts": 2}\n')
    got = sorted((r.line_no, r.line) for r in read_log_lines(spark, os.path.dirname(os.path.dirname(root))).collect())
    assert got == [(1, '{"ts": 1}'), (2, ""), (3, '{"ts": 2}')]


def test_rows_to_parse_are_dealt_evenly(spark):
    # Eight partitions, of which one holds every row.
    uneven = spark.range(0, 9600, 1, 8).where("id < 1200")
    dealt = spread(uneven)
    sizes = dealt.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 1200 and max(sizes) <= 150
    assert sorted(r.id for r in dealt.collect()) == list(range(1200))


def test_repeated_rows_are_numbered_once(spark):
    rows = [("b", 1), (None, 2), ("a", None), ("b", 1), (None, 2), ("a", None), ("a", 3)]
    found = assign_row_ids(spark.createDataFrame(rows, "k string, v int"), "id", ["k", "v"], start=5, distinct=True)
    assert sorted((r.id, r.k, r.v) for r in found.collect()) == [(5, None, 2), (6, "a", None), (7, "a", 3), (8, "b", 1)]
