"""Keys and value types of log lines."""

from __future__ import annotations

from starmart.plans import quality

LINES = [
    ("a", '{"page": "Home", "ts": 1, "new": {"x": [1]}}'), ("a", '{"page": null, "ts": 1.5, "p\\u0061ge2": true} '), ("b", '{"ts": "1", "ts": 2, "ts": 3, "Page": []}'),
    ("b", '{"page": "x"} {"page": 1}'), ("b", '{"page": "x"} tail'), ("b", '{"page": '), ("b", "[1]"), ("b", ""), ("b", None), ("b", "{}"), ("b", "{'page': 1}"),
]
PATHS = [(1, "$['page']"), (2, '$["ts"]'), (3, "$.userId"), (4, "$.new.x"), (5, "$['it\\'s']")]


def test_keys_and_types(spark):
    lines, paths = spark.createDataFrame(LINES, "path string, line string"), spark.createDataFrame(PATHS, "position int, json_path string")
    assert {tuple(r) for r in quality.log_schema_drift(lines, paths).collect()} == {
        ("page", "string", 1, 1, True), ("page", "null", 1, 1, True), ("ts", "number", 3, 2, True), ("ts", "string", 1, 1, True), ("new", "object", 1, 1, True),
        ("page2", "boolean", 1, 1, False), ("Page", "array", 1, 1, False), ("userId", "absent", 0, 0, True), ("it's", "absent", 0, 0, True),
    }
    assert {r.json_type for r in quality.log_schema_drift(lines.limit(0), paths).collect()} == {"absent"}
