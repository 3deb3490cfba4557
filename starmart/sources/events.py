"""Event log loading: JSON-lines log files into ``staging_events``.

The n-th JSON path of the path file fills the n-th staging column, as a
path-mapped bulk load does.  Lines arrive as a DataFrame of
(path, line_no, line); ``starmart.sources.files.read_log_lines`` builds one
from a folder of log files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.jsonrecords import JsonColumn, spread, with_parsed
from starmart.spec import STAGING_EVENTS


class BadRecordsError(RuntimeError):
    """A load met more bad records than it was allowed to skip."""


def event_columns(jsonpaths: DataFrame, max_bytes: int | None = None) -> list[JsonColumn]:
    """Pairs the staging columns with the paths of a path file.

    The path file is configuration with one row per staging column, so it is
    read on the driver; its size is checked before use."""
    names = STAGING_EVENTS.column_names
    rows = jsonpaths.select("position", "json_path").orderBy("position").limit(len(names) + 1).collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(names) + 1)):
        raise ValueError(
            f"the path file must map positions 1..{len(names)} once each, got {positions}"
        )
    return [
        JsonColumn(name, STAGING_EVENTS.dtype(name), r["json_path"],
                   max_bytes=max_bytes if STAGING_EVENTS.dtype(name) == "string" else None)
        for name, r in zip(names, rows)
    ]


def is_empty_line(line_col: str = "line"):
    return F.col(line_col).isNull() | (F.trim(F.col(line_col)) == "")


def parse_event_lines(lines: DataFrame, jsonpaths: DataFrame, max_bytes: int | None = None,
                      guard: bool = True) -> DataFrame:
    """Every non-empty line with its 18 typed columns and ``reason``
    (NULL for a good line, 'malformed' or 'bad_value:<column>').  With
    ``max_bytes``, longer text values are bad values.  ``guard=False`` suits
    a caller that writes the result before filtering it."""
    columns = event_columns(jsonpaths, max_bytes)
    return with_parsed(spread(lines).where(~is_empty_line()), "line", columns, guard=guard)


def good_event_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*STAGING_EVENTS.column_names)


def bad_event_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def check_bad_count(bad: DataFrame, max_bad: int | None, what: str) -> int | None:
    """Fails when more than ``max_bad`` records are bad; None skips the check.

    Only max_bad + 1 bad rows are counted, so the check stops early."""
    if max_bad is None:
        return None
    n = bad.limit(max_bad + 1).count()
    if n > max_bad:
        sample = bad.limit(5).collect()
        raise BadRecordsError(f"{what}: more than {max_bad} bad records, for example {sample}")
    return n


def load_staging_events(lines: DataFrame, jsonpaths: DataFrame, max_bad: int | None = 0) -> DataFrame:
    """The staging rows of all good lines, in staging column order.

    With ``max_bad`` set, the load fails when more lines are bad; with None,
    bad lines are skipped (see ``quarantine_event_lines`` to keep them)."""
    parsed = parse_event_lines(lines, jsonpaths)
    check_bad_count(bad_event_lines(parsed), max_bad, "staging_events")
    return good_event_rows(parsed)


def quarantine_event_lines(lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Lines the event load rejects: path, line_no, line and the reason."""
    return bad_event_lines(parse_event_lines(lines, jsonpaths))


def load_event_lines_with_source(lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Good lines as staging rows that keep their source path and line number."""
    parsed = parse_event_lines(lines, jsonpaths)
    return parsed.where(F.col("reason").isNull()).select("path", "line_no", *STAGING_EVENTS.column_names)
