"""Data-quality reports on the inputs and the star: key audits, referential
checks, catalog conflicts, feed profiles, repeats and late log lines."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import format_second, utc_date
from starmart.operators.constraints import primary_key_audit as audit_keys
from starmart.plans import star
from starmart.sources.jsonrecords import parse_single_object
from starmart.spec import STAR_TABLES


def star_tables(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    return {
        "songplays": star.fact_songplays(events, songs),
        "users": star.dim_users(events),
        "songs": star.dim_songs(songs),
        "artists": star.dim_artists(songs),
        "time": star.dim_time(events),
    }


def primary_key_audit(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Repeated or NULL declared keys of the five star tables."""
    tables = star_tables(events, songs)
    return audit_keys(tables, {s.name: s.primary_key for s in STAR_TABLES})


NEVER_NULL = {
    "songplays": ("songplay_id", "user_id", "song_id", "artist_id", "session_id"),
    "users": ("user_id",), "songs": ("song_id", "artist_id"), "artists": ("artist_id",), "time": ("start_time",),
}
REFERENCES = {"user_id": "users", "song_id": "songs", "artist_id": "artists", "start_time": "time"}


def stored_star_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Faults in star tables as they are stored, by table, column and rule:
    NULLs, repeated keys and fact keys that their dimension lacks.  Each rule
    has a row, with zeros if all is well.

    Keys are counted first, so a key on very many rows is one row in a join."""
    found = []

    def report(table: str, column: str, rule: str, at_fault: DataFrame, values) -> None:
        found.append(at_fault.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
            values.cast("bigint").alias("bad_values"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bad_rows"),
        ))

    per_key = lambda table, column: tables[table].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    for table, columns in NEVER_NULL.items():
        # All columns of a table in one pass.
        nulls = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        found.append(nulls.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit("null").alias("rule"),
                     F.lit(0).cast("bigint").alias("bad_values"), F.col(c).alias("bad_rows"))
            for c in columns
        ]))))
        key = next(s.primary_key for s in STAR_TABLES if s.name == table)
        report(table, key, "repeated", per_key(table, key).where(F.col(key).isNotNull() & (F.col("n") > 1)), F.count(F.lit(1)))
    for column, table in REFERENCES.items():
        missing = per_key("songplays", column).where(F.col(column).isNotNull()).join(tables[table].select(column), column, "left_anti")
        report("songplays", column, "orphan", missing, F.count(F.lit(1)))
    return reduce(DataFrame.unionByName, found)


def orphan_fact_keys(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact key values missing from their dimension's key column, with the
    number of fact rows holding each.  Empty on a consistent star."""
    fact = star.fact_rows(events, songs)
    checks = [
        ("users", "user_id", star.dim_users(events), F.col("user_id")),
        ("songs", "song_id", star.dim_songs(songs), F.col("song_id")),
        ("artists", "artist_id", star.dim_artists(songs), F.col("artist_id")),
        ("time", "start_time", star.dim_time(events), format_second("start_time")),
    ]
    parts = []
    for dim_name, key, dim, text in checks:
        counted = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
        missing = counted.join(dim.select(key).distinct(), key, "left_anti")
        parts.append(
            missing.select(F.lit(dim_name).alias("dimension"), text.cast("string").alias("key_value"), "fact_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_title_collisions(songs: DataFrame) -> DataFrame:
    """(title, artist name) pairs of playable records carried by several song
    ids: each such pair turns one play into several facts."""
    d = F.col("duration")
    return (
        songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & (d >= 1) & ~F.isnan(d.cast("double")))
        .groupBy("title", "artist_name")
        .agg(
            F.count_distinct("song_id").alias("song_ids"),
            F.count_distinct("artist_id").alias("artist_ids"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.col("song_ids") > 1)
    )


def artist_attribute_conflicts(songs: DataFrame) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    variants = (
        songs.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
        .distinct()
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )
    detail = songs.groupBy("artist_id").agg(
        F.count_distinct("artist_name").alias("names"),
        F.count_distinct("artist_location").alias("locations"),
        F.count(F.lit(1)).alias("records"),
    )
    return variants.join(detail, "artist_id", "inner").select("artist_id", "variants", "names", "locations", "records")


def song_id_conflicts(songs: DataFrame) -> DataFrame:
    """Song ids on several records: exact repeats (variants = 1) or real
    conflicts in title, duration or other values."""
    variants = songs.distinct().groupBy("song_id").agg(F.count(F.lit(1)).alias("variants"))
    detail = songs.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("duration").alias("durations"),
    ).where(F.col("records") > 1)
    return detail.join(variants, "song_id", "inner").select("song_id", "records", "variants", "titles", "durations")


def event_null_profile(events: DataFrame) -> DataFrame:
    """NULL, empty-string and distinct-value counts for every column, 0 in an
    empty log.

    The table is unpivoted to (column, value text) and counted per distinct
    value first, so repeated values are combined map-side."""
    string_cols = {f.name for f in events.schema.fields if f.dataType.typeName() == "string"}
    stacked = events.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in events.columns
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A value that occurs 0 times keeps each column in the result.
    columns = F.explode(F.array(*[F.lit(c) for c in events.columns]))
    per_value = per_value.unionByName(
        events.sparkSession.range(1).select(columns.alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
    )
    strings = F.array(*[F.lit(c) for c in sorted(string_cols)])
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(
            F.sum(F.when((F.col("value") == "") & F.array_contains(strings, F.col("column_name")), F.col("n"))),
            F.lit(0),
        ).cast("bigint").alias("empties"),
        F.count(F.col("value")).alias("distinct_values"),
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per page: rows, distinct full rows, and distinct (user, session, song,
    artist, second) tuples — the rows that would collapse into one fact.

    Copies share that tuple, so rows are dealt by it once and sorted, which can
    go to disk; no table of all different rows is held in memory."""
    rows = events.withColumn("_second", F.floor(F.col("ts") / F.lit(1000)).cast("bigint"))
    fact_key = ["page", "user_id", "session_id", "song", "artist", "_second"]
    in_fact = Window.partitionBy(*fact_key).orderBy(*[c for c in events.columns if c not in fact_key])
    # Equal rows share a rank, that of the first of them.
    numbered = rows.select("page", F.row_number().over(in_fact).alias("_n"), F.rank().over(in_fact).alias("_rank"))
    return numbered.groupBy("page").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_n") == F.col("_rank")).alias("distinct_rows"),
        F.count_if(F.col("_n") == 1).alias("distinct_seconds"),
    )


def late_log_lines(lines: DataFrame) -> DataFrame:
    """Files holding lines whose event day (UTC, from an integer ``ts``) is
    before the day in the file name."""
    record, ok = parse_single_object(F.col("line"))
    ts_kind = F.schema_of_variant(F.variant_get(record, "$.ts", "variant"))
    ts = F.when(ok & ts_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(record, "$.ts", "bigint"))
    # Folders may be dated too; a file without a date has no late lines.
    file_day = F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1).try_cast("date")
    parsed = lines.select("path", file_day.alias("file_day"), ts.alias("ts")).where(F.col("ts").isNotNull())
    lag = F.datediff("file_day", utc_date("ts"))
    return (
        parsed.groupBy("path", "file_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(lag > 0, 1)).alias("late_lines"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
        .where(F.col("late_lines") > 0)
    )


# --- keys of arriving log lines ---------------------------------------------------------

#: The first step of a JSON path: $['key'], $["key"] or $.key.
FIRST_STEP = re.compile(r"""^\$(?:\['((?:[^'\\]|\\.)*)'\]|\["((?:[^"\\]|\\.)*)"\]|\.([^.\[]+))""")


def first_key(path: str) -> str | None:
    """The top-level key at which a JSON path starts."""
    found = FIRST_STEP.match(path.strip())
    return next((re.sub(r"\\(.)", r"\1", x) for x in found.groups() if x is not None), None) if found else None


def entries_of(line: Column) -> Column:
    """(key, value) of the top level of a text that is one complete JSON object,
    repeated keys included; NULL for any other text.

    The text is followed by its length, which goes missing if anything else
    stands after the object."""
    length = F.char_length(line)
    wrapped = F.concat(F.lit('{"entries":'), line, F.lit(',"length":'), length.cast("string"), F.lit("}"))
    parsed = F.from_json(wrapped, "entries map<string,variant>, length int", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (parsed["length"] == length) & F.rtrim(line).endswith("}")
    return F.when(whole, F.map_entries(parsed["entries"]))


def log_schema_drift(lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Keys of the log lines with the types of their values: how many lines and
    files have them, and whether the load maps them.  Mapped keys that no line
    has are listed as 'absent'.  Lines that aren't one JSON object are left out.

    Keys come from the lines themselves, so new ones show up by name."""
    # The path file is configuration with a row for each staging column.
    mapped = sorted({first_key(r.json_path) for r in jsonpaths.select("json_path").collect()} - {None})

    def json_type(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        named = F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        return named.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")

    # A key repeated within a line counts once for each type it has there.
    typed = F.transform(entries_of(F.col("line")), lambda x: F.struct(x["key"].alias("key"), json_type(x["value"]).alias("json_type")))
    per_line = lines.select("path", F.inline(F.array_distinct(typed))).groupBy("path", "key", "json_type").agg(F.count(F.lit(1)).alias("lines"))
    found = per_line.groupBy("key", "json_type").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"))
    keys = lines.sparkSession.createDataFrame([(k,) for k in mapped], "key string")
    absent = keys.join(found, "key", "left_anti").select("key", F.lit("absent").alias("json_type"), F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("files"))
    return found.union(absent).withColumn("mapped", F.col("key").isin(mapped))
