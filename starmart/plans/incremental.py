"""Incremental loads: newly arrived log and song files into the staging
tables and the star, and newly delivered songs into the song dimension.

Loads are restartable.  Each first records its file set in a journal; its
staged rows are a part of their own of the staging tables, which the batch
job fills too (replaced, not appended, when a load is resumed); star rows are
added only where no stored row has the same values; and the files are marked
applied last.  A stop at any point is repaired by the next run, which first
finishes journalled loads that were not marked applied, so every file is
applied once and no star row is stored twice.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import whole_units_decimal
from starmart.operators.constraints import coerce_to_schema
from starmart.operators.keys import assign_row_ids
from starmart.operators.materialize import materialize
from starmart.plans import star
from starmart.plans.pipeline import LOAD_STATE, next_songplay_id
from starmart.sources import events as event_source
from starmart.sources import songs as song_source
from starmart.sources.tables import Warehouse, replace_partition
from starmart.spec import ALL_TABLES, ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS, TableSpec

JOURNAL, APPLIED, REJECTS, RECORD_REJECTS = LOAD_STATE
#: The load that stands for everything staged before incremental loads began.
INITIAL = "initial"


def _ensure_tables(wh: Warehouse) -> None:
    for name in (JOURNAL, APPLIED):
        wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(name)} (load_id string, path string) USING parquet")
    for name, place in ((REJECTS, "path string, line_no int, line string"), (RECORD_REJECTS, "path string, record_no int")):
        wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(name)} ({place}, reason string, load_id string) USING parquet PARTITIONED BY (load_id)")
    wh.create_tables(ALL_TABLES)


def seed_state(wh: Warehouse, staged_events: DataFrame, songplays: DataFrame) -> None:
    """Stores events already staged and their facts as the starting state."""
    wh.replace_load(STAGING_EVENTS, coerce_to_schema(staged_events, STAGING_EVENTS), INITIAL)
    wh.append(SONGPLAYS, songplays)


def staging_events(wh: Warehouse) -> DataFrame:
    """All staged event rows over every load."""
    return wh.rows(STAGING_EVENTS)


def not_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates that equal no stored row (NULLs are equal).  The stored rows
    are first cut down to those that some candidate equals, so the large side
    is at most scanned and never sorted against all of itself."""
    same = lambda a, b: reduce(and_, (a[c].eqNullSafe(b[c]) for c in candidates.columns))
    present = stored.select(*candidates.columns).join(candidates, same(stored, candidates), "left_semi")
    return candidates.join(present, same(candidates, present), "left_anti")


def facts_not_stored(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Distinct ``facts`` (without ids) that the fact table lacks; only stored
    facts of the same days are read."""
    candidates = materialize(facts.distinct(), "new-facts")
    # Whole partitions are left unread by naming the days, of which there are few.
    day = F.col(SONGPLAYS.date_partition[0])
    days = [r[0] for r in candidates.select(F.to_date("start_time")).distinct().collect()]
    stored = wh.table(SONGPLAYS.name).where(day.isin([d for d in days if d is not None]) | (day.isNull() & F.lit(None in days)))
    return not_stored(candidates, stored)


def new_facts(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts of ``events`` that no stored fact already holds."""
    return facts_not_stored(wh, star.matched_plays(events, catalog))


def add_facts(wh: Warehouse, fresh: DataFrame) -> None:
    wh.append(SONGPLAYS, assign_row_ids(fresh, "songplay_id", star.FACT_COLUMNS, start=next_songplay_id(wh)))


def _stage_events(wh: Warehouse, load_id: str, lines: DataFrame, jsonpaths: DataFrame, paths: DataFrame) -> None:
    parsed = event_source.parse_event_lines(lines.join(paths, "path", "left_semi"), jsonpaths, guard=False)
    # Raw text is kept only for rejected lines, which need it.
    parsed = materialize(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), "incremental-lines")
    wh.replace_load(STAGING_EVENTS, event_source.good_event_rows(parsed), load_id)
    replace_partition(event_source.bad_event_lines(parsed), wh.name(REJECTS), load_id=load_id)


def _stage_songs(wh: Warehouse, load_id: str, files: DataFrame, paths: DataFrame) -> None:
    parsed = song_source.parse_song_files(files.join(paths, "path", "left_semi"), guard=False)
    parsed = materialize(parsed.drop("content"), "incremental-songs")
    wh.replace_load(STAGING_SONGS, song_source.good_song_rows(parsed), load_id)
    replace_partition(song_source.bad_song_records(parsed), wh.name(RECORD_REJECTS), load_id=load_id)


def _apply_files(wh: Warehouse, arrived: DataFrame, apply) -> None:
    """Runs ``apply(load_id, paths)`` for loads that an earlier run left
    unfinished, then for the ``arrived`` paths that no load has."""
    _ensure_tables(wh)

    def finish(load_id: str) -> None:
        paths = wh.table(JOURNAL).where(F.col("load_id") == load_id).select("path")
        apply(load_id, paths)
        wh.append_rows(APPLIED, paths.select(F.lit(load_id).alias("load_id"), "path"))

    applied = wh.table(APPLIED).select("load_id")
    for row in wh.table(JOURNAL).select("load_id").distinct().join(applied, "load_id", "left_anti").collect():
        finish(row.load_id)
    pending = arrived.distinct().join(wh.table(JOURNAL).select("path"), "path", "left_anti")
    pending = materialize(pending, "journal")
    if not pending.isEmpty():
        load_id = uuid.uuid4().hex
        wh.append_rows(JOURNAL, pending.select(F.lit(load_id).alias("load_id"), "path"))
        finish(load_id)


def incremental_event_load(wh: Warehouse, lines: DataFrame, jsonpaths: DataFrame, catalog: DataFrame) -> DataFrame:
    """Applies every arrived log file not applied before to the staged events
    and the fact, and returns the stored fact.  Safe to rerun: a second run
    with the same files changes nothing.  Dimensions are left as they are; use
    ``incremental_star_load`` to keep all of the star up to date."""

    def apply(load_id: str, paths: DataFrame) -> None:
        _stage_events(wh, load_id, lines, jsonpaths, paths)
        staged = wh.table(STAGING_EVENTS.name).where(F.col("load_id") == load_id)
        add_facts(wh, new_facts(wh, staged, catalog))

    _apply_files(wh, lines.select("path"), apply)
    return wh.rows(SONGPLAYS)


# --- the whole star -----------------------------------------------------------------

def update_star(wh: Warehouse, load_id: str) -> None:
    """Brings the star up to date with the staged rows of one load.

    New plays are matched to all songs, and earlier plays to the songs that
    only this load brought.  Every step adds just what is missing, so it can be
    repeated."""
    new, old = F.col("load_id") == load_id, F.col("load_id") != load_id
    events, songs = wh.table(STAGING_EVENTS.name), wh.table(STAGING_SONGS.name)
    matched = star.matched_plays(events.where(new), songs)
    match = ["title", "artist_name", "song_id", "artist_id"]
    added = star.playable_songs(songs.where(new)).join(star.playable_songs(songs.where(old)).select(*match), match, "left_anti")
    added = materialize(added.dropDuplicates(match), "added-songs")
    if not added.isEmpty():
        matched = matched.union(star.matched_plays(events.where(old), added))
    add_facts(wh, facts_not_stored(wh, matched))
    for spec, rows in (
        (USERS, star.dim_users(events.where(new))),
        (SONGS, star.dim_songs(songs.where(new))),
        (ARTISTS, star.dim_artists(songs.where(new))),
        (TIME, star.dim_time(events.where(new))),
    ):
        fresh = materialize(not_stored(materialize(rows, f"new-{spec.name}"), wh.table(spec.name)), f"missing-{spec.name}")
        if not fresh.isEmpty():
            wh.append(spec, fresh)


def table_sizes(wh: Warehouse, specs: tuple[TableSpec, ...] = ALL_TABLES) -> dict[str, int]:
    return {spec.name: wh.row_count(spec.name) if wh.exists(spec.name) else 0 for spec in specs}


def incremental_star_load(wh: Warehouse, lines: DataFrame, jsonpaths: DataFrame, song_files: DataFrame) -> DataFrame:
    """The nightly job: adds newly arrived log and song files to the staging
    tables and brings all five star tables up to date, so that the star equals
    one built from everything staged.  Stored facts keep their ids.

    Returns, for each of the seven tables, its rows before and after and the
    different values of its declared key.  Bad lines and records are set aside
    with their reason and stop nothing.  Safe to rerun."""
    before = table_sizes(wh)

    def apply(load_id: str, paths: DataFrame) -> None:
        _stage_events(wh, load_id, lines, jsonpaths, paths)
        _stage_songs(wh, load_id, song_files, paths)
        update_star(wh, load_id)

    _apply_files(wh, lines.select("path").union(song_files.select("path")), apply)
    rows = []
    for spec in ALL_TABLES:
        keys = F.count_distinct(spec.primary_key) if spec.primary_key else F.lit(None)
        rows.append((spec.name, before[spec.name], *wh.table(spec.name).agg(F.count(F.lit(1)), keys).first()))
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, distinct_keys bigint")


# --- song catalog merge -----------------------------------------------------------

SONG_REJECTS = "song_file_rejects"


def merge_song_catalog(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per song id, a delivered record wins over a current one; among records
    of one source, the smallest (title, artist_id, year, duration) wins, NULLs
    first.  Both inputs have the staging song columns."""

    def candidates(df: DataFrame, rank: int) -> DataFrame:
        return df.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()).select(
            "song_id",
            F.struct(
                F.lit(rank).alias("rank"),
                F.col("title"),
                F.col("artist_id"),
                F.col("year").cast("int").alias("year"),
                whole_units_decimal("duration").alias("duration"),
            ).alias("c"),
        )

    both = candidates(delivered, 0).unionByName(candidates(current, 1))
    best = both.groupBy("song_id").agg(F.min("c").alias("c"))
    return best.select(
        "song_id",
        "c.title",
        "c.artist_id",
        "c.year",
        "c.duration",
        F.when(F.col("c.rank") == 0, F.lit("delivered")).otherwise(F.lit("current")).alias("source"),
    )


def upsert_song_catalog(wh: Warehouse, delivered_files: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merges good records of newly delivered song files into the stored
    ``songs`` table (rewritten in place from a written copy of the merge) and
    returns the merged rows with their source; bad files are skipped and
    stored in ``song_file_rejects``.  ``current`` defaults to the stored
    table."""
    if current is None:
        current = wh.table(SONGS.name)
    delivered = song_source.load_staging_songs(delivered_files, max_bad=None)
    merged = materialize(merge_song_catalog(current, delivered), "catalog-merge")
    wh.append_rows(SONG_REJECTS, song_source.quarantine_song_files(delivered_files))
    wh.overwrite(SONGS, merged.select(*SONGS.column_names))
    return merged
