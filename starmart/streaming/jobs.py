"""Streaming jobs on the arriving log: ingest with quarantine, de-duplicated
events, plays per five-minute window, listening sessions and the song-play
fact.  Each ``start_*`` function runs the stream; each ``*_result``
function reads its stored outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import epoch_ms_to_timestamp
from starmart.operators.keys import assign_row_ids
from starmart.operators.scan import ordered_scan
from starmart.plans import star
from starmart.plans.incremental import new_facts
from starmart.plans.pipeline import next_songplay_id
from starmart.sources import events as event_source
from starmart.sources.tables import Warehouse
from starmart.spec import SONGPLAYS, STAGING_EVENTS
from starmart.streaming.logs import batch_table, log_line_stream, run, write_batch

STAGED = "stream_staged_events"
REJECTS = "stream_rejected_lines"
DEDUP = "stream_event_copies"
WINDOWS = "stream_window_counts"
SESSION_ROWS = "stream_session_events"

EVENT_DDL = "path string, line_no int, " + STAGING_EVENTS.ddl()
REJECT_DDL = "path string, line_no int, line string, reason string"


def parsed_stream(spark: SparkSession, landing: str, jsonpaths: DataFrame, max_files: int | None = None) -> DataFrame:
    return event_source.parse_event_lines(log_line_stream(spark, landing, max_files), jsonpaths)


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("path", "line_no", *STAGING_EVENTS.column_names)


# --- ingest ---------------------------------------------------------------------------

def start_event_ingest(wh: Warehouse, landing: str, jsonpaths: DataFrame, checkpoint: str, **kw):
    """Stores every good line once (with its path and line number) and
    quarantines bad lines; bad lines never stop the stream."""
    batch_table(wh, STAGED, EVENT_DDL)
    batch_table(wh, REJECTS, REJECT_DDL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(wh, STAGED, good_rows(batch), checkpoint, batch_id)
        write_batch(wh, REJECTS, event_source.bad_event_lines(batch), checkpoint, batch_id)
        batch.unpersist()

    return run(parsed_stream(wh.spark, landing, jsonpaths), handle, checkpoint, **kw)


def event_ingest_result(wh: Warehouse) -> DataFrame:
    return wh.table(STAGED).drop("stream", "batch_id")


# --- de-duplication -------------------------------------------------------------------

def start_dedup_events(wh: Warehouse, landing: str, jsonpaths: DataFrame, checkpoint: str, **kw):
    """Counts the lines of each distinct event in the stream's state store;
    each micro-batch stores the updated totals of the events it touched."""
    cols = STAGING_EVENTS.column_names
    batch_table(wh, DEDUP, STAGING_EVENTS.ddl() + ", copies bigint")
    counts = (
        parsed_stream(wh.spark, landing, jsonpaths)
        .where(F.col("reason").isNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(wh, DEDUP, batch, checkpoint, batch_id)

    return run(counts, handle, checkpoint, output_mode="update", **kw)


def dedup_events_result(wh: Warehouse) -> DataFrame:
    """One row per distinct event.  A stream's totals only grow, so its latest
    is its largest; totals of several streams add up."""
    cols = STAGING_EVENTS.column_names
    latest = wh.table(DEDUP).groupBy("stream", *cols).agg(F.max("copies").alias("copies"))
    return latest.groupBy(*cols).agg(F.sum("copies").alias("copies"))


# --- plays per window -----------------------------------------------------------------

def start_plays_per_window(wh: Warehouse, landing: str, jsonpaths: DataFrame, checkpoint: str, **kw):
    """Play counts per (five-minute event-time window, level, user) kept in
    the state store without a watermark, so late lines still count in their
    own window."""
    batch_table(wh, WINDOWS, "window_start timestamp_ntz, window_end timestamp_ntz, level string, user_id string, plays bigint")
    plays = parsed_stream(wh.spark, landing, jsonpaths).where(
        F.col("reason").isNull() & (F.col("page") == "NextSong") & F.col("ts").isNotNull()
    )
    w = F.window(epoch_ms_to_timestamp(F.col("ts")), "5 minutes")
    counts = plays.groupBy(w.alias("w"), "level", "user_id").agg(F.count(F.lit(1)).alias("plays")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "level", "user_id", "plays"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(wh, WINDOWS, batch, checkpoint, batch_id)

    return run(counts, handle, checkpoint, output_mode="update", **kw)


def plays_per_window_result(wh: Warehouse) -> DataFrame:
    keys = ["window_start", "window_end", "level", "user_id"]
    latest = wh.table(WINDOWS).groupBy("stream", *keys).agg(F.max("plays").alias("plays"))
    latest = latest.groupBy(*keys).agg(F.sum("plays").alias("plays"))
    return latest.groupBy("window_start", "window_end", "level").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count("user_id").alias("users")
    )


# --- sessions ---------------------------------------------------------------------------

SESSION_GAP_MS = 30 * 60 * 1000


def start_session_windows(wh: Warehouse, landing: str, jsonpaths: DataFrame, checkpoint: str, **kw):
    """Stores each arriving event of a known user (user, time, page).  Late
    lines can merge or split sessions already seen, so sessions are formed
    from the stored events when read."""
    batch_table(wh, SESSION_ROWS, "user_id string, ts bigint, page string")
    rows = parsed_stream(wh.spark, landing, jsonpaths).where(
        F.col("reason").isNull() & F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("ts").isNotNull()
    ).select("user_id", "ts", "page")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(wh, SESSION_ROWS, batch, checkpoint, batch_id)

    return run(rows, handle, checkpoint, **kw)


def sessions_of(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per user: runs of events whose consecutive gaps are at most
    ``gap_ms``; balanced however active a user is."""
    scanned = ordered_scan(
        events.select("user_id", "ts", "page"), ["user_id"], ["ts"], ["ts"],
        new_segment=lambda prev, cur: cur("ts") - prev("ts") > gap_ms,
    )
    return scanned.groupBy("user_id", "_segment").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("session_start"),
        epoch_ms_to_timestamp(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"),
    ).drop("_segment")


def session_windows_result(wh: Warehouse) -> DataFrame:
    return sessions_of(wh.table(SESSION_ROWS))


# --- song-play fact -----------------------------------------------------------------------

def start_songplays(wh: Warehouse, landing: str, jsonpaths: DataFrame, catalog: DataFrame, checkpoint: str, **kw):
    """Matches arriving plays to the (static) catalog and appends only facts
    not stored yet, with ids above the stored maximum; a replayed batch adds
    nothing, so duplicates across batches and restarts are never stored."""
    wh.create_table(SONGPLAYS)
    rows = parsed_stream(wh.spark, landing, jsonpaths).where(F.col("reason").isNull()).select(
        *STAGING_EVENTS.column_names
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_facts(wh, batch, catalog)
        wh.append(SONGPLAYS, assign_row_ids(fresh, "songplay_id", star.FACT_COLUMNS, start=next_songplay_id(wh)))

    return run(rows, handle, checkpoint, **kw)


def songplays_result(wh: Warehouse) -> DataFrame:
    return wh.rows(SONGPLAYS)
