"""The song-play star schema: one fact and four dimensions.

Each build reads only the staging tables (``staging_events`` and
``staging_songs``, or tables of the same columns such as the raw
``app_events`` and ``song_records``), so the five builds are independent.
All of them are SELECT DISTINCT queries: a dimension may repeat its key, for
example a user whose level changed has one row per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    epoch_ms_to_timestamp,
    extract_day,
    extract_hour,
    extract_month,
    extract_week,
    extract_year,
    weekday_name,
    whole_units_decimal,
)
from starmart.operators.keys import assign_row_ids
from starmart.spec import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

FACT_COLUMNS = [c for c in SONGPLAYS.column_names if c != "songplay_id"]


def play_events(events: DataFrame) -> DataFrame:
    """Play events ('NextSong') that can become facts: user and session set."""
    return events.where(
        (F.col("page") == "NextSong") & F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
    )


def playable_songs(songs: DataFrame) -> DataFrame:
    """Catalog records a play may match: ids set and a duration of at least one
    whole second (truncated toward zero; NULL fails).  ``duration >= 1`` is
    the same test and reaches the Parquet scan as a pushed filter."""
    d = F.col("duration")
    return songs.where(
        (d >= 1) & ~F.isnan(d.cast("double")) & F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
    )


def matched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact columns of every (play, catalog record) match, repeats kept.

    Plays join the catalog on exact title and artist name; one play may
    match several song ids (one row each).  The join strategy is left to the planner: the catalog is broadcast only
    when its measured size is under the broadcast threshold, and adaptive
    execution splits skewed join partitions."""
    e = play_events(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        "user_id",
        "level",
        F.col("session_id").cast("string").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
    )
    s = playable_songs(songs).select("title", "artist_name", "song_id", "artist_id")
    joined = e.join(s, (e["song"] == s["title"]) & (e["artist"] == s["artist_name"]), "inner")
    return joined.select(*FACT_COLUMNS)


def fact_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct fact rows without ids: ``matched_plays`` with repeats and
    plays of the same second removed."""
    return matched_plays(events, songs).distinct()


def fact_songplays(events: DataFrame, songs: DataFrame, id_start=0) -> DataFrame:
    """The song-play fact with a unique, dense ``songplay_id`` from ``id_start``."""
    rows = matched_plays(events, songs)
    with_ids = assign_row_ids(rows, "songplay_id", FACT_COLUMNS, start=id_start, distinct=True)
    return with_ids.select(*SONGPLAYS.column_names)


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct user attributes from events on any page that carry a user id
    (an empty id is kept)."""
    return (
        events.where(F.col("user_id").isNotNull())
        .select(
            "user_id",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
        .select(*USERS.column_names)
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct song attributes, whatever the duration."""
    return (
        songs.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
        .select(
            "song_id",
            "title",
            "artist_id",
            F.col("year").cast("int").alias("year"),
            whole_units_decimal("duration").alias("duration"),
        )
        .distinct()
        .select(*SONGS.column_names)
    )


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist id, name, location and whole-degree coordinates."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            whole_units_decimal("artist_latitude").alias("latitude"),
            whole_units_decimal("artist_longitude").alias("longitude"),
        )
        .distinct()
        .select(*ARTISTS.column_names)
    )


def dim_time(events: DataFrame) -> DataFrame:
    """One row per distinct event second (any page), with its calendar parts.

    Only the second is de-duplicated (one narrow column through the
    shuffle); the parts are derived afterwards."""
    seconds = events.where(F.col("ts").isNotNull()).select(
        epoch_ms_to_timestamp("ts").alias("start_time")
    ).distinct()
    t = F.col("start_time")
    return seconds.select(
        t,
        extract_hour(t).alias("hour"),
        extract_day(t).alias("day"),
        extract_week(t).alias("week"),
        extract_month(t).alias("month"),
        extract_year(t).alias("year"),
        weekday_name(t).alias("weekday"),
    ).select(*TIME.column_names)
