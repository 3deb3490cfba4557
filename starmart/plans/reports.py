"""Listening reports on the star schema and the event log.

Counting is done with grouped aggregation, which Spark runs as a map-side
partial aggregate, a shuffle of the partial results, and a final aggregate,
so a hot key is combined before it crosses the network.  Distinct counts
are rewritten by Spark into a two-level aggregation on (key, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    epoch_ms_to_timestamp,
    epoch_seconds,
    extract_hour,
    extract_week,
    extract_year,
    utc_date,
    weekday_name,
    whole_units,
)
from starmart.operators.topk import top_k, top_k_per_group
from starmart.plans.star import dim_songs

PLAY = "NextSong"
CANCELLATION = "Cancellation Confirmation"


def known_user() -> F.Column:
    return F.col("user_id").isNotNull() & (F.col("user_id") != "")


# --- from the song-play fact ------------------------------------------------------

def top_songs(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most played song ids (ties by song id) with plays, listeners and
    the smallest catalog title of the id."""
    per_song = fact.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    best = top_k(per_song, [F.col("plays").desc(), F.col("song_id").asc()], k)
    titles = (
        songs.join(F.broadcast(best.select("song_id")), "song_id", "left_semi")
        .groupBy("song_id")
        .agg(F.min("title").alias("title"))
    )
    return best.join(titles, "song_id", "left").select(
        F.col("rank").cast("int"), "song_id", "title", "plays", "listeners"
    )


def top_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    per_artist = fact.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )
    best = top_k(per_artist, [F.col("plays").desc(), F.col("artist_id").asc()], k)
    return best.select(F.col("rank").cast("int"), "artist_id", "plays", "listeners", "songs")


def daily_top_songs(fact: DataFrame, k: int = 5) -> DataFrame:
    per_day = (
        fact.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("day"), "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    ranked = top_k_per_group(
        per_day, ["day"], [F.col("plays").desc(), F.col("song_id").asc()], k, spread_cols=["song_id"]
    )
    return ranked.select("day", F.col("rank").cast("int"), "song_id", "plays")


def plays_by_hour_level(fact: DataFrame) -> DataFrame:
    """Plays and listeners per hour of day and level.

    The time dimension is a function of ``start_time`` (one row per second),
    so its hour is derived from the fact row directly; that is the same
    result as the join, without shuffling both tables."""
    return (
        fact.where(F.col("start_time").isNotNull())
        .groupBy(extract_hour("start_time").alias("hour"), "level")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))
    )


def plays_by_weekday(fact: DataFrame) -> DataFrame:
    """Plays and distinct songs per (calendar year, ISO week, weekday name)."""
    t = F.col("start_time")
    return (
        fact.where(t.isNotNull())
        .groupBy(extract_year(t).alias("year"), extract_week(t).alias("week"), weekday_name(t).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("song_id").alias("songs"))
    )


def plays_by_location(fact: DataFrame) -> DataFrame:
    return fact.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("users"),
        (F.sum(F.when(F.col("level") == "paid", 1).otherwise(0)) / F.count(F.lit(1))).cast("double").alias("paid_share"),
    )


def user_play_stats(fact: DataFrame) -> DataFrame:
    return fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"),
    )


def songs_by_year(fact: DataFrame, songs_dim: DataFrame) -> DataFrame:
    """Songs and plays per release year; a song's year is the largest of its
    dimension rows (0 stays 0, NULL is its own group)."""
    song_year = songs_dim.groupBy("song_id").agg(F.max("year").alias("year"))
    plays = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    per_song = song_year.join(plays, "song_id", "left")
    return per_song.groupBy("year").agg(
        F.count(F.lit(1)).alias("songs"), F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("plays")
    )


def artist_catalog_stats(songs_dim: DataFrame) -> DataFrame:
    pairs = songs_dim.select("artist_id", "song_id", "duration").distinct()
    durations = pairs.groupBy("artist_id").agg(F.avg(F.col("duration").cast("double")).alias("avg_duration"))
    years = songs_dim.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.min(F.when(F.col("year") > 0, F.col("year"))).cast("int").alias("first_year"),
        F.max(F.when(F.col("year") > 0, F.col("year"))).cast("int").alias("last_year"),
        F.count_distinct(F.when(F.col("year").isNull() | (F.col("year") == 0), F.col("song_id"))).alias(
            "unknown_year_songs"
        ),
    )
    return years.join(durations, "artist_id", "left").select(
        "artist_id", "songs", "avg_duration", "first_year", "last_year", "unknown_year_songs"
    )


# --- from the event log -------------------------------------------------------------

def daily_active_users(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("ts").isNotNull() & known_user())
        .groupBy(utc_date("ts").alias("day"), "level")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("page") == PLAY, 1)).alias("plays"),
        )
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    active = events.where(F.col("ts").isNotNull() & known_user()).select(
        F.trunc(utc_date("ts"), "month").alias("month"), "user_id", "level", "ts"
    )
    monthly = active.groupBy("month").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
    )
    first_month = (
        active.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
        .groupBy(F.trunc(utc_date("first_ts"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return monthly.join(first_month, "month", "left").select(
        "month", "users", "paid_users", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users")
    )


def page_activity(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("day"), "page", "auth")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count(F.when(F.col("status") == 404, 1)).alias("errors"),
        )
    )


def active_listeners_per_minute(events: DataFrame) -> DataFrame:
    minute = epoch_ms_to_timestamp(F.col("ts") - F.pmod("ts", F.lit(60_000)))
    return (
        events.where((F.col("page") == PLAY) & F.col("ts").isNotNull() & known_user())
        .groupBy(minute.alias("minute"))
        .agg(F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )


def listening_seconds_per_user_day(events: DataFrame) -> DataFrame:
    return (
        events.where((F.col("page") == PLAY) & F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.coalesce(F.sum(whole_units("length")), F.lit(0)).cast("bigint").alias("seconds"),
        )
    )


def session_summary(events: DataFrame) -> DataFrame:
    plays = F.col("page") == PLAY
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy(F.col("session_id").cast("bigint").alias("session_id"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.min(F.when(known_user(), F.col("user_id"))).alias("user_id"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(plays, 1)).alias("plays"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.coalesce(F.sum(F.when(plays, whole_units("length"))), F.lit(0)).cast("bigint").alias("listened"),
        )
        .withColumn("seconds", ((F.col("end_ts") - F.col("start_ts")) / F.lit(1000)).cast("double"))
        .select("session_id", "users", "user_id", "events", "plays", "start_ts", "end_ts", "seconds", "listened")
    )


def user_top_artists(events: DataFrame, k: int = 3) -> DataFrame:
    per_pair = (
        events.where((F.col("page") == PLAY) & known_user() & F.col("artist").isNotNull())
        .groupBy("user_id", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    totals = per_pair.groupBy("user_id").agg(F.sum("plays").alias("_total"))
    ranked = top_k_per_group(
        per_pair, ["user_id"], [F.col("plays").desc(), F.col("artist").asc()], k, spread_cols=["artist"]
    )
    return ranked.join(totals, "user_id", "inner").select(
        "user_id", F.col("rank").cast("int"), "artist", "plays",
        (F.col("plays") / F.col("_total")).cast("double").alias("share"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week (Monday-based ISO weeks), how many
    are active in each later week."""
    user_weeks = (
        events.where(F.col("ts").isNotNull() & known_user())
        .select("user_id", F.trunc(utc_date("ts"), "week").alias("week"))
        .distinct()
    )
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = user_weeks.join(cohorts, "user_id", "inner").select(
        "cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_after"), "user_id"
    )
    return (
        activity.groupBy("cohort", "weeks_after")
        .agg(F.count(F.lit(1)).alias("users"))
        .join(sizes, "cohort", "inner")
        .select("cohort", "weeks_after", "users", "cohort_size")
    )


CUT_OFF_PARTS = 16


def with_cut_off(rows: DataFrame, cut_offs: DataFrame, how: str) -> DataFrame:
    """Event rows with their user's row of ``cut_offs``.  A user's events are
    dealt over several parts for the join, so that it is followed by partial
    sums and a user with very many events does not end up in one task."""
    part = F.pmod(F.xxhash64("ts", "page"), F.lit(CUT_OFF_PARTS))
    copies = cut_offs.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(CUT_OFF_PARTS - 1).cast("bigint"))))
    return rows.withColumn("_part", part).join(copies, ["user_id", "_part"], how).drop("_part")


def churned_users(events: DataFrame) -> DataFrame:
    """Cancelling users with the time and level of their earliest
    cancellation, plays before it and active days before it."""
    cancels = (
        events.where((F.col("page") == CANCELLATION) & known_user() & F.col("ts").isNotNull())
        .groupBy("user_id")
        # Earliest time first, then the smallest non-NULL level at that time.
        .agg(F.min(F.struct("ts", F.col("level").isNull().alias("_no_level"), "level")).alias("_c"))
        .select("user_id", F.col("_c.ts").alias("_cts"), F.col("_c.level").alias("level"))
    )
    before = (
        with_cut_off(events.where(F.col("ts").isNotNull()).select("user_id", "ts", "page"), cancels.select("user_id", "_cts"), "inner")
        .where(F.col("ts") < F.col("_cts"))
        .groupBy("user_id")
        .agg(
            F.count(F.when(F.col("page") == PLAY, 1)).alias("plays_before"),
            F.count_distinct(utc_date("ts")).alias("active_days"),
        )
    )
    return cancels.join(before, "user_id", "left").select(
        "user_id",
        epoch_ms_to_timestamp("_cts").alias("cancelled_at"),
        "level",
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
    )


def churn_features(events: DataFrame) -> DataFrame:
    """Per-user behaviour before the earliest cancellation, with the label."""
    users = events.where(known_user())
    cancelled = users.where(F.col("page") == CANCELLATION).groupBy("user_id").agg(F.min("ts").alias("_cut"))
    rows = with_cut_off(users.select("user_id", "ts", "page", "session_id", "level"), cancelled, "left")
    q = F.col("ts").isNotNull() & (F.col("_cut").isNull() | (F.col("ts") < F.col("_cut")))

    def n(cond):
        return F.count(F.when(q & cond, 1))

    return rows.groupBy("user_id").agg(
        F.max(F.when(F.col("page") == CANCELLATION, 1).otherwise(0)).cast("int").alias("label"),
        F.count(F.when(q, 1)).alias("events"),
        n(F.col("page") == PLAY).alias("plays"),
        n(F.col("page") == "Thumbs Up").alias("thumbs_up"),
        n(F.col("page") == "Thumbs Down").alias("thumbs_down"),
        n(F.col("page") == "Add to Playlist").alias("playlist_adds"),
        n(F.col("page") == "Roll Advert").alias("adverts"),
        F.count_distinct(F.when(q, F.col("session_id"))).alias("sessions"),
        n(F.col("level") == "paid").alias("paid_events"),
        ((F.max(F.when(q, F.col("ts"))) - F.min(F.when(q, F.col("ts")))) / F.lit(86400000)).cast("double").alias("span_days"),
    )


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays whose exact (song, artist) matches no catalog record of at least
    one whole second, per (song, artist), with whether a match exists after
    lower-casing and trimming."""
    catalog = songs.where((F.col("duration") >= 1) & ~F.isnan(F.col("duration").cast("double")))
    exact = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    # Counted before the join, so a much played song is one row there.
    counted = events.where(F.col("page") == PLAY).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users")
    )
    unmatched = counted.join(exact, ["song", "artist"], "left_anti")
    loose = catalog.select(
        F.lower(F.trim("title")).alias("_s"), F.lower(F.trim("artist_name")).alias("_a")
    ).distinct().withColumn("ci_match", F.lit(True))
    return (
        unmatched.join(loose, (F.lower(F.trim("song")) == F.col("_s")) & (F.lower(F.trim("artist")) == F.col("_a")), "left")
        .select("song", "artist", "plays", "users", F.coalesce("ci_match", F.lit(False)).alias("ci_match"))
    )


def catalog_match_rate(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC day, plays and the share of them whose exact title and artist
    name match a catalog record of at least one whole second: the part of
    listening the star schema can attribute to a song."""
    d = F.col("duration")
    keys = (
        songs.where((d >= 1) & ~F.isnan(d.cast("double")))
        .select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
        .distinct()
        .withColumn("_matched", F.lit(1))
    )
    plays = events.where((F.col("page") == PLAY) & F.col("ts").isNotNull()).select(
        utc_date("ts").alias("day"), "song", "artist"
    )
    return (
        plays.join(keys, ["song", "artist"], "left")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("plays"), F.count("_matched").alias("matched_plays"))
        .withColumn("match_rate", (F.col("matched_plays") / F.col("plays")).cast("double"))
    )


def credited_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Each play with catalog candidates once, credited to one of them: of the
    songs that share its title and artist, that with the duration nearest to
    what was played (ties and unknown lengths: the smallest id, then the
    smallest artist id)."""
    d = F.col("duration")
    catalog = songs.where((d >= 1) & ~F.isnan(d.cast("double"))).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id", "artist_id", "duration"
    ).distinct()
    plays = events.where((F.col("page") == PLAY) & F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    play = ["second", "user_id", "session_id", "song", "artist", "length"]
    plays = plays.withColumn("second", epoch_seconds("ts")).select(*play).distinct()
    length = F.col("length").cast("double")
    apart = F.when(length.isNull() | F.isnan(length), 0.0).otherwise(F.abs(length - d.cast("double")))
    credited = plays.join(catalog, ["song", "artist"]).groupBy(*play).agg(
        F.min(F.struct(apart.alias("apart"), "song_id", "artist_id")).alias("_c"), (F.min("song_id") != F.max("song_id")).alias("contested")
    )
    return credited.select("second", "user_id", "_c.song_id", "_c.artist_id", "contested")


def attributed_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays, contested plays and listeners per song, each play credited once."""
    return credited_plays(events, songs).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("contested").alias("contested"), F.count_distinct("user_id").alias("listeners")
    )


def royalty_shares(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Each artist's share of a month's payout, in two ways: ``pool_share`` is
    the artist's part of all plays, ``listener_share`` the average of its parts
    of each listener's own plays.  Both add up to 1 in a month."""
    plays = credited_plays(events, songs).where(known_user() & F.col("second").isNotNull())
    month = F.to_date(F.trunc(utc_date(F.col("second") * 1000), "month")).alias("month")
    by_listener = plays.groupBy(month, "user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    listeners = by_listener.groupBy("month", "user_id").agg(F.sum("n").alias("own"))
    months = listeners.groupBy("month").agg(F.sum("own").alias("all_plays"), F.count(F.lit(1)).alias("all_listeners"))
    artists = by_listener.join(listeners, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum(F.col("n") / F.col("own")).alias("parts")
    )
    return artists.join(months, "month").select(
        "month", "artist_id", "plays", "listeners",
        (F.col("plays") / F.col("all_plays")).alias("pool_share"), (F.col("parts") / F.col("all_listeners")).alias("listener_share"),
    )


def play_cube(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Plays and listeners by month, level and gender with every subtotal; an
    ``all_`` column says that a row sums over that attribute."""
    rows = fact.join(users.select("user_id", "gender"), "user_id", "left").select(
        F.trunc("start_time", "month").alias("month"), "level", "gender", "user_id"
    )
    whole = lambda c: (F.grouping(c) == 1).alias(f"all_{c}s")
    return rows.cube("month", "level", "gender").agg(
        whole("month"), whole("level"), whole("gender"), F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Per UTC day, known users who opened the upgrade page, who submitted an
    upgrade and who submitted a downgrade."""
    rows = events.where(F.col("ts").isNotNull() & known_user())
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count_distinct(F.when(F.col("page") == "Upgrade", F.col("user_id"))).alias("upgrade_views"),
        F.count_distinct(F.when(F.col("page") == "Submit Upgrade", F.col("user_id"))).alias("upgrades"),
        F.count_distinct(F.when(F.col("page") == "Submit Downgrade", F.col("user_id"))).alias("downgrades"),
    )


def hourly_plays_by_location(fact: DataFrame) -> DataFrame:
    """Plays and listeners per hour of day (UTC) and user location, for
    scheduling regional programming."""
    return (
        fact.where(F.col("start_time").isNotNull())
        .groupBy(extract_hour("start_time").alias("hour"), "location")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))
    )
