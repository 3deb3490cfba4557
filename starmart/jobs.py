"""Runnable jobs: each takes a session and the folder that holds the input
tables (one Parquet file or folder per table, named ``<table>.parquet``)
and returns a DataFrame.

Jobs that store tables write them into a fresh database under the
session's warehouse folder unless ``warehouse`` names another location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import approx, audience, flat, history, likeness, models, pipeline, quality, reports, star
from starmart.sources import events as event_source
from starmart.sources import songs as song_source
from starmart.functions import timeparts
from starmart.operators import constraints
from starmart.sources.tables import Warehouse
from starmart.spec import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TIME


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of ``data_dir`` (``<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# --- star schema builds -------------------------------------------------------

def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play fact over the event log and the catalog records."""
    return star.fact_songplays(read_table(spark, data_dir, "app_events"), read_table(spark, data_dir, "song_records"))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension: distinct user attributes of events carrying a user id."""
    return star.dim_users(read_table(spark, data_dir, "app_events"))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song dimension: distinct catalog song attributes, durations in whole seconds."""
    return star.dim_songs(read_table(spark, data_dir, "song_records"))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist dimension: distinct artist attributes, coordinates in whole degrees."""
    return star.dim_artists(read_table(spark, data_dir, "song_records"))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: every distinct event second with its calendar parts."""
    return star.dim_time(read_table(spark, data_dir, "app_events"))


# --- loads ----------------------------------------------------------------------

def _raw_inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "event_files"),
        read_table(spark, data_dir, "log_jsonpaths"),
        read_table(spark, data_dir, "song_files"),
    )


def load_staging_events(spark: SparkSession, data_dir: str, max_bad: int | None = None) -> DataFrame:
    """Staging rows of every good log line (bad lines skipped unless
    ``max_bad`` is set, in which case more bad lines fail the load)."""
    lines, paths, _ = _raw_inputs(spark, data_dir)
    return event_source.load_staging_events(lines, paths, max_bad=max_bad)


def load_staging_songs(spark: SparkSession, data_dir: str, max_bad: int | None = None) -> DataFrame:
    """Staging rows of every good song record."""
    return song_source.load_staging_songs(read_table(spark, data_dir, "song_files"), max_bad=max_bad)


def quarantine_bad_event_lines(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rejected log lines with their reason, also stored as a side table."""
    lines, paths, _ = _raw_inputs(spark, data_dir)
    bad = event_source.quarantine_event_lines(lines, paths)
    wh = warehouse or Warehouse(spark)
    wh.replace_rows(pipeline.EVENT_REJECTS, bad)
    return wh.table(pipeline.EVENT_REJECTS)


def quarantine_bad_song_files(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rejected song files with their reason, also stored as a side table."""
    bad = song_source.quarantine_song_files(read_table(spark, data_dir, "song_files"))
    wh = warehouse or Warehouse(spark)
    wh.replace_rows("song_file_rejects", bad)
    return wh.table("song_file_rejects")


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and value types of arriving log lines against those the load maps."""
    lines, paths, _ = _raw_inputs(spark, data_dir)
    return quality.log_schema_drift(lines, paths)


def load_staging(spark: SparkSession, data_dir: str, max_bad: int | None = None,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Appends all raw log lines, then all song files, to the staging tables."""
    lines, paths, files = _raw_inputs(spark, data_dir)
    return pipeline.load_staging(warehouse or Warehouse(spark), lines, paths, files, max_bad=max_bad)


def build_star(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Appends the five star tables built from the event log and catalog
    records (standing for the staging tables) and reports their counts."""
    wh = warehouse or Warehouse(spark)
    pipeline.build_star(wh, read_table(spark, data_dir, "app_events"), read_table(spark, data_dir, "song_records"))
    return pipeline.star_counts(wh)


def full_refresh(spark: SparkSession, data_dir: str, max_bad: int | None = None,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """The whole batch job from raw files to the stored star."""
    lines, paths, files = _raw_inputs(spark, data_dir)
    return pipeline.full_refresh(warehouse or Warehouse(spark), lines, paths, files, max_bad=max_bad)


# --- reports ----------------------------------------------------------------------

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_records")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without ids: reports that only count need no numbering."""
    return star.fact_rows(_events(spark, data_dir), _songs(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played song ids with listeners and catalog title."""
    return reports.top_songs(_facts(spark, data_dir), _songs(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played artists with listeners and distinct songs."""
    return reports.top_artists(_facts(spark, data_dir))


def daily_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the five most played song ids."""
    return reports.daily_top_songs(_facts(spark, data_dir))


def plays_by_hour_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per hour of day and subscription level."""
    return reports.plays_by_hour_level(_facts(spark, data_dir))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct songs per calendar year, ISO week and weekday."""
    return reports.plays_by_weekday(_facts(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and paid share per user location."""
    return reports.plays_by_location(_facts(spark, data_dir))


def user_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: plays, distinct songs, artists and sessions, first and last play."""
    return reports.user_play_stats(_facts(spark, data_dir))


def songs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs and plays per release year."""
    return reports.songs_by_year(_facts(spark, data_dir), star.dim_songs(_songs(spark, data_dir)))


def artist_catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: songs, mean duration, known release years, unknown-year songs."""
    return reports.artist_catalog_stats(star.dim_songs(_songs(spark, data_dir)))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, events and plays per UTC day and level."""
    return reports.daily_active_users(_events(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, paid and new users per UTC month."""
    return reports.monthly_active_users(_events(spark, data_dir))


def page_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, users and errors per page and authentication state."""
    return reports.page_activity(_events(spark, data_dir))


def active_listeners_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners and plays per UTC minute."""
    return reports.active_listeners_per_minute(_events(spark, data_dir))


def listening_seconds_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and whole seconds listened per user and day."""
    return reports.listening_seconds_per_user_day(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: owner, span, events, plays and seconds listened."""
    return reports.session_summary(_events(spark, data_dir))


def user_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three most played artists with their share."""
    return reports.user_top_artists(_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each first-seen week active in each later week."""
    return reports.weekly_retention(_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelling users with time, level and activity before cancelling."""
    return reports.churned_users(_events(spark, data_dir))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user behaviour before cancelling and the churn label."""
    return reports.churn_features(_events(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays matching no playable catalog record, per title and artist."""
    return reports.unmatched_plays(_events(spark, data_dir), _songs(spark, data_dir))


def likely_songs_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog song most like each played title and artist that match none."""
    return likeness.likely_songs(unmatched_plays(spark, data_dir), _songs(spark, data_dir))


def royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payout shares of artists, by all plays and by listener."""
    return reports.royalty_shares(_events(spark, data_dir), _songs(spark, data_dir))


def flat_songplays(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Writes the fact with its listener, song, artist and time attributes as one
    table and returns the stored rows."""
    users = history.users_current(_events(spark, data_dir))
    return flat.store_flat_songplays(warehouse or Warehouse(spark), fact_songplays(spark, data_dir), users, _songs(spark, data_dir))


# --- data quality -------------------------------------------------------------------

def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL declared keys of the five star tables."""
    return quality.primary_key_audit(_events(spark, data_dir), _songs(spark, data_dir))


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys missing from their dimensions."""
    return quality.orphan_fact_keys(_events(spark, data_dir), _songs(spark, data_dir))


def catalog_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and artist pairs carried by several song ids."""
    return quality.catalog_title_collisions(_songs(spark, data_dir))


def artist_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    return quality.artist_attribute_conflicts(_songs(spark, data_dir))


def song_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids on several records: exact repeats or conflicts."""
    return quality.song_id_conflicts(_songs(spark, data_dir))


def event_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, empty and distinct counts for every event column."""
    return quality.event_null_profile(_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: rows, distinct rows and distinct fact seconds."""
    return quality.duplicate_event_report(_events(spark, data_dir))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log files holding lines from before the file's day."""
    return quality.late_log_lines(read_table(spark, data_dir, "event_files"))


def attributed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per song with each play credited to one song only."""
    return reports.attributed_plays(_events(spark, data_dir), read_table(spark, data_dir, "song_records"))


def play_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by month, level and gender with all subtotals."""
    events = _events(spark, data_dir)
    return reports.play_cube(star.fact_rows(events, read_table(spark, data_dir, "song_records")), history.users_current(events))


# --- user history ---------------------------------------------------------------------

def users_current(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The deduplicated user dimension, upserted into the stored
    ``users_current`` table (of ``warehouse``, or a new database)."""
    return history.upsert_users_current(warehouse or Warehouse(spark), _events(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with several sessions active at the same time."""
    return history.shared_accounts(_events(spark, data_dir))


def users_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uninterrupted subscription-level periods per user."""
    return history.users_level_history(_events(spark, data_dir))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrades, downgrades and other level changes per day."""
    return history.level_changes(_events(spark, data_dir))


def plays_since_level_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by the weeks since the listener's last level change."""
    return history.plays_since_level_change(_events(spark, data_dir), _facts(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one song follows another within a session."""
    return history.song_transitions(_events(spark, data_dir))


# --- approximate answers ------------------------------------------------------------------

def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and estimated distinct listeners per song and artist."""
    return approx.approx_listeners_per_song(_events(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and estimated distinct users per day."""
    return approx.approx_daily_users(_events(spark, data_dir))


def rolling_audience(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Listeners of the last 7 and 28 days for every day, from daily summaries
    that are first brought up to date with the event log."""
    return audience.rolling_audience(audience.store_daily_listeners(warehouse or Warehouse(spark), _events(spark, data_dir)))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate session length and plays quantiles by level."""
    return approx.approx_session_length_quantiles(_events(spark, data_dir))


def heavy_hitter_songs(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Songs holding at least a share ``phi`` of all plays."""
    return approx.heavy_hitter_songs(_events(spark, data_dir), phi)


def sample_plays(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of song-play facts, whole rows with ids."""
    fact = fact_songplays(spark, data_dir)
    return approx.sample_rows(fact, fraction, seed, star.FACT_COLUMNS)


# --- models ---------------------------------------------------------------------------------

def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every user from a model trained on a split."""
    scored, _ = models.churn_model(reports.churn_features(_events(spark, data_dir)))
    return scored


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clustered into listening segments."""
    return models.listener_segments(reports.churn_features(_events(spark, data_dir)))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed songs per user by what is played next to the user's songs."""
    return models.song_recommendations(_facts(spark, data_dir))


def catalog_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays and the share matched to the catalog."""
    return reports.catalog_match_rate(_events(spark, data_dir), _songs(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users opening, submitting upgrades and submitting downgrades."""
    return reports.upgrade_funnel(_events(spark, data_dir))


# --- single operators over the input tables ---------------------------------------------

def coerce_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log converted to the staging column types (session id as
    text, lengths truncated to whole seconds)."""
    return constraints.coerce_to_schema(_events(spark, data_dir), STAGING_EVENTS)


def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records typed as staging songs, failing on a NULL required id."""
    typed = constraints.coerce_to_schema(_songs(spark, data_dir), STAGING_SONGS)
    return constraints.enforce_not_null(typed, STAGING_SONGS.not_null, STAGING_SONGS.name)


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event time as epoch milliseconds and as its whole UTC second."""
    return _events(spark, data_dir).select("ts", timeparts.epoch_ms_to_timestamp("ts").alias("start_time"))


def join_events_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play events paired with every playable catalog record of the same exact
    title and artist name, before repeats are removed."""
    return star.matched_plays(_events(spark, data_dir), _songs(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows without ids: the matched plays with repeats removed."""
    return _facts(spark, data_dir)


def write_bucketed(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Writes the fact into its day-partitioned, song-bucketed, sorted table
    and returns the stored rows."""
    wh = warehouse or Warehouse(spark)
    wh.append(SONGPLAYS, fact_songplays(spark, data_dir))
    return wh.rows(SONGPLAYS)


def write_sorted(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Writes the time dimension range-partitioned and sorted by second and
    returns the stored rows."""
    wh = warehouse or Warehouse(spark)
    wh.append(TIME, dim_time(spark, data_dir))
    return wh.rows(TIME)


def hourly_plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per hour of day and user location."""
    return reports.hourly_plays_by_location(_facts(spark, data_dir))
