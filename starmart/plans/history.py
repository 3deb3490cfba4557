"""User history: the current user dimension, level periods, level changes
and song-to-song transitions.

Latest-row selection is an aggregation (``max`` over a struct ordered by
time, then tie-breakers), which Spark combines map-side.  Sequence logic
(runs of the same level, consecutive plays) uses the balanced ordered scan,
so one very active listener or session does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import epoch_ms_to_timestamp, epoch_seconds, utc_date
from starmart.operators.asof import as_of
from starmart.operators.materialize import materialize
from starmart.operators.scan import ordered_scan
from starmart.plans.reports import PLAY, known_user
from starmart.sources.tables import Warehouse
from starmart.spec import TableSpec


def users_current(events: DataFrame) -> DataFrame:
    """One row per user from the user's latest event (ties: greatest level,
    first name, last name, gender; NULLs lowest), with first and last seen."""
    return latest_users(events).drop("last_ts")


def latest_users(events: DataFrame) -> DataFrame:
    """``users_current`` with the millisecond of the latest event, which tells
    two events of one second apart."""
    latest = (
        events.where(known_user() & F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(F.struct("ts", "level", "firstName", "lastName", "gender")).alias("_l"),
            F.min("ts").alias("_first"),
        )
    )
    return latest.select(
        "user_id",
        F.col("_l.firstName").alias("first_name"),
        F.col("_l.lastName").alias("last_name"),
        F.col("_l.gender").alias("gender"),
        F.col("_l.level").alias("level"),
        epoch_ms_to_timestamp("_first").alias("first_seen"),
        epoch_ms_to_timestamp(F.col("_l.ts")).alias("last_seen"),
        F.col("_l.ts").alias("last_ts"),
    )


USERS_CURRENT = TableSpec(
    name="users_current",
    columns=(("user_id", "string"), ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
             ("level", "string"), ("first_seen", "timestamp_ntz"), ("last_seen", "timestamp_ntz"), ("last_ts", "bigint")),
    not_null=("user_id",),
    primary_key="user_id",
    sort_by=("user_id",),
)


def upsert_users_current(wh: Warehouse, events: DataFrame) -> DataFrame:
    """Merges the users of new events into the stored ``users_current``: a
    user's row is replaced when the new events are later, first_seen keeps
    the earliest.  The merged rows are checkpointed before the table is
    rewritten, since they read the table."""
    incoming = latest_users(events)
    if not wh.exists(USERS_CURRENT.name):
        wh.overwrite(USERS_CURRENT, incoming)
        return wh.table(USERS_CURRENT.name).drop("last_ts")
    stored = wh.table(USERS_CURRENT.name)
    both = stored.unionByName(incoming)
    merged = both.groupBy("user_id").agg(
        F.max(F.struct("last_ts", "level", "first_name", "last_name", "gender", "last_seen")).alias("_l"),
        F.min("first_seen").alias("first_seen"),
    ).select(
        "user_id", "_l.first_name", "_l.last_name", "_l.gender", "_l.level", "first_seen", "_l.last_seen", "_l.last_ts"
    )
    wh.overwrite(USERS_CURRENT, materialize(merged, "users-current"))
    return wh.table(USERS_CURRENT.name).drop("last_ts")


def level_periods(events: DataFrame) -> DataFrame:
    """Maximal runs of one level per user in (ts, level) order:
    user_id, level, from_ts, events, and the run's position ``_segment``."""
    rows = events.where(known_user() & F.col("ts").isNotNull() & F.col("level").isNotNull()).select(
        "user_id", "ts", "level"
    )
    scanned = ordered_scan(
        rows, ["user_id"], ["ts", "level"], ["level"],
        new_segment=lambda prev, cur: prev("level") != cur("level"),
    )
    return scanned.groupBy("user_id", "_segment").agg(
        F.min("level").alias("level"), F.min("ts").alias("from_ts"), F.count(F.lit(1)).alias("events")
    )


def _with_neighbours(periods: DataFrame) -> DataFrame:
    """Each period with the next period's start and the previous level; the
    next period begins right after this one in scan order."""
    nxt = periods.select(
        F.col("user_id").alias("_nu"), F.col("_segment").alias("_ns"), F.col("from_ts").alias("to_ts")
    )
    prv = periods.select(
        F.col("user_id").alias("_pu"),
        (F.col("_segment") + F.col("events")).alias("_ps"),
        F.col("level").alias("prev_level"),
    )
    return (
        periods.join(nxt, (F.col("user_id") == F.col("_nu")) & (F.col("_segment") + F.col("events") == F.col("_ns")), "left")
        .join(prv, (F.col("user_id") == F.col("_pu")) & (F.col("_segment") == F.col("_ps")), "left")
        .drop("_nu", "_ns", "_pu", "_ps")
    )


def users_level_history(events: DataFrame) -> DataFrame:
    """One row per uninterrupted level period of each user."""
    p = _with_neighbours(level_periods(events))
    return p.select(
        "user_id",
        "level",
        epoch_ms_to_timestamp("from_ts").alias("valid_from"),
        epoch_ms_to_timestamp("to_ts").alias("valid_to"),
        "events",
    )


def level_changes(events: DataFrame) -> DataFrame:
    """Upgrades (free to paid), downgrades (paid to free) and other level
    changes per UTC day, counted on the day a new period starts."""
    p = _with_neighbours(level_periods(events)).where(F.col("prev_level").isNotNull())
    up = (F.col("prev_level") == "free") & (F.col("level") == "paid")
    down = (F.col("prev_level") == "paid") & (F.col("level") == "free")
    return p.groupBy(utc_date("from_ts").alias("day")).agg(
        F.count(F.when(up, 1)).alias("upgrades"),
        F.count(F.when(down, 1)).alias("downgrades"),
        F.count(F.when(~up & ~down, 1)).alias("other_changes"),
        F.count_distinct("user_id").alias("users"),
    )


WEEK_S = 7 * 24 * 60 * 60


def plays_since_level_change(events: DataFrame, fact: DataFrame) -> DataFrame:
    """Plays and listeners by the weeks since the listener's last upgrade,
    downgrade or other level change, counted from 0.

    Each play belongs to the level period that holds at its second.  ``change``
    is 'none', without a week, in a user's first period and outside any."""
    p = _with_neighbours(level_periods(events))
    was, now = F.col("prev_level"), F.col("level")
    change = (
        F.when(was.isNull(), "none").when((was == "free") & (now == "paid"), "upgrade")
        .when((was == "paid") & (now == "free"), "downgrade").otherwise("other")
    )
    since, until = epoch_seconds("from_ts"), epoch_seconds("to_ts")
    # A period that ends in the second in which it begins holds no play.
    periods = p.where(until.isNull() | (until > since)).select("user_id", epoch_ms_to_timestamp("from_ts").alias("valid_from"), change.alias("change"))
    plays = as_of(fact.where(F.col("start_time").isNotNull()).select("user_id", "start_time"), periods, "user_id", "start_time", "valid_from")
    weeks = F.floor(F.timestamp_diff("SECOND", "valid_from", "start_time") / WEEK_S).cast("int")
    change = F.coalesce("change", F.lit("none"))
    return plays.groupBy(change.alias("change"), F.when(change != "none", weeks).alias("week")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def song_transitions(events: DataFrame) -> DataFrame:
    """How often one (song, artist) follows another within a session."""
    plays = events.where(
        (F.col("page") == PLAY)
        & F.col("session_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("song").isNotNull()
        & F.col("artist").isNotNull()
    ).distinct()
    scanned = ordered_scan(
        plays.select("session_id", "ts", "itemInSession", "song", "artist"),
        ["session_id"], ["ts", "itemInSession", "song", "artist"], ["song", "artist"],
    )
    return (
        scanned.where(~F.col("_first"))
        .groupBy(
            F.col("prev_song").alias("from_song"),
            F.col("prev_artist").alias("from_artist"),
            F.col("song").alias("to_song"),
            F.col("artist").alias("to_artist"),
        )
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("session_id").alias("sessions"))
    )


SPAN_GAP_MS = 30 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000


def shared_accounts(events: DataFrame) -> DataFrame:
    """Users with several sessions active at once: the most at any time, the
    milliseconds with two or more, and how many sessions took part.

    A session is active from the first to the last of its events that follow
    within 30 minutes.  These spans are cut at midnight, so that each day of a
    user is worked on by itself and a busy account spreads over many tasks."""
    rows = events.where(known_user() & F.col("session_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "session_id", "ts")
    scanned = ordered_scan(
        rows, ["user_id", "session_id"], ["ts"], ["ts"], new_segment=lambda prev, cur: cur("ts") - prev("ts") > SPAN_GAP_MS
    )
    spans = scanned.groupBy("user_id", "session_id", "_segment").agg(F.min("ts").alias("a"), F.max("ts").alias("b")).where("a < b")
    day = lambda t: F.floor(t / F.lit(DAY_MS)).cast("bigint")
    parts = spans.withColumn("day", F.explode(F.sequence(day(F.col("a")), day(F.col("b") - 1)))).select(
        "user_id", "session_id", "day", F.greatest("a", F.col("day") * DAY_MS).alias("a"), F.least("b", (F.col("day") + 1) * DAY_MS).alias("b")
    )

    # Times at which a session starts or ends; an end counts before a start.
    turns = parts.select("user_id", "day", F.inline(F.array(F.struct(F.col("a").alias("t"), F.lit(1).alias("step")), F.struct(F.col("b").alias("t"), F.lit(-1).alias("step")))))
    in_order = Window.partitionBy("user_id", "day").orderBy("t", "step")
    active = turns.select(
        "user_id", F.sum("step").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("active"), (F.lead("t").over(in_order) - F.col("t")).alias("ms")
    )
    times = active.groupBy("user_id").agg(F.max("active").alias("max_active"), F.sum(F.when(F.col("active") > 1, F.col("ms"))).alias("shared_ms"))

    by_start = Window.partitionBy("user_id", "day").orderBy("a", "b", "session_id")
    meets = (F.lead("a").over(by_start) < F.col("b")) | (F.max("b").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) > F.col("a"))
    sessions = parts.withColumn("meets", meets).where("meets").groupBy("user_id").agg(F.count_distinct("session_id").alias("sessions"))
    return times.where("max_active > 1").join(sessions, "user_id").select("user_id", "max_active", "shared_ms", "sessions")
