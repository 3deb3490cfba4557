"""Approximate and sampled answers for large logs: sketch-based distinct
counts and quantiles, heavy hitters and a repeatable sample.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are mergeable aggregates, so each task keeps
a fixed-size summary per group and only summaries cross the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import utc_date, whole_units
from starmart.plans.reports import PLAY, known_user

QUANTILES = [0.5, 0.9, 0.99]


def approx_listeners_per_song(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact plays and estimated distinct listeners per (song, artist)."""
    return (
        events.where((F.col("page") == PLAY) & F.col("song").isNotNull() & F.col("artist").isNotNull() & known_user())
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"), F.approx_count_distinct("user_id", rsd).alias("listeners_est"))
    )


def approx_daily_users(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact events and estimated distinct users per UTC day."""
    return (
        events.where(F.col("ts").isNotNull() & known_user())
        .groupBy(utc_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("users_est"))
    )


def approx_session_length_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles of session duration (seconds) and plays per session, by the
    level of each session's latest row; rank error at most 1/accuracy."""
    sessions = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            ((F.max("ts") - F.min("ts")) / F.lit(1000)).cast("double").alias("seconds"),
            F.count(F.when(F.col("page") == PLAY, 1)).alias("plays"),
            F.max(F.struct("ts", "level")).alias("_last"),
        )
        .select("seconds", "plays", F.col("_last.level").alias("level"))
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_level = sessions.groupBy("level").agg(
        F.percentile_approx("seconds", qs, accuracy).alias("_s"),
        F.percentile_approx("plays", qs, accuracy).alias("_p"),
        F.count(F.lit(1)).alias("session_count"),
    )
    return per_level.select(
        "level", "session_count", F.posexplode(qs).alias("_i", "q"), "_s", "_p"
    ).select(
        "level",
        "q",
        F.element_at("_s", F.col("_i") + 1).cast("double").alias("seconds_q"),
        F.element_at("_p", F.col("_i") + 1).cast("bigint").alias("plays_q"),
        "session_count",
    )


def heavy_hitter_songs(events: DataFrame, phi: float = 0.001) -> DataFrame:
    """(song, artist) pairs holding at least a ``phi`` share of all plays, with
    their exact plays.

    A first pass keeps a sketch of frequent pairs of fixed size in each task.
    With 10 / ``phi`` pairs tracked it is off by under ``phi`` / 4 of all plays,
    so no pair sought is missing from its 2 / ``phi`` most frequent.  A second
    pass counts only these.  ``phi`` must be at least 0.00001, as a sketch tracks
    no more than a million pairs."""
    spark = events.sparkSession
    pair = F.concat(F.length("song").cast("string"), F.lit(":"), "song", "artist").alias("pair")
    plays = events.where((F.col("page") == PLAY) & F.col("song").isNotNull() & F.col("artist").isNotNull()).select("song", "artist", pair)
    tracked, most = F.lit(math.ceil(10 / phi)), F.lit(math.ceil(2 / phi))
    # Merged in two steps, so that no task gets the sketches of all others at once.
    part = F.pmod(F.spark_partition_id(), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    parts = plays.withColumn("part", part).groupBy("part").agg(
        F.count(F.lit(1)).alias("plays"), F.call_function("approx_top_k_accumulate", F.col("pair"), tracked).alias("sketch")
    )
    # Grouped by a constant, since sketches can't be combined where there are none.
    whole = parts.groupBy(F.lit("all")).agg(F.sum("plays").alias("plays"), F.call_function("approx_top_k_combine", F.col("sketch"), tracked).alias("sketch"))
    total, found = whole.select("plays", F.call_function("approx_top_k_estimate", F.col("sketch"), most)["item"]).first() or (0, [])
    candidates = spark.createDataFrame([(x,) for x in found], "pair string")
    counted = plays.join(F.broadcast(candidates), "pair", "left_semi").groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_est"))
    return counted.where(F.col("plays_est") >= F.lit(phi * total))


def sample_rows(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Keeps each row independently with probability ``fraction``.

    The decision is a hash of the seed and the row's key, so the same seed
    and input keep the same rows whatever the partitioning or retries."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))
