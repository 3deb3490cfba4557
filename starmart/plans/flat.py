"""One wide play table, for analysts who don't want to join the star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import extract_hour, weekday_name
from starmart.plans.star import dim_artists, dim_songs
from starmart.sources.tables import Warehouse
from starmart.spec import SONGPLAYS, WHOLE, TableSpec

FLAT_SONGPLAYS = TableSpec(
    name="flat_songplays",
    columns=(
        *SONGPLAYS.columns,
        ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
        ("title", "string"), ("release_year", "int"), ("duration", WHOLE), ("artist_name", "string"),
        ("hour", "int"), ("weekday", "string"),
    ),
    not_null=SONGPLAYS.not_null,
    primary_key=SONGPLAYS.primary_key,
    bucket_by=SONGPLAYS.bucket_by,
    sort_by=SONGPLAYS.sort_by,
    date_partition=SONGPLAYS.date_partition,
)


def nulls_last(column: str) -> list[Column]:
    """Fields for a struct whose minimum takes NULL only where nothing else is."""
    return [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]


def flat_songplays(fact: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Every fact row once, with attributes of its listener, song, artist and time.

    ``users`` has one row a user.  The song and artist dimensions repeat their
    keys, so the smallest attributes of a key are taken (NULL last) before the
    join."""
    titles = dim_songs(songs).groupBy("song_id", "artist_id").agg(
        F.min(F.struct(*nulls_last("title"), *nulls_last("year"), *nulls_last("duration"))).alias("_s")
    ).select("song_id", "artist_id", "_s.title", F.col("_s.year").alias("release_year"), "_s.duration")
    names = dim_artists(songs).groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    return (
        fact.join(users.select("user_id", "first_name", "last_name", "gender"), "user_id", "left")
        .join(titles, ["song_id", "artist_id"], "left")
        .join(names, "artist_id", "left")
        .withColumns({"hour": extract_hour("start_time"), "weekday": weekday_name("start_time")})
        .select(*FLAT_SONGPLAYS.column_names)
    )


def store_flat_songplays(wh: Warehouse, fact: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Writes the flat table anew, laid out like the fact, and returns its rows."""
    wh.overwrite(FLAT_SONGPLAYS, flat_songplays(fact, users, songs))
    return wh.rows(FLAT_SONGPLAYS)
