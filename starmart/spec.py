"""Table specifications of the staging layer and the song-play star schema.

A spec carries what the warehouse DDL declares: column order and types,
NOT NULL columns, the declared primary key (documented, not unique), and
the storage layout (distribution and sort keys), which the writers turn
into bucketed and sorted Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...] = ()
    primary_key: str | None = None
    identity: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = field(default_factory=tuple)
    # (partition column, timestamp column it is the date of): stored tables
    # are split by day so time-range reads skip whole folders.
    date_partition: tuple[str, str] | None = None
    # Staged rows are kept apart by the load that brought them, so that a
    # load can be repeated: the name of the column that tells them apart.
    load_partition: str | None = None

    @property
    def partition(self) -> str | None:
        return self.load_partition or (self.date_partition[0] if self.date_partition else None)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def dtype(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c, _parse_datatype_string(t), c not in self.not_null) for c, t in self.columns]
        )

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


# Declared NUMERIC/DECIMAL columns hold whole units.
WHOLE = "decimal(18,0)"

STAGING_EVENTS = TableSpec(
    name="staging_events",
    columns=(
        ("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"),
        ("itemInSession", "int"), ("lastName", "string"), ("length", WHOLE), ("level", "string"),
        ("location", "string"), ("method", "string"), ("page", "string"), ("registration", "string"),
        ("session_id", "string"), ("song", "string"), ("status", "int"), ("ts", "bigint"),
        ("userAgent", "string"), ("user_id", "string"),
    ),
    load_partition="load_id",
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    columns=(
        ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", WHOLE),
        ("artist_longitude", WHOLE), ("artist_location", "string"), ("artist_name", "string"),
        ("song_id", "string"), ("title", "string"), ("duration", WHOLE), ("year", "int"),
    ),
    not_null=("num_songs", "artist_id", "song_id"),
    load_partition="load_id",
)

SONGPLAYS = TableSpec(
    name="songplays",
    columns=(
        ("songplay_id", "bigint"), ("start_time", "timestamp_ntz"), ("user_id", "string"),
        ("level", "string"), ("song_id", "string"), ("artist_id", "string"),
        ("session_id", "string"), ("location", "string"), ("user_agent", "string"),
    ),
    not_null=("songplay_id", "user_id", "song_id", "artist_id", "session_id"),
    primary_key="songplay_id",
    identity="songplay_id",
    bucket_by="song_id",
    sort_by=("start_time", "session_id"),
    date_partition=("start_date", "start_time"),
)

USERS = TableSpec(
    name="users",
    columns=(("user_id", "string"), ("first_name", "string"), ("last_name", "string"),
             ("gender", "string"), ("level", "string")),
    not_null=("user_id",),
    primary_key="user_id",
    sort_by=("user_id",),
)

SONGS = TableSpec(
    name="songs",
    columns=(("song_id", "string"), ("title", "string"), ("artist_id", "string"),
             ("year", "int"), ("duration", WHOLE)),
    not_null=("song_id", "artist_id"),
    primary_key="song_id",
    sort_by=("song_id",),
)

ARTISTS = TableSpec(
    name="artists",
    columns=(("artist_id", "string"), ("name", "string"), ("location", "string"),
             ("latitude", WHOLE), ("longitude", WHOLE)),
    not_null=("artist_id",),
    primary_key="artist_id",
    sort_by=("artist_id",),
)

TIME = TableSpec(
    name="time",
    columns=(("start_time", "timestamp_ntz"), ("hour", "int"), ("day", "int"), ("week", "int"),
             ("month", "int"), ("year", "int"), ("weekday", "string")),
    not_null=("start_time",),
    primary_key="start_time",
    sort_by=("start_time",),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS) + STAR_TABLES
