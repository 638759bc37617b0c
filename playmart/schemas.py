"""Table specifications of the warehouse.

Every table is declared once here: its columns in declared order with Spark
types, its declared key and the columns that must never be NULL.  Loaders
and writers always pass these schemas explicitly and never infer one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()

# Staging-event layout: the column order is also the order of the JSON path list.
STAGING_EVENTS = TableSpec(
    "staging_events",
    _struct(
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
        ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
        ("page", S), ("registration", L), ("sessionId", I), ("song", S), ("status", I),
        ("ts", L), ("userAgent", S), ("userId", I),
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _struct(
        ("song_id", S), ("num_songs", I), ("title", S), ("artist_name", S),
        ("artist_latitude", D), ("year", I), ("duration", D), ("artist_id", S),
        ("artist_longitude", D), ("artist_location", S),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct(
        ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
    ),
    key=("songplay_id",),
    required=("songplay_id", "start_time", "user_id"),
)

USERS = TableSpec(
    "users",
    _struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    key=("user_id",),
    required=("user_id",),
)

SONGS = TableSpec(
    "songs",
    _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)),
    key=("song_id",),
    required=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)),
    key=("artist_id",),
    required=("artist_id",),
)

TIME = TableSpec(
    "time",
    _struct(
        ("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
        ("weekday", I),
    ),
    key=("start_time",),
    required=("start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
BY_NAME = {t.name: t for t in ALL_TABLES}

EVENT_COLUMNS = STAGING_EVENTS.columns
SONG_COLUMNS = STAGING_SONGS.columns
