"""Builders of the star schema from the two staging tables.

The rules follow the warehouse's load statements exactly: a play is an event
on the ``NextSong`` page with a known user; the fact table joins plays to
catalog rows on title, artist name and duration compared exactly; dimensions
are the distinct attribute combinations, with no further cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import timeparts as tp
from playmart.operators.keys import with_dense_ids

PLAY_PAGE = "NextSong"


def is_play():
    return (F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull()


def plays(events: DataFrame) -> DataFrame:
    """Events that are song plays by a known user (repeats kept)."""
    return events.where(is_play())


def catalog_match(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays joined to every catalog row with equal title, artist name and duration.

    An inner equi-join: NULL keys never match, case and spacing count, and
    durations compare as doubles.  Spark plans a broadcast only when the
    catalog side's measured size is under the broadcast threshold (adaptive
    execution re-plans with real sizes); otherwise a sort-merge join whose
    skewed partitions (a hot song) adaptive execution splits.
    """
    p = plays(events).select(
        "song", "artist", "length", "ts", "userId", "level", "sessionId", "location", "userAgent"
    )
    c = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    cond = (
        (p["song"] == c["title"])
        & (p["artist"] == c["artist_name"])
        & (p["length"] == c["duration"])
    )
    return p.join(c, cond, "inner")


def songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows without their surrogate id, in declared column order."""
    return catalog_match(events, catalog).select(
        tp.ms_to_second_ts("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays(events: DataFrame, catalog: DataFrame, first_id: int = 0) -> DataFrame:
    """The fact table: one row per (play, matching catalog row), ids dense from ``first_id``."""
    rows = with_dense_ids(songplay_rows(events, catalog), "songplay_id", first_id)
    return rows.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
        "session_id", "location", "user_agent",
    )


def users(events: DataFrame) -> DataFrame:
    """Distinct (id, names, gender, level) among plays; NULLs compare equal."""
    return (
        plays(events)
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def songs(catalog: DataFrame) -> DataFrame:
    """Distinct (song id, title, artist id, year, duration) over the whole catalog."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute combinations over the whole catalog."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_rows(songplays_df: DataFrame) -> DataFrame:
    """Calendar parts of every fact row's start time; repeats are kept."""
    return songplays_df.select("start_time", *tp.calendar_parts("start_time"))
