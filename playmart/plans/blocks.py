"""The warehouse's building blocks, each applied on its own to the input tables.

Every function here is one step of the load and build pipeline (a filter, a
join, an aggregate, a calendar part, a dimension) exposed as a job, so each
step can be run, inspected and checked against the reference SQL by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import timeparts as tp
from playmart.operators import star
from playmart.operators.keys import require_not_null, with_dense_ids
from playmart.plans import incremental
from playmart.plans.sqlbase import PLAYS_CTE, SONGPLAYS_CTE, STAR_CTE
from playmart.schemas import EVENT_COLUMNS, SONGPLAYS


def filter_equals(events: DataFrame) -> DataFrame:
    """Events on the play page."""
    return events.where(F.col("page") == star.PLAY_PAGE)


def filter_not_null(events: DataFrame) -> DataFrame:
    """Events with a known user."""
    return events.where(F.col("userId").isNotNull())


def filter_plays(events: DataFrame) -> DataFrame:
    """Plays: both filters."""
    return star.plays(events)


def project_rename(events: DataFrame) -> DataFrame:
    """Plays projected and renamed into fact columns (before the catalog match)."""
    return star.plays(events).select(
        tp.ms_to_second_ts("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def join_composite_key(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays joined to catalog rows on exact title, artist name and duration."""
    return star.catalog_match(events, catalog).select(
        "song", "artist", "length", "ts", "userId", "song_id", "artist_id"
    )


def join_star(songplays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Facts joined to every songs row of their song id and artists row of their artist id."""
    return (
        songplays.select("start_time", "user_id", "song_id", "artist_id")
        .join(songs.select("song_id", "title"), "song_id")
        .join(artists.select("artist_id", "name"), "artist_id")
        .select("start_time", "user_id", "song_id", "artist_id", "title", "name")
    )


def join_timestamp(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Facts joined to every time row of the same second (many to many)."""
    return songplays.select("start_time", "user_id", "song_id").join(
        time.select("start_time", "hour"), "start_time"
    )


def join_user(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Facts joined to every users row of their user id; level is the dimension's."""
    return songplays.select("user_id", "start_time", "song_id").join(
        users.select("user_id", "gender", "level"), "user_id"
    )


def distinct_rows(events: DataFrame) -> DataFrame:
    """Whole-row distinct events, NULLs equal."""
    # Few events repeat, so removing copies before the shuffle would only hold all rows of a file part in memory.
    return events.select(*EVENT_COLUMNS).repartition(*EVENT_COLUMNS).distinct()


def count_rows(events: DataFrame) -> DataFrame:
    return events.agg(F.count(F.lit(1)).alias("row_count"))


def group_count(events: DataFrame) -> DataFrame:
    """Plays per (song, artist)."""
    return star.plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))


def group_count_distinct(events: DataFrame) -> DataFrame:
    """Distinct listeners per tier among plays."""
    return star.plays(events).groupBy("level").agg(F.count_distinct("userId").alias("listeners"))


def order_desc(events: DataFrame) -> DataFrame:
    """Plays per page, most first, ties by page."""
    return (
        events.groupBy("page")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("page").asc_nulls_last())
    )


def top_k(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most played (song, artist) pairs, ties by song then artist."""
    return (
        group_count(events)
        .orderBy(F.col("plays").desc(), F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last())
        .limit(k)
    )


def _calendar(events: DataFrame, name: str, expr) -> DataFrame:
    return events.select("ts", expr.alias(name))


def int_divide(events: DataFrame) -> DataFrame:
    return _calendar(events, "seconds", tp.int_divide("ts", 1000))


def epoch_to_timestamp(events: DataFrame) -> DataFrame:
    return _calendar(events, "start_time", tp.ms_to_second_ts("ts"))


def extract_hour(events: DataFrame) -> DataFrame:
    return _calendar(events, "hour", tp.hour(tp.ms_to_second_ts("ts")))


def extract_day(events: DataFrame) -> DataFrame:
    return _calendar(events, "day", tp.day(tp.ms_to_second_ts("ts")))


def extract_week(events: DataFrame) -> DataFrame:
    return _calendar(events, "week", tp.iso_week(tp.ms_to_second_ts("ts")))


def extract_month(events: DataFrame) -> DataFrame:
    return _calendar(events, "month", tp.month(tp.ms_to_second_ts("ts")))


def extract_year(events: DataFrame) -> DataFrame:
    return _calendar(events, "year", tp.year(tp.ms_to_second_ts("ts")))


def extract_weekday(events: DataFrame) -> DataFrame:
    return _calendar(events, "weekday", tp.weekday_sunday0(tp.ms_to_second_ts("ts")))


def identity_key(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows numbered 0..N-1 (each id once)."""
    return with_dense_ids(star.songplay_rows(events, catalog), "songplay_id", 0)


def enforce_not_null(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows passed through the NOT NULL check of the fact table's required columns."""
    rows = star.songplay_rows(events, catalog)
    return require_not_null(rows, [c for c in SONGPLAYS.required if c in rows.columns], "songplays")


def dedupe_by_key(events: DataFrame) -> DataFrame:
    """One users row per user id, from the listener's latest play."""
    return incremental.keyed_users_table(star.plays(events))


# -- reference SQL (DuckDB) ----------------------------------------------------

_MS = "make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000)"

FILTER_EQUALS_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong'"
FILTER_NOT_NULL_SQL = "SELECT * FROM listen_log WHERE userId IS NOT NULL"
FILTER_PLAYS_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL"
PROJECT_RENAME_SQL = f"""
SELECT {_MS} AS start_time, userId AS user_id, level, sessionId AS session_id, location,
       userAgent AS user_agent
FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL
"""
JOIN_COMPOSITE_KEY_SQL = "WITH " + PLAYS_CTE + """
SELECT p.song, p.artist, p.length, p.ts, p.userId, s.song_id, s.artist_id
FROM plays p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM listen_log"
COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM listen_log"
GROUP_COUNT_SQL = """
SELECT song, artist, count(*) AS plays FROM listen_log
WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY 1, 2
"""
GROUP_COUNT_DISTINCT_SQL = """
SELECT level, count(DISTINCT userId) AS listeners FROM listen_log
WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY 1
"""
ORDER_DESC_SQL = "SELECT page, count(*) AS events FROM listen_log GROUP BY 1"
TOP_K_SQL = GROUP_COUNT_SQL.rstrip() + " ORDER BY plays DESC, song NULLS LAST, artist NULLS LAST LIMIT 10\n"
INT_DIVIDE_SQL = "SELECT ts, CAST(trunc(ts / 1000) AS BIGINT) AS seconds FROM listen_log"
EPOCH_TO_TIMESTAMP_SQL = f"SELECT ts, {_MS} AS start_time FROM listen_log"
EXTRACT_HOUR_SQL = f"SELECT ts, CAST(hour({_MS}) AS INTEGER) AS hour FROM listen_log"
EXTRACT_DAY_SQL = f"SELECT ts, CAST(day({_MS}) AS INTEGER) AS day FROM listen_log"
EXTRACT_WEEK_SQL = f"SELECT ts, CAST(weekofyear({_MS}) AS INTEGER) AS week FROM listen_log"
EXTRACT_MONTH_SQL = f"SELECT ts, CAST(month({_MS}) AS INTEGER) AS month FROM listen_log"
EXTRACT_YEAR_SQL = f"SELECT ts, CAST(year({_MS}) AS INTEGER) AS year FROM listen_log"
EXTRACT_WEEKDAY_SQL = f"SELECT ts, CAST(dayofweek({_MS}) AS INTEGER) AS weekday FROM listen_log"
ENFORCE_NOT_NULL_SQL = "WITH " + SONGPLAYS_CTE + "\nSELECT * FROM songplays\n"
FACT_SONGPLAYS_SQL = ENFORCE_NOT_NULL_SQL
DIM_USERS_SQL = incremental.BUILD_USERS_SQL
DIM_SONGS_SQL = incremental.BUILD_SONGS_SQL
DIM_ARTISTS_SQL = incremental.BUILD_ARTISTS_SQL
DIM_TIME_SQL = incremental.BUILD_TIME_SQL
DEDUPE_BY_KEY_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp(ts * 1000) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC,
        artist NULLS LAST, auth NULLS LAST, firstName NULLS LAST, gender NULLS LAST,
        itemInSession NULLS LAST, lastName NULLS LAST, length NULLS LAST, level NULLS LAST,
        location NULLS LAST, method NULLS LAST, page NULLS LAST, registration NULLS LAST,
        sessionId NULLS LAST, song NULLS LAST, status NULLS LAST, userAgent NULLS LAST) AS rn
      FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL)
WHERE rn = 1
"""
INSERT_APPEND_SQL = "SELECT * FROM listen_log UNION ALL SELECT * FROM listen_log"
