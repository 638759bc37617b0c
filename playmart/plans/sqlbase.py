"""Shared DuckDB SQL fragments used by the reference queries of the tests.

The fragments define plays and the fact rows over the input tables
``listen_log`` and ``song_catalog`` exactly as the Spark jobs do.
"""

PLAYS_CTE = """plays AS (
  SELECT * FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL
)"""

SONGPLAYS_CTE = PLAYS_CTE + """,
songplays AS (
  SELECT make_timestamp(CAST(trunc(p.ts / 1000) AS BIGINT) * 1000000) AS start_time,
         p.userId AS user_id, p.level, s.song_id, s.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM plays p JOIN song_catalog s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
)"""

STAR_CTE = SONGPLAYS_CTE + """,
users AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM plays
),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM song_catalog
),
time AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
         CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
         CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
         CAST(dayofweek(start_time) AS INTEGER) AS weekday
  FROM songplays
)"""
