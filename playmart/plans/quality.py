"""Data-quality checks: value domains, declared keys and references between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.star import plays
from playmart.plans.sqlbase import STAR_CTE

# Documented value sets of the event log and catalog columns.
DOMAINS = [
    ("listen_log", "gender", ["M", "F"]),
    ("listen_log", "level", ["free", "paid"]),
    ("listen_log", "method", ["PUT", "GET"]),
    ("song_catalog", "num_songs", [1]),
]


def profile_anomalies(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """NULLs and values outside the documented sets, one row per checked column."""
    frames = {"listen_log": events, "song_catalog": catalog}
    parts = []
    for table, column, allowed in DOMAINS:
        c = F.col(column)
        parts.append(
            frames[table].agg(
                F.count_if(c.isNull()).alias("null_rows"),
                F.count_if(c.isNotNull() & ~c.isin(*allowed)).alias("invalid_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "null_rows",
                "invalid_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(table: DataFrame, name: str, key: str) -> DataFrame:
    """(table_name, duplicate_keys, null_keys) for one declared key."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("null_keys"),
    ).select(F.lit(name).alias("table_name"), "duplicate_keys", "null_keys")


def check_primary_keys(star: dict[str, DataFrame]) -> DataFrame:
    keys = [
        ("songplays", "songplay_id"),
        ("users", "user_id"),
        ("songs", "song_id"),
        ("artists", "artist_id"),
        ("time", "start_time"),
    ]
    parts = [key_violations(star[t], t, k) for t, k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, parent: DataFrame, keys: list[str], relation: str) -> DataFrame:
    """Child rows whose non-NULL reference has no equal parent value."""
    present = child
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    parents = parent.select(*keys).distinct()
    missing = present.join(parents, keys, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
        F.lit(relation).alias("relation"), "orphan_rows"
    )


def check_foreign_keys(star: dict[str, DataFrame], events: DataFrame, catalog: DataFrame):
    sp = star["songplays"]
    play_keys = plays(events).select(F.col("song").alias("title"), F.col("artist").alias("artist_name"))
    parts = [
        orphans(sp.select("user_id"), star["users"], ["user_id"], "songplays.user_id->users"),
        orphans(sp.select("song_id"), star["songs"], ["song_id"], "songplays.song_id->songs"),
        orphans(sp.select("artist_id"), star["artists"], ["artist_id"], "songplays.artist_id->artists"),
        orphans(sp.select("start_time"), star["time"], ["start_time"], "songplays.start_time->time"),
        orphans(star["songs"].select("artist_id"), star["artists"], ["artist_id"], "songs.artist_id->artists"),
        orphans(play_keys, catalog, ["title", "artist_name"], "plays.song,artist->catalog.title,artist_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PROFILE_ANOMALIES_SQL = """
SELECT 'listen_log' AS table_name, 'gender' AS column_name,
       count(*) FILTER (WHERE gender IS NULL) AS null_rows,
       count(*) FILTER (WHERE gender NOT IN ('M', 'F')) AS invalid_rows FROM listen_log
UNION ALL SELECT 'listen_log', 'level', count(*) FILTER (WHERE level IS NULL),
       count(*) FILTER (WHERE level NOT IN ('free', 'paid')) FROM listen_log
UNION ALL SELECT 'listen_log', 'method', count(*) FILTER (WHERE method IS NULL),
       count(*) FILTER (WHERE method NOT IN ('PUT', 'GET')) FROM listen_log
UNION ALL SELECT 'song_catalog', 'num_songs', count(*) FILTER (WHERE num_songs IS NULL),
       count(*) FILTER (WHERE num_songs <> 1) FROM song_catalog
"""

_SP_WITH_ID = STAR_CTE + """,
sp AS (SELECT row_number() OVER () - 1 AS songplay_id, * FROM songplays)"""

CHECK_PRIMARY_KEYS_SQL = "WITH " + _SP_WITH_ID + """,
k AS (
  SELECT 'songplays' AS t, CAST(songplay_id AS VARCHAR) AS k FROM sp
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR) FROM users
  UNION ALL SELECT 'songs', song_id FROM songs
  UNION ALL SELECT 'artists', artist_id FROM artists
  UNION ALL SELECT 'time', CAST(start_time AS VARCHAR) FROM time
),
per AS (SELECT t, k, count(*) AS n FROM k GROUP BY 1, 2)
SELECT t AS table_name, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys
FROM per GROUP BY 1
"""

CHECK_FOREIGN_KEYS_SQL = "WITH " + STAR_CTE + """
SELECT 'songplays.user_id->users' AS relation, count(*) AS orphan_rows FROM songplays sp
  WHERE sp.user_id IS NOT NULL AND sp.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'songplays.song_id->songs', count(*) FROM songplays sp
  WHERE sp.song_id IS NOT NULL AND sp.song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
UNION ALL SELECT 'songplays.artist_id->artists', count(*) FROM songplays sp
  WHERE sp.artist_id IS NOT NULL AND sp.artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
UNION ALL SELECT 'songplays.start_time->time', count(*) FROM songplays sp
  WHERE sp.start_time NOT IN (SELECT start_time FROM time)
UNION ALL SELECT 'songs.artist_id->artists', count(*) FROM songs s
  WHERE s.artist_id IS NOT NULL AND s.artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)
UNION ALL SELECT 'plays.song,artist->catalog.title,artist_name', count(*) FROM plays p
  WHERE p.song IS NOT NULL AND p.artist IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
"""
