"""The warehouse's three reports and the seven-table row count.

Each report repeats the warehouse's join semantics exactly (many-to-many joins
are counted per joined row).  Where a join would multiply rows, the fact side
is first counted per join key, so the shuffle carries one row per key instead
of one per fact, and a hot key is collapsed inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators import sequence
from playmart.operators.graph import pagerank
from playmart.operators.star import plays
from playmart.plans.sqlbase import STAR_CTE


def _order(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def most_played_songs(songplays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10):
    """Top ``k`` (title, artist name) pairs by joined fact rows.

    A fact counts once per songs row with its song id and once per artists
    row with its artist id, as the plain three-way join counts it.
    """
    per_pair = songplays.groupBy("song_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_pair.join(songs.select("song_id", "title"), "song_id").join(
        artists.select("artist_id", "name"), "artist_id"
    )
    return (
        joined.groupBy("title", "name")
        .agg(F.sum("n").cast("long").alias("play_count"))
        .orderBy(F.col("play_count").desc(), *_order("title", "name"))
        .limit(k)
    )


def peak_usage_hours(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Joined fact and time rows per hour, busiest first.

    The plain join pairs every fact with every time row of the same second,
    k * k rows for k facts.  Counting both sides per second first and summing
    the products gives the same numbers without producing those rows.
    """
    f = songplays.groupBy("start_time").agg(F.count(F.lit(1)).alias("kf"))
    t = time.groupBy("start_time", "hour").agg(F.count(F.lit(1)).alias("kt"))
    return (
        f.join(t, "start_time")
        .groupBy("hour")
        .agg(F.sum(F.col("kf") * F.col("kt")).cast("long").alias("play_count"))
        .orderBy(F.col("play_count").desc(), F.col("hour").asc())
    )


def user_demographics(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct users with at least one fact, by the users row's gender and level."""
    with_facts = songplays.select("user_id").distinct()
    return (
        users.join(with_facts, "user_id", "left_semi")
        .groupBy("gender", "level")
        .agg(F.count_distinct("user_id").alias("user_count"))
        .orderBy(F.col("user_count").desc(), *_order("gender", "level"))
    )



def artist_transition_rank(events: DataFrame) -> DataFrame:
    """PageRank of artists on the graph of consecutive plays within sessions."""
    p = plays(events).where(F.col("artist").isNotNull()).select(
        "userId", "sessionId", "itemInSession", "ts", "artist"
    )
    seq = sequence.with_previous(
        p,
        ["userId", "sessionId"],
        ["itemInSession", "ts", "artist"],
        ["artist"],
        F.call_function("div", F.col("itemInSession"), F.lit(256)),
    )
    edges = seq.where(F.col("has_prev") & (F.col("prev_artist") != F.col("artist"))).select(
        F.col("prev_artist").alias("src"), F.col("artist").alias("dst"), F.lit(1).alias("weight")
    )
    return pagerank(edges).select(F.col("node").alias("artist"), "rank")


TABLE_ROW_COUNTS_SQL = "WITH " + STAR_CTE + """
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM listen_log
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'songplays', count(*) FROM songplays
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM time
"""

BUILD_STAR_SQL = "WITH " + STAR_CTE + """
SELECT 'songplays' AS table_name, count(*) AS row_count FROM songplays
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM time
"""

RERUN_APPEND_SQL = "WITH " + STAR_CTE + """
SELECT 'staging_events' AS table_name, 2 * count(*) AS row_count FROM listen_log
UNION ALL SELECT 'staging_songs', 2 * count(*) FROM song_catalog
UNION ALL SELECT 'songplays', 5 * count(*) FROM songplays
UNION ALL SELECT 'users', 2 * count(*) FROM users
UNION ALL SELECT 'songs', 2 * count(*) FROM songs
UNION ALL SELECT 'artists', 2 * count(*) FROM artists
UNION ALL SELECT 'time', 6 * count(*) FROM time
"""

# PageRank by fixed-point iteration (300 rounds; the error shrinks by 0.85 each round).
ARTIST_TRANSITION_RANK_SQL = """
WITH RECURSIVE
seq AS (
  SELECT artist AS a, lead(artist) OVER (PARTITION BY userId, sessionId ORDER BY itemInSession, ts, artist) AS b
  FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL AND artist IS NOT NULL),
e AS (SELECT a, b, count(*)::DOUBLE AS w FROM seq WHERE b IS NOT NULL AND a <> b GROUP BY 1, 2),
nodes AS (SELECT a AS node FROM e UNION SELECT b FROM e),
nn AS (SELECT count(*)::DOUBLE AS n FROM nodes),
outw AS (SELECT a, sum(w) AS wsum FROM e GROUP BY 1),
p AS (SELECT e.a, e.b, e.w / outw.wsum AS p FROM e JOIN outw ON e.a = outw.a),
nd AS (SELECT node, node IN (SELECT a FROM outw) AS has_out FROM nodes),
pr(it, node, rank) AS (
  SELECT 0, node, 1.0 / (SELECT n FROM nn) FROM nodes
  UNION ALL
  SELECT s.it + 1, nd.node,
         0.15 / nn.n + 0.85 * (coalesce(f.flow, 0) + s.dang / nn.n)
  FROM nd
  CROSS JOIN nn
  CROSS JOIN (SELECT max(pr.it) AS it,
                     coalesce(sum(pr.rank) FILTER (WHERE NOT x.has_out), 0) AS dang
              FROM pr JOIN nd x ON x.node = pr.node) s
  LEFT JOIN (SELECT p.b, sum(pr.rank * p.p) AS flow FROM p JOIN pr ON pr.node = p.a GROUP BY p.b) f
    ON f.b = nd.node
  WHERE s.it < 300
)
SELECT node AS artist, rank FROM pr WHERE it = 300
"""
