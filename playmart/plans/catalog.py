"""Catalog clean-up views: one row per recording, per artist, and duplicate clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.graph import connected_components
from playmart.operators.keys import asc_nulls_last, first_per_key
from playmart.schemas import SONG_COLUMNS

RECORDING_KEY = ["title", "artist_name", "duration"]
ARTIST_ATTRS = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """Per (title, artist name, duration), the row with the smallest song id."""
    order = asc_nulls_last("song_id")
    for c in SONG_COLUMNS:
        if c != "song_id":
            order += asc_nulls_last(c)
    values = [c for c in SONG_COLUMNS if c not in RECORDING_KEY]
    best = first_per_key(catalog, RECORDING_KEY, order, values)
    return best.select(*SONG_COLUMNS)


def canonical_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist id from its most complete spelling, place and coordinates."""
    nulls = sum(F.col(c).isNull().cast("int") for c in ARTIST_ATTRS)
    order = [nulls]
    for c in ARTIST_ATTRS:
        order += asc_nulls_last(c)
    best = first_per_key(catalog, ["artist_id"], order, ARTIST_ATTRS)
    variants = catalog.groupBy("artist_id").agg(
        F.count_distinct(F.struct(*ARTIST_ATTRS)).alias("variants")
    )
    return best.join(variants, "artist_id").select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        "variants",
    )


def artist_name_variants(catalog: DataFrame) -> DataFrame:
    """Artist ids spelled more than one way, with their sorted spellings."""
    return (
        catalog.groupBy("artist_id")
        .agg(
            F.array_sort(F.collect_set("artist_name")).alias("names"),
            F.count_distinct("song_id").alias("songs"),
        )
        .where(F.size("names") >= 2)
    )


def recording_clusters(catalog: DataFrame) -> DataFrame:
    """Song ids linked, transitively, by sharing an exact (title, artist, duration)."""
    links = catalog.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).select("song_id", *RECORDING_KEY)
    comp = connected_components(catalog.select("song_id"), links, "song_id", RECORDING_KEY)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "song_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


DEDUPE_CATALOG_SQL = """
SELECT song_id, num_songs, title, artist_name, artist_latitude, year, duration, artist_id,
       artist_longitude, artist_location
FROM (SELECT *, row_number() OVER (PARTITION BY title, artist_name, duration
        ORDER BY song_id, num_songs NULLS LAST, artist_latitude NULLS LAST, year NULLS LAST,
                 artist_id NULLS LAST, artist_longitude NULLS LAST, artist_location NULLS LAST) AS rn
      FROM song_catalog)
WHERE rn = 1
"""

CANONICAL_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude, variants
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY
        (artist_name IS NULL)::INT + (artist_location IS NULL)::INT
          + (artist_latitude IS NULL)::INT + (artist_longitude IS NULL)::INT,
        artist_name NULLS LAST, artist_location NULLS LAST, artist_latitude NULLS LAST,
        artist_longitude NULLS LAST) AS rn,
      count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
        OVER (PARTITION BY artist_id) AS variants
      FROM song_catalog)
WHERE rn = 1
"""

ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, list_sort(list_distinct(list(artist_name))) AS names,
       count(DISTINCT song_id) AS songs
FROM song_catalog GROUP BY 1 HAVING count(DISTINCT artist_name) >= 2
"""

RECORDING_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT a.song_id AS x, b.song_id AS y
  FROM song_catalog a JOIN song_catalog b
    ON a.title = b.title AND a.artist_name = b.artist_name AND a.duration = b.duration
),
reach(x, y) AS (
  SELECT song_id, song_id FROM (SELECT DISTINCT song_id FROM song_catalog)
  UNION
  SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x
),
comp AS (SELECT x AS song_id, min(y) AS cluster_id FROM reach GROUP BY 1)
SELECT song_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""
