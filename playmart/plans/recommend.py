"""Song recommendations learned from everyone's plays (implicit-feedback ALS).

A score is the inner product of a listener's and a song's factors, so it is never
above the product of their lengths.  Songs are put in blocks by length, longest
first.  Each listener is compared with the first block; the ``k``-th best score
found there rules out every block whose songs are too short to reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.keys import with_dense_ids
from playmart.session import run_dir

#: Songs and listeners that are compared at once.
SONG_BLOCK, LISTENER_BLOCK = 8192, 1024
_FOUND = "user_id int, item int, score float"


def _best_unplayed(k: int, pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each block of listeners and block of songs, each listener's ``k`` best unplayed songs that reach their floor."""
    for batch in pairs:
        for pair in batch.itertuples(index=False):
            items, users = np.asarray(pair.items), np.asarray(pair.users)
            scores = np.asarray(pair.user_factors, np.float32).reshape(len(users), -1) @ np.asarray(pair.item_factors, np.float32).reshape(len(items), -1).T
            played = np.asarray(pair.played)
            listener = np.repeat(np.arange(len(users)), pair.played_songs)
            at = np.minimum(np.searchsorted(items, played), len(items) - 1)
            here = items[at] == played
            scores[listener[here], at[here]] = -np.inf
            floor = np.maximum(np.asarray(pair.floors, np.float32), np.finfo(np.float32).min)
            many = np.count_nonzero(scores >= floor[:, None], axis=1) > k
            if many.any():
                floor[many] = np.partition(scores[many], -k, axis=1)[:, -k]
            row, column = np.nonzero(scores >= floor[:, None])
            found = scores[row, column]
            order = np.lexsort((column, -found, row))
            row, column, found = row[order], column[order], found[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            yield pd.DataFrame({"user_id": users[row[best]], "item": items[column[best]], "score": found[best]})


def _length(factors: str) -> Column:
    return F.sqrt(F.aggregate(F.col(factors), F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _listener_blocks(listeners: DataFrame) -> DataFrame:
    """Listeners (user_id, features, played, floor, reach) in blocks of those with like ``reach``."""
    block = F.floor(F.col("_place") / LISTENER_BLOCK)
    rows = F.collect_list(F.struct("user_id", "features", "played", "floor"))
    return with_dense_ids(listeners.orderBy("reach"), "_place").groupBy(block.alias("listeners")).agg(rows.alias("l"), F.min("reach").alias("reach")).select(
        "reach", F.col("l.user_id").alias("users"), F.flatten("l.features").alias("user_factors"), F.flatten("l.played").alias("played"),
        F.transform("l.played", F.size).alias("played_songs"), F.col("l.floor").alias("floors"),
    )


def best_unplayed(user_factors: DataFrame, item_factors: DataFrame, played: DataFrame, k: int) -> DataFrame:
    """(user_id, item, score, rank): the ``k`` highest inner products of each listener over the items not in ``played`` (user_id, item).

    Both factor tables have id and features.  Equal scores are ordered by item.
    """
    spark = user_factors.sparkSession
    placed = with_dense_ids(item_factors.select("id", "features", _length("features").alias("length")).orderBy(F.desc("length"), "id"), "_place")
    folder = run_dir(spark, "song-blocks")
    placed.groupBy(F.floor(F.col("_place") / SONG_BLOCK).alias("songs")).agg(
        F.sort_array(F.collect_list(F.struct("id", "features"))).alias("s"), F.max("length").alias("longest")
    ).select("songs", "longest", F.col("s.id").alias("items"), F.flatten("s.features").alias("item_factors")).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    def compared(listeners: DataFrame, songs: DataFrame) -> DataFrame:
        # A listener needs a block if its longest song can reach the floor.
        pairs = _listener_blocks(listeners).join(songs, F.col("longest") >= F.col("reach")).drop("reach", "longest", "songs")
        found = run_dir(spark, "best-songs")
        pairs.mapInPandas(partial(_best_unplayed, k), _FOUND).write.parquet(found)
        return spark.read.parquet(found)

    own = played.groupBy("user_id").agg(F.collect_set("item").alias("played"))
    listeners = user_factors.select(F.col("id").alias("user_id"), "features").join(own, "user_id")
    everywhere = F.lit(float("-inf"))
    first = compared(listeners.select("*", everywhere.cast("float").alias("floor"), everywhere.alias("reach")), blocks.where("songs = 0"))
    floors = first.groupBy("user_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    # A little below the exact bound, so that rounding never rules out a song.
    reach = F.when(F.col("floor") > 0, F.col("floor") / _length("features") * (1 - 1e-5)).otherwise(everywhere)
    later = listeners.join(floors, "user_id", "left").select("user_id", "features", "played", F.coalesce("floor", everywhere.cast("float")).alias("floor"))
    rest = compared(later.withColumn("reach", reach), blocks.where("songs > 0"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item")
    return first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def recommend_songs(
    songplays: DataFrame,
    k: int = 10,
    rank: int = 16,
    max_iter: int = 10,
    reg: float = 0.1,
    alpha: float = 10.0,
    seed: int = 42,
) -> DataFrame:
    """Up to ``k`` songs per listener that the listener has not played yet.

    Play counts per (listener, song) are the implicit ratings.  Every unplayed
    song is a candidate.  Returns (user_id, song_id, score, rank).
    """
    counts = songplays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    items = with_dense_ids(counts.select("song_id").distinct(), "item", 0).withColumn(
        "item", F.col("item").cast("int")
    )
    ratings = counts.join(items, "song_id").checkpoint(eager=True)
    if ratings.isEmpty():
        return songplays.sparkSession.createDataFrame(
            [], "user_id int, song_id string, score double, rank int"
        )
    als = ALS(
        userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank,
        maxIter=max_iter, regParam=reg, alpha=alpha, coldStartStrategy="drop", seed=seed,
    )
    model = als.fit(ratings)
    found = best_unplayed(model.userFactors, model.itemFactors, ratings.select("user_id", "item"), k)
    return found.join(items, "item").select(
        "user_id", "song_id", F.col("score").cast("double").alias("score"), "rank"
    )
