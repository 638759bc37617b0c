"""Recommendations: never a played song, and better than chance on held-out plays."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.plans import recommend
from playmart.plans.recommend import recommend_songs
from playmart.plans.star_view import from_inputs
from playmart.session import ship_package


def test_recommendations_beat_chance_on_held_out_songs(spark, sf01):
    facts = from_inputs(spark, sf01).songplays.select("user_id", "song_id", "start_time")
    pairs = facts.groupBy("user_id", "song_id").agg(F.max("start_time").alias("last"))
    w = Window.partitionBy("user_id").orderBy(F.col("last").desc(), "song_id")
    held = pairs.withColumn("r", F.row_number().over(w)).where("r = 1").select("user_id", "song_id")
    users_with_history = pairs.groupBy("user_id").count().where("count >= 3").select("user_id")
    held = held.join(users_with_history, "user_id")
    train = facts.join(held, ["user_id", "song_id"], "left_anti")
    recs = recommend_songs(train, k=10)

    played = train.select("user_id", "song_id").distinct()
    assert recs.join(played, ["user_id", "song_id"], "left_semi").count() == 0
    assert recs.groupBy("user_id").count().where("count > 10").count() == 0

    users = held.count()
    hits = recs.join(held, ["user_id", "song_id"]).count()
    songs = train.select("song_id").distinct().count()
    chance = users * 10 / songs
    assert hits > 3 * chance, (hits, chance)


def test_search_finds_the_best_of_all_unplayed_songs(spark, monkeypatch):
    """Made-up factors of very different lengths, in many small blocks, against every inner product."""
    monkeypatch.setattr(recommend, "SONG_BLOCK", 16)
    monkeypatch.setattr(recommend, "LISTENER_BLOCK", 8)
    ship_package(spark)
    random = np.random.default_rng(3)
    songs = (random.normal(size=(300, 4)) * random.exponential(size=(300, 1))).astype(np.float32)
    listeners = random.normal(size=(40, 4)).astype(np.float32)
    played = {u: set(np.argsort(-(songs @ listeners[u]))[: 3 * (u % 9) + 1].tolist()) | {299} for u in range(40)}
    table = lambda rows: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>")
    pairs = spark.createDataFrame([(u, i) for u, own in played.items() for i in own], "user_id int, item int")
    found = recommend.best_unplayed(table(listeners), table(songs), pairs, 5).collect()
    best = {u: [i for i in np.argsort(-(songs @ listeners[u])).tolist() if i not in played[u]][:5] for u in range(40)}
    assert {(r["user_id"], r["rank"]): r["item"] for r in found} == {(u, n): i for u, own in best.items() for n, i in enumerate(own, 1)}
