"""Properties checked against brute-force versions and exact round trips."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart import jobs
from playmart.operators import sketches, star
from playmart.operators.cooccurrence import shared_members
from playmart.operators.graph import connected_components, pagerank
from playmart.operators.keys import with_dense_ids
from playmart.operators.sketches import heavy_hitters
from playmart.operators.topk import top_k_with_ties
from playmart.sources import jsonload as jl
from playmart.sources import tables


def test_dense_ids_survive_repartitioning(spark):
    df = spark.range(0, 5000).repartition(13).withColumnRenamed("id", "x")
    out = with_dense_ids(df, "rid", 7).collect()
    assert sorted(r.rid for r in out) == list(range(7, 5007))
    assert sorted(r.x for r in out) == list(range(5000))


def test_top_k_with_ties_matches_rank(spark):
    pdf = pd.DataFrame({"g": np.arange(3000) % 3, "item": np.arange(3000),
                        "score": (np.arange(3000) * 7919) % 37})
    df = spark.createDataFrame(pdf)
    got = top_k_with_ties(df, ["g"], "item", "score", 5, spread=8)
    w = Window.partitionBy("g").orderBy(F.col("score").desc())
    exp = df.withColumn("rank", F.rank().over(w).cast("int")).where("rank <= 5")
    assert got.exceptAll(exp.select(*got.columns)).count() == 0
    assert got.count() == exp.count()


def test_heavy_hitter_bound(spark):
    # Made-up skewed items: one item holds a third of the rows.
    items = np.concatenate([np.zeros(3000, dtype=int), np.arange(6000) % 400])
    df = spark.createDataFrame(pd.DataFrame({"item": items.astype(str)})).repartition(6)
    got = {r.item: r.counter for r in heavy_hitters(df, ["item"], k=50).collect()}
    exact = pd.Series(items.astype(str)).value_counts()
    bound = len(items) / 51
    for item, counter in got.items():
        assert exact[item] - bound <= counter <= exact[item]
    assert "0" in got


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "c", 3), ("c", "d", 1)]
    ranks = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight int")).collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    m, w = np.zeros((4, 4)), np.zeros(4)
    for a, b, x in edges:
        m[idx[b], idx[a]] += x
        w[idx[a]] += x
    r = np.full(4, 0.25)
    for _ in range(2000):
        contrib = np.where(w > 0, r / np.where(w > 0, w, 1), 0)
        r = 0.15 / 4 + 0.85 * (m @ contrib + r[w == 0].sum() / 4)
    assert abs(sum(ranks.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(ranks[n] - r[idx[n]]) < 1e-9


def test_connected_components_transitive(spark):
    links = spark.createDataFrame(
        [("s3", "k1"), ("s1", "k1"), ("s1", "k2"), ("s2", "k2"), ("s4", "k3"), ("s5", "k4")],
        "node string, via string",
    )
    nodes = links.select("node").union(spark.createDataFrame([("s6",)], "node string"))
    got = {r.node: r.component for r in connected_components(nodes, links, "node", ["via"]).collect()}
    assert got == {"s1": "s1", "s2": "s1", "s3": "s1", "s4": "s4", "s5": "s5", "s6": "s6"}


def test_streamed_facts_equal_batch_facts(spark, sf001):
    streamed = jobs.stream_songplays(spark, sf001)
    batch = star.songplay_rows(tables.listen_log(spark, sf001), tables.song_catalog(spark, sf001))
    cols = batch.columns
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert streamed.count() == batch.count()
    assert streamed.select("songplay_id").distinct().count() == streamed.count()


def test_stream_ingest_equals_batch_load(spark, sf001):
    streamed = jobs.stream_raw_log_ingest(spark, sf001)
    parsed = jl.parse_event_lines(tables.log_lines(spark, sf001),
                                  jl.event_paths(tables.json_paths(spark, sf001))).valid
    assert streamed.exceptAll(parsed.select(*streamed.columns)).count() == 0
    assert streamed.count() == parsed.count()


def test_fact_plan_has_no_python_or_cartesian(spark, sf001):
    plan = star.songplay_rows(tables.listen_log(spark, sf001), tables.song_catalog(spark, sf001))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong), IsNotNull(userId)" in text


def test_shared_members_across_many_blocks(spark):
    # Made-up incidence: 40 items over 60 members, cut into blocks of 4 items and 8 members.
    rng = np.random.default_rng(7)
    pairs = {(f"i{rng.integers(40)}", f"m{rng.integers(60)}") for _ in range(400)}
    df = spark.createDataFrame(sorted(pairs), "item string, member string")
    got = {
        (min(r.item_a, r.item_b), max(r.item_a, r.item_b)): r.shared
        for r in shared_members(df, "item", "member", item_block=4, member_block=8).collect()
    }
    members = {}
    for item, member in pairs:
        members.setdefault(item, set()).add(member)
    exp = {}
    items = sorted(members)
    for i, a in enumerate(items):
        for b in items[i + 1:]:
            n = len(members[a] & members[b])
            if n:
                exp[(a, b)] = n
    assert got == exp


def test_closest_items_equal_brute_force(spark):
    # Made-up incidence: one item has every member.
    rng = np.random.default_rng(9)
    pairs = {(f"i{rng.integers(30)}", f"m{rng.integers(40)}") for _ in range(300)} | {("all", f"m{m}") for m in range(40)}
    members = {}
    for item, member in pairs:
        members.setdefault(item, set()).add(member)
    likeness = lambda a, b: len(members[a] & members[b]) / len(members[a] | members[b])
    exp = set()
    for a in members:
        near = sorted((b for b in members if b != a and members[a] & members[b]), key=lambda b: (-likeness(a, b), b))[:3]
        exp |= {(a, b, len(members[a] & members[b])) for b in near}
    df = spark.createDataFrame(sorted(pairs), "item string, member string")
    for at_once in (25, 4_000_000):
        got = shared_members(df, "item", "member", item_block=7, member_block=at_once, closest=3).collect()
        assert sorted(map(tuple, got)) == sorted(exp)


def test_heavy_hitter_counters_are_cut_while_reading(monkeypatch):
    # Made-up items: "a" in every second row, the others once each.
    monkeypatch.setattr(sketches, "_HELD", 2)
    held, concat = [], pd.concat
    monkeypatch.setattr(sketches.pd, "concat", lambda parts: held.append(sum(map(len, parts))) or concat(parts))
    batches = (pd.DataFrame({"item": [x for i in range(20) for x in ("a", f"{b}-{i}")]}) for b in range(50))
    (found,) = sketches._summaries(["item"], 10)(batches)
    assert max(held) <= 2 * 10 + 21
    assert len(found) <= 10
    assert 1000 - 2000 / 11 <= found.set_index("item")["counter"]["a"] <= 1000
