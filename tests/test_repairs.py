"""Strict JSON, stable ids, repeatable backfills and long chains, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playmart.operators.graph import connected_components, pagerank
from playmart.operators.keys import with_dense_ids
from playmart.schemas import EVENT_COLUMNS, STAGING_EVENTS
from playmart.sources import jsonload


@pytest.mark.parametrize("nested", [False, True])
def test_loader_rejects_what_is_not_valid(spark, nested):
    # Deliberately damaged lines.
    lines = {
        '{"userId": 1}': "loaded", '{"userId": "1.0"}': "loaded", '{"registration": 1.7e12}': "loaded",
        '{"song": "a\tb"}': "bad", "{'userId': 1}": "bad", '{"userId": 1} {"userId": 2}': "bad",
        '{"userId": 1.0000000001}': "bad", '{"userId": "1.0000000000000000000000001"}': "bad",
        '{"length": "12d"}': "bad", '{"length": "NaN"}': "bad", '{"length": NaN}': "bad", '{"length": "1e2"}': "loaded",
    }
    paths = [f"$['{c}']" for c in EVENT_COLUMNS]
    if nested:
        paths[0] = "$['artist']['name']"
    frame = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "path string, line long, value string")
    rows = sorted(jsonload.parse_event_lines(frame, paths).rows.select("line", "load_status").collect())
    assert ["loaded" if r[1] == jsonload.LOADED else "bad" for r in rows] == list(lines.values())


def test_ids_do_not_depend_on_file_splits(spark):
    rows = spark.range(0, 20_000, 1, 3).where("id < 12000 or id % 5 = 0").withColumn("pad", F.sha2(F.col("id").cast("string"), 512))
    numbered = with_dense_ids(rows, "n", 7)
    found = []
    for least in ("1", "64"):
        spark.conf.set("spark.sql.files.minPartitionNum", least)
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        found.append(sorted(numbered.select("n", "id").collect()))
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found[0] == found[1]
    assert [r[0] for r in found[0]] == list(range(7, 7 + len(found[0])))


def test_long_chain_is_one_component(spark):
    chain = [(i, i // 2) for i in range(300)] + [(i, 1000 + (i + 1) // 2) for i in range(300)]
    links = spark.createDataFrame(chain + [(900, 5000)], "id long, via long")
    found = dict(connected_components(links, links, "id", ["via"]).collect())
    assert found == dict.fromkeys(range(300), 0) | {900: 900}


def test_pagerank_raises_when_it_does_not_converge(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1)], "src string, dst string, weight int")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=2)


def _play(user, ts):
    values = dict.fromkeys(EVENT_COLUMNS) | {"page": "NextSong", "userId": user, "ts": ts, "song": "s", "artist": "a", "length": 1.0, "level": "free", "sessionId": 1}
    return tuple(values[c] for c in EVENT_COLUMNS)
