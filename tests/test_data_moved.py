"""Steps over large tables must not shuffle whole tables, or the same rows again and again."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.graph import pagerank
from playmart.operators.keys import with_dense_ids
from playmart.sources import jsonload


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def tables_too_large_to_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def delivered_lines(spark, count: int):
    """Log lines of one file in one partition, made up for the tests; each is a play of a song of its own."""
    text = [F.sha2(F.concat("id", F.lit(salt)), 512) for salt in "abcd"]
    play = F.struct(
        F.lit("NextSong").alias("page"), F.col("id").alias("userId"), F.lit(1).alias("ts"), F.lit(2.5).alias("length"),
        *[t.alias(c) for t, c in zip(text, ["song", "artist", "location", "userAgent"])],
    )
    return spark.range(0, count, 1, 1).select(F.lit("f.json").alias("path"), F.col("id").alias("line"), F.to_json(play).alias("value"))


EVENT_PATHS = [f"$['{c}']" for c in schemas.EVENT_COLUMNS]


def test_lines_of_one_file_are_parsed_by_many_tasks(spark):
    parsed = jsonload.parse_event_lines(delivered_lines(spark, 20_000), EVENT_PATHS).valid
    tasks = [r["count"] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 20_000 and max(tasks) < 10_000
    few = jsonload.parse_event_lines(delivered_lines(spark, 10), EVENT_PATHS).valid
    assert "Exchange" not in plan(few)


def test_numbering_rows_does_not_shuffle_them(spark):
    with tables_too_large_to_broadcast(spark):
        numbered = with_dense_ids(spark.range(100).withColumnRenamed("id", "v"), "n", 5)
        assert "SortMergeJoin" not in plan(numbered)
        assert sorted(r.n for r in numbered.collect()) == list(range(5, 105))


def test_pagerank_deals_edges_once(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "c", 3), ("c", "d", 1)], "src string, dst string, weight int")
    kind, plans = type(edges), []
    checkpoint = kind.checkpoint

    def noted(self, *args, **kwargs):
        plans.append(plan(self))
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(kind, "checkpoint", noted)
    with tables_too_large_to_broadcast(spark):
        ranks = pagerank(edges).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1) < 1e-9
    rounds = [p.split("InMemoryRelation")[0] for p in plans[-3:]]
    assert all("SortMergeJoin" in p and "Exchange hashpartitioning(_a#" not in p for p in rounds)
