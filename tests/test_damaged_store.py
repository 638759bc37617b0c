"""Checks that must notice damage, and stream output that must stay small.  All rows are made up for the tests."""

import pandas as pd
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import loading, quality
from playmart.plans.warehouse import Warehouse
from playmart.session import run_dir
from playmart.streaming import events as streams
from tests.worked_example import catalog_df, events_df


def _loaded(spark):
    as_text = lambda df, name: df.select(F.to_json(F.struct(*df.columns)).alias(name), F.monotonically_increasing_id().alias("line"))
    lines = as_text(events_df(spark), "value").withColumn("path", F.lit("2018-11-04-events.json"))
    docs = as_text(catalog_df(spark), "body").select(F.concat(F.lit("song-"), "line").alias("path"), "body")
    paths = spark.createDataFrame([(i + 1, f"$['{c}']") for i, c in enumerate(schemas.EVENT_COLUMNS)], "position int, path string")
    wh = Warehouse(spark, run_dir(spark, "test-damage"))
    wh.reset()
    loading.run_etl(wh, lines, paths, docs)
    return wh, lines, paths, docs


def test_reconciliation_notices_lost_and_added_rows(spark):
    wh, *raw = _loaded(spark)
    count = lambda: {r[0]: (r[1], r[2]) for r in loading.reconcile_source(wh, *raw).collect()}
    assert count() == dict.fromkeys([t.name for t in schemas.ALL_TABLES], (0, 0))
    wh.append(schemas.USERS, wh.table("users").where("user_id = 1"))
    wh.overwrite(schemas.SONGS, wh.table("songs").where("song_id != 'S1'"))
    changed = wh.table("staging_events").withColumn("level", F.when(F.col("userId") == 4, "paid").otherwise(F.col("level")))
    wh.overwrite(schemas.STAGING_EVENTS, changed)
    found = count()
    assert found["users"] == (0, 2) and found["songs"] == (1, 0) and found["staging_events"] == (1, 1)
    assert found["songplays"] == found["artists"] == found["time"] == (0, 0)


def test_every_foreign_key_notices_an_orphan(spark):
    wh, *_ = _loaded(spark)
    star = {t.name: wh.table(t.name) for t in schemas.STAR_TABLES}
    one = star["songplays"].limit(1)
    for column, value in {"user_id": 99, "song_id": "none", "artist_id": "none"}.items():
        orphan = one.withColumn(column, F.lit(value).cast(star["songplays"].schema[column].dataType))
        star["songplays"] = star["songplays"].unionByName(orphan)
    later = one.withColumn("start_time", F.col("start_time") + F.expr("INTERVAL 9 YEARS"))
    star["songplays"] = star["songplays"].unionByName(later)
    star["songs"] = star["songs"].unionByName(star["songs"].limit(1).withColumn("artist_id", F.lit("none")))
    found = dict(quality.check_foreign_keys(star, events_df(spark), catalog_df(spark)).collect())
    assert found.pop("plays.song,artist->catalog.title,artist_name") == 1
    assert set(found.values()) == {1} and len(found) == 5


def test_changelog_reads_the_merged_rows_and_later_batches(spark):
    log = streams.Changelog(run_dir(spark, "test-changelog"), ["k"], ["v"], merge_every=3)
    for batch in [0, 1, 2, 3, 4, 5, 5, 6]:  # batch 5 is replayed
        log.write(spark.createDataFrame([(0, batch), (batch, batch)], "k int, v int").distinct(), batch)
    assert dict(log.latest(spark).collect()) == {0: 6} | {k: k for k in range(1, 7)}
    read = log._unmerged(spark)
    assert {r[0] for r in read.select("batch_id").distinct().collect()} == {5, 6}


class _State:
    """Stands in for one listener's state."""

    hasTimedOut = False

    def __init__(self):
        self.get, self.watermark, self.timeout = None, 0, None

    exists = property(lambda self: self.get is not None)

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark
        self.timeout = at


def test_finished_sessions_leave_the_state():
    state, hour = _State(), 3_600_000
    emitted = []
    for n in range(1, 50):
        state.watermark = max(0, (n - 3) * hour)
        for out in streams._sessionize((7,), iter([pd.DataFrame({"ts": [n * hour, n * hour + 5]})]), state):
            emitted += out.itertuples(index=False)
        assert len(state.get[0]) <= 4
    assert [(e.start_ms, e.plays, e.deleted) for e in emitted] == [(n * hour, 2, False) for n in range(1, 50)]
