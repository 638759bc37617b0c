"""Streaming jobs over several micro-batches, against their batch equivalents.

The event rows are made up for the test: each batch is one Parquet file, and a
later batch carries a late play that bridges two earlier sessions, a late copy
of an earlier event, and more rows for windows already counted.
"""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from playmart.schemas import EVENT_COLUMNS, STAGING_EVENTS
from playmart.session import run_dir
from playmart.streaming import events as streams

MIN = 60_000
T0 = 1_780_000_000_000  # a fixed epoch-millisecond start


def _event(ts, user, page="NextSong", song="S", artist="A", item=0):
    row = dict.fromkeys(EVENT_COLUMNS)
    row.update(ts=ts, userId=user, page=page, song=song, artist=artist, itemInSession=item,
               auth="Logged In", level="free", method="PUT", status=200, sessionId=1)
    return tuple(row[c] for c in EVENT_COLUMNS)


BATCHES = [
    [_event(T0, 1), _event(T0 + 10 * MIN, 1), _event(T0 + 60 * MIN, 1), _event(T0, 2, page="Home")],
    [_event(T0 + 35 * MIN, 1), _event(T0 + 10 * MIN, 1), _event(T0 + 200 * MIN, 2)],
    [_event(T0 + 61 * MIN, 1, song="S2"), _event(T0 + 30 * MIN, 3), _event(T0 + 59 * MIN, 3)],
]


def _stream(spark):
    folder = run_dir(spark, "test-stream-input")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, STAGING_EVENTS.schema).coalesce(1).write.parquet(f"{folder}/b{i}")
    batch = spark.read.schema(STAGING_EVENTS.schema).parquet(*[f"{folder}/b{i}" for i in range(3)])
    stream = (
        spark.readStream.schema(STAGING_EVENTS.schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
    return stream, batch


def _wall(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_sessions_merge_across_batches(spark):
    stream, _ = _stream(spark)
    final = streams.session_windows(stream, run_dir(spark, "test-sessions"))
    got = sorted(tuple(r) for r in final(spark).collect())
    assert got == [
        (1, _wall(T0), _wall(T0 + 91 * MIN), 6),
        (2, _wall(T0 + 200 * MIN), _wall(T0 + 230 * MIN), 1),
        (3, _wall(T0 + 30 * MIN), _wall(T0 + 89 * MIN), 2),
    ]


def test_dedupe_across_batches(spark):
    stream, batch = _stream(spark)
    final = streams.dedupe_events(stream, run_dir(spark, "test-dedupe"))
    out = final(spark)
    assert out.count() == batch.distinct().count() == 9
    assert out.exceptAll(batch.distinct()).count() == 0


def test_windowed_counts_across_batches(spark):
    stream, batch = _stream(spark)
    final = streams.plays_per_minute(stream, run_dir(spark, "test-ppm"))
    got = sorted(tuple(r) for r in final(spark).collect())
    play = (F.col("page") == "NextSong") & F.col("userId").isNotNull()
    exp = batch.groupBy(
        F.timestamp_add("MINUTE", F.call_function("div", F.col("ts"), F.lit(MIN)),
                        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).alias("w")
    ).agg(F.count(F.lit(1)), F.count_if(play))
    assert got == sorted(tuple(r) for r in exp.collect())


def test_running_top_and_sliding_users(spark):
    stream, batch = _stream(spark)
    top = streams.running_top_songs(stream, run_dir(spark, "test-top"))(spark).collect()
    assert [tuple(r) for r in top] == [(1, "S", "A", 8), (2, "S2", "A", 1)]
    stream2, _ = _stream(spark)
    sliding = streams.active_users_sliding(stream2, run_dir(spark, "test-slide"))(spark)
    got = sorted(tuple(r) for r in sliding.collect())
    quarter = 15 * MIN
    rows = batch.where(F.col("userId").isNotNull()).collect()
    windows = {}
    for r in rows:
        base = r.ts // quarter * quarter
        for k in range(4):
            w = windows.setdefault(base - k * quarter, [set(), 0])
            w[0].add(r.userId)
            w[1] += r.page == "NextSong"
    exp = sorted((_wall(s), len(u), n) for s, (u, n) in windows.items())
    assert got == exp


def test_sessions_merge_across_small_arrow_chunks(spark):
    # Two-row Arrow batches make the operator merge each user's plays chunk by chunk.
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        test_sessions_merge_across_batches(spark)
    finally:
        spark.conf.set(key, old)


def test_upgrades_after_adverts_across_batches(spark):
    """Made-up adverts and visits, each in a batch of its own, in every order."""
    day = 86_400_000
    midnight = T0 - T0 % day + day
    moments = [
        (midnight + 40 * MIN, 1, "Upgrade"), (midnight - 10 * MIN, 1, "Roll Advert"), (midnight + 20 * MIN, 1, "Upgrade"),
        (midnight + 20 * MIN, 1, "Roll Advert"), (midnight + 20 * MIN, 2, "Roll Advert"), (midnight + 80 * MIN + 1, 2, "Upgrade"),
        (midnight - 10 * MIN, 1, "Roll Advert"), (midnight + 80 * MIN, 3, "Upgrade"), (midnight + 20 * MIN, 3, "Roll Advert"),
    ]
    folder = run_dir(spark, "test-advert-input")
    for i, (ts, user, page) in enumerate(moments):
        spark.createDataFrame([_event(ts, user, page)], STAGING_EVENTS.schema).coalesce(1).write.parquet(f"{folder}/b{i}")
    stream = spark.readStream.schema(STAGING_EVENTS.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)
    found = streams.advert_upgrades(stream, run_dir(spark, "test-adverts"))(spark)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, _wall(midnight - 10 * MIN), _wall(midnight + 20 * MIN)),
        (1, _wall(midnight + 20 * MIN), _wall(midnight + 40 * MIN)),
        (2, _wall(midnight + 20 * MIN), None),
        (3, _wall(midnight + 20 * MIN), _wall(midnight + 80 * MIN)),
    ]


def test_plays_of_one_batch_form_sessions():
    """Made-up plays: copies count, and a gap of exactly 30 minutes opens a new session."""
    plays = np.array([T0 + 40 * MIN, T0, T0 + 11 * MIN, T0, T0 + 70 * MIN])
    assert streams._sessions_of(plays) == [(T0, T0 + 40 * MIN, 4, True), (T0 + 70 * MIN, T0 + 70 * MIN, 1, True)]
    assert streams._sessions_of(plays[:0]) == []
