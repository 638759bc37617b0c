"""Restarts and reruns: streams resume from their checkpoints, incremental jobs are idempotent."""

import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.operators import star
from playmart.schemas import SONGS, STAGING_EVENTS
from playmart.session import run_dir
from playmart.sources import tables
from playmart.streaming import events as streams


def _split_log(spark, sf, parts):
    """The event log written as ``parts`` files of a landing folder, in time order.

    Later files hold later events, as deliveries do, so no event arrives more
    than the streams' allowed three days late.
    """
    folder = run_dir(spark, "test-landing")
    log = tables.listen_log(spark, sf)
    lo, hi = log.agg(F.min("ts"), F.max("ts")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = log.where((F.col("ts") >= lo + i * step) & (F.col("ts") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/p{i}")
    return folder


def _stream(spark, folder):
    return (
        spark.readStream.schema(STAGING_EVENTS.schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def test_windowed_counts_resume_without_double_counting(spark, sf001):
    landing = _split_log(spark, sf001, 3)
    state = run_dir(spark, "test-resume-ppm")
    # The first run sees two parts; the third lands afterwards and a second run resumes.
    first_landing = run_dir(spark, "test-landing-now")
    for i in range(2):
        spark.read.parquet(f"{landing}/p{i}").write.parquet(f"{first_landing}/p{i}")
    streams.plays_per_minute(_stream(spark, first_landing), state)
    spark.read.parquet(f"{landing}/p2").write.parquet(f"{first_landing}/p2")
    final = streams.plays_per_minute(_stream(spark, first_landing), state)(spark)

    ev = tables.listen_log(spark, sf001)
    play = (F.col("page") == "NextSong") & F.col("userId").isNotNull()
    minute = F.timestamp_add(
        "MINUTE", F.call_function("div", F.col("ts"), F.lit(60_000)),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    exp = ev.groupBy(minute.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(play).alias("plays")
    )
    assert final.exceptAll(exp).count() == 0 and exp.exceptAll(final).count() == 0


def test_streamed_facts_resume_with_unique_ids(spark, sf001):
    landing = run_dir(spark, "test-landing-facts")
    log = tables.listen_log(spark, sf001)
    middle = log.agg(F.percentile_approx("ts", 0.5)).first()[0]
    half = (F.col("ts") > middle).cast("int")
    log.where(half == 0).coalesce(1).write.parquet(f"{landing}/a")
    catalog = tables.song_catalog(spark, sf001)
    state = run_dir(spark, "test-resume-facts")
    wh = jobs.new_warehouse(spark)
    streams.songplays_stream(_stream(spark, landing), catalog, state, wh)
    log.where(half == 1).coalesce(1).write.parquet(f"{landing}/b")
    streams.songplays_stream(_stream(spark, landing), catalog, state, wh)
    facts = wh.table("songplays")
    batch = star.songplay_rows(log, catalog)
    assert facts.count() == batch.count()
    assert facts.select(*batch.columns).exceptAll(batch).count() == 0
    ids = [r.songplay_id for r in facts.select("songplay_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_new_delivery_ids_continue(spark, sf001):
    new = jobs.append_new_delivery(spark, sf001)
    base = star.songplay_rows(tables.listen_log(spark, sf001), tables.song_catalog(spark, sf001)).count()
    ids = sorted(r.songplay_id for r in new.select("songplay_id").collect())
    assert ids == list(range(base, base + len(ids)))


def test_dedupe_resumes_without_repeats(spark, sf001):
    landing = _split_log(spark, sf001, 2)
    now = run_dir(spark, "test-landing-dedupe")
    spark.read.parquet(f"{landing}/p0").write.parquet(f"{now}/p0")
    # A copy of every row of the first part lands again later, with the second part.
    spark.read.parquet(f"{landing}/p0").write.parquet(f"{now}/p0-again")
    state = run_dir(spark, "test-resume-dedupe")
    streams.dedupe_events(_stream(spark, f"{now}"), state)
    spark.read.parquet(f"{landing}/p1").write.parquet(f"{now}/p1")
    out = streams.dedupe_events(_stream(spark, now), state)(spark)
    expected = tables.listen_log(spark, sf001).distinct()
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_rows_are_appended_once_wherever_a_run_stops(spark, monkeypatch):
    wh, folder = jobs.new_warehouse(spark), run_dir(spark, "test-append-once")
    rows = spark.range(100).selectExpr("concat('s', id) AS song_id", "'t' AS title", "'a' AS artist_id", "2000 AS year", "1.5 AS duration").repartition(5)
    located = wh._folder
    monkeypatch.setattr(wh, "_folder", lambda name: 1 / 0)  # stops when all rows are written and none is moved
    with pytest.raises(ZeroDivisionError):
        wh.append_once(SONGS, lambda: rows, folder)
    monkeypatch.setattr(wh, "_folder", located)
    assert wh.table("songs").isEmpty()
    assert wh.append_once(SONGS, lambda: 1 / 0, folder) is None
    assert wh.append_once(SONGS, lambda: 1 / 0, folder) is None
    assert wh.append_once(SONGS, lambda: rows.limit(7), f"{folder}-next") == 7
    assert wh.table("songs").count() == 107 and wh.table("songs").distinct().count() == 100
