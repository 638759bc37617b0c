"""The warehouse on a fifteen-row example whose results were derived by hand."""

import datetime as dt

from pyspark.sql import functions as F

from playmart.plans import reports
from playmart.plans.warehouse import Warehouse
from playmart.session import run_dir
from tests.worked_example import catalog_df, events_df


def _wh(spark):
    wh = Warehouse(spark, run_dir(spark, "test-wh"))
    wh.reset()
    return wh


def _counts(wh):
    return {r.table_name: r.row_count for r in wh.row_counts().collect()}


def _reports(wh):
    sp = wh.table("songplays")
    r1 = [tuple(r) for r in reports.most_played_songs(sp, wh.table("songs"), wh.table("artists")).collect()]
    r2 = [tuple(r) for r in reports.peak_usage_hours(sp, wh.table("time")).collect()]
    r3 = [tuple(r) for r in reports.user_demographics(sp, wh.table("users")).collect()]
    return r1, r2, r3


def test_one_run(spark):
    wh = _wh(spark)
    wh.run_etl(events_df(spark), catalog_df(spark))
    assert _counts(wh) == {
        "staging_events": 9, "staging_songs": 6, "songplays": 5, "users": 4,
        "songs": 5, "artists": 5, "time": 5,
    }
    facts = wh.table("songplays").orderBy("start_time", "user_id", "song_id").collect()
    assert sorted(r.songplay_id for r in facts) == [0, 1, 2, 3, 4]
    got = [(str(r.start_time), r.user_id, r.level, r.song_id, r.artist_id, r.session_id) for r in facts]
    assert got == [
        ("2018-11-04 00:00:00", 1, "free", "S1", "A1", 10),
        ("2018-11-04 00:00:00", 2, "paid", "S3", "A2", 20),
        ("2018-11-04 01:00:00", 1, "paid", "S1", "A1", 10),
        ("2018-12-31 22:59:59", 2, "paid", "S4", "A3", 21),
        ("2018-12-31 22:59:59", 2, "paid", "S4", "A3", 21),
    ]
    r1, r2, r3 = _reports(wh)
    assert r1 == [("Dawn", "Ada", 4), ("Echo", "Cy", 2), ("Rain", "Bo", 1)]
    assert r2 == [(0, 4), (22, 4), (1, 1)]
    assert r3 == [("F", "free", 1), ("F", "paid", 1), ("M", "paid", 1)]


def test_two_runs_append(spark):
    wh = _wh(spark)
    wh.run_etl(events_df(spark), catalog_df(spark))
    wh.run_etl(events_df(spark), catalog_df(spark))
    assert _counts(wh) == {
        "staging_events": 18, "staging_songs": 12, "songplays": 25, "users": 8,
        "songs": 10, "artists": 10, "time": 30,
    }
    ids = [r.songplay_id for r in wh.table("songplays").collect()]
    assert sorted(ids) == list(range(25))
    r1, r2, r3 = _reports(wh)
    assert r1 == [("Dawn", "Ada", 80), ("Echo", "Cy", 40), ("Rain", "Bo", 20)]
    assert r2 == [(0, 120), (22, 120), (1, 30)]
    assert r3 == [("F", "free", 1), ("F", "paid", 1), ("M", "paid", 1)]


def test_not_null_insert_fails_and_leaves_table(spark):
    import pytest

    wh = _wh(spark)
    wh.load_staging(events_df(spark), catalog_df(spark))
    bad = catalog_df(spark).withColumn("song_id", F.when(F.col("title") == "Mute", None).otherwise(F.col("song_id")))
    from playmart import schemas
    from playmart.operators import star

    with pytest.raises(Exception):
        wh.append(schemas.SONGS, star.songs(bad))
    assert wh.table("songs").count() == 0
