"""Listening habits, churn, late songs and erasure: odd rows, brute force and reruns."""

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import star
from playmart.plans import churn, habits, loading
from playmart.sources import tables


def _plain(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _rows(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=str)


def _events(spark, rows):
    """Made-up events (userId, sessionId, ts in seconds, song, length), all plays."""
    fields = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STAGING_EVENTS.schema.fields}
    plays = spark.createDataFrame([(u, s, int(t * 1000), song, "A", length) for u, s, t, song, length in rows], "userId int, sessionId int, ts long, song string, artist string, length double")
    own = {c: F.col(c) for c in plays.columns} | {"page": F.lit("NextSong").alias("page")}
    return plays.select(*[own.get(n, c) for n, c in fields.items()])


def test_skips_across_ties_and_midnight(spark):
    day = 86_400
    rows = [
        (1, 1, day - 10, "late", 30.0), (1, 1, day + 5, "next", 30.0),  # skipped after midnight
        (1, 2, 100, "tie", 50.0), (1, 2, 100, "tie", 50.0), (1, 2, 150, "x", None),  # the next play starts when it ends
        (2, 2, 120, "other", 5.0), (1, 3, 0, "endless", math.inf), (1, 3, 1, "cut", 10.9), (1, 3, 10.5, "y", 1.0),
    ]
    found = {r["song"]: (r["plays"], r["skipped_plays"]) for r in habits.song_skip_rate(_events(spark, rows)).collect()}
    assert found == {"late": (1, 1), "next": (1, 0), "tie": (2, 0), "other": (1, 0), "cut": (1, 1), "y": (1, 0)}


def test_peaks_count_overlapping_plays_of_one_listener_once(spark):
    rows = [(1, 1, 10, "a", 100.0), (1, 2, 20, "b", 20.0), (2, 1, 50, "c", 0.5), (3, 1, 3590, "d", 20.2), (2, 1, 3605, "e", 10.0), (3, 1, 86_399, "f", 2.0)]
    found = [tuple(r) for r in habits.peak_concurrent_listeners(_events(spark, rows + rows)).orderBy("day").collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert found == [(dt.date(1970, 1, 1), 2, epoch + dt.timedelta(seconds=50)), (dt.date(1970, 1, 2), 1, epoch + dt.timedelta(days=1))]


def test_only_different_sessions_share_an_account(spark):
    rows = [(1, 1, 10, "a", 100.0), (1, 1, 20, "b", 20.0), (1, 2, 105, "c", 10.0), (1, 3, 108, "d", 1.2), (2, 1, 50, "e", 9.0), (3, 1, 3595, "f", 10.0), (3, 2, 3598, "g", 4.5)]
    found = [tuple(r) for r in habits.shared_accounts(_events(spark, rows + rows)).orderBy("user_id").collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert found == [(1, 5, 3, epoch + dt.timedelta(seconds=105)), (3, 5, 2, epoch + dt.timedelta(seconds=3598))]


def test_lost_events_by_position(spark):
    held = {1: [0, 1, 2], 2: [3, 3, 5], 3: [0, 2, 6, 7], None: [4], 4: [-1, 0], 5: [2**31 - 1]}
    rows = spark.createDataFrame([(s, p) for s, ps in held.items() for p in ps] + [(1, None)], "sessionId int, itemInSession int")
    found = sorted(tuple(r) for r in loading.lost_session_events(rows).collect())
    assert found == [(2, 2, 4, 2, 0), (3, 4, 4, 2, 1), (5, 1, 2**31 - 1, 1, 0)]


def _auc(scores, outcomes):
    pairs = [(a > b) + (a == b) / 2 for a, x in zip(scores, outcomes) if x for b, y in zip(scores, outcomes) if not y]
    return sum(pairs) / len(pairs)


def test_churn_risk_ranks_listeners_and_ignores_later_plays(spark, sf01):
    events = tables.listen_log(spark, sf01).checkpoint()
    moment = events.agg(F.max("ts")).first()[0] - churn.HORIZON_MS
    found = {r["user_id"]: r for r in churn.predict_listener_churn(events).collect()}
    before = {r["userId"]: r["count"] for r in star.plays(events).where(F.col("ts") < moment).groupBy("userId").count().collect()}
    after = {r["userId"] for r in star.plays(events).where(F.col("ts") >= moment).select("userId").distinct().collect()}
    assert {u: r["churned"] for u, r in found.items()} == {u: u not in after for u in before}
    users = sorted(found)
    churned = [found[u]["churned"] for u in users]
    assert _auc([found[u]["churn_risk"] for u in users], churned) >= _auc([-before[u] for u in users], churned) - 0.03
    again = {r["user_id"]: r["churn_risk"] for r in churn.predict_listener_churn(events.where(F.col("ts") < moment), moment).collect()}
    assert again == pytest.approx({u: r["churn_risk"] for u, r in found.items()}, abs=1e-9)
    assert churn.predict_listener_churn(events.where("false")).count() == 0


def test_schema_reports_count_only_lines_that_the_loader_parses(spark):
    # Made-up damaged lines: single quotes, a raw tab in a string, a bad value, and two good ones.
    values = ['{"page": "Home"}', "{'page': 'Home'}", '{"page": "Ho\tme"}', '{"page": "Home", "userId": "x"}', "", '{"page"']
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "path string, line long, value string")
    paths = spark.createDataFrame([(i + 1, f"$['{c}']") for i, c in enumerate(schemas.EVENT_COLUMNS)], "position int, path string")
    found = {r["column_name"]: (r["present"], r["bad_values"]) for r in loading.validate_event_schema(lines, paths).collect()}
    assert found["page"] == (2, 0) and found["userId"] == (1, 1)
