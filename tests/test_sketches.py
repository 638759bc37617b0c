"""Approximate jobs against brute-force answers, within their stated error bounds."""

import duckdb
import pytest

from playmart import jobs

PLAYS = "page = 'NextSong' AND userId IS NOT NULL"


@pytest.fixture(scope="module")
def log(sf01):
    return f"'{sf01}/listen_log.parquet'"


def test_session_length_quantiles_rank_error(spark, sf01, log):
    got = {r.quantile: r.plays_estimate for r in jobs.approx_session_length_quantiles(spark, sf01).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    vals = [r[0] for r in duckdb.sql(
        f"SELECT count(*) FROM {log} WHERE {PLAYS} GROUP BY userId, sessionId").fetchall()]
    n = len(vals)
    for q, v in got.items():
        assert v in vals
        assert sum(x < v for x in vals) / n <= q + 0.01
        assert sum(x <= v for x in vals) / n >= q - 0.01


def test_listener_estimates_within_five_percent(spark, sf01, log):
    exact = dict(duckdb.sql(
        f"""WITH p AS (SELECT * FROM {log} WHERE {PLAYS})
        SELECT s.song_id, count(DISTINCT p.userId) FROM p JOIN '{sf01}/song_catalog.parquet' s
          ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
        GROUP BY 1""").fetchall())
    est = {r.song_id: r.listeners_estimate for r in jobs.approx_listeners_per_song(spark, sf01).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters_bounds(spark, sf01, log):
    rows = duckdb.sql(f"SELECT song, artist, count(*) FROM {log} WHERE {PLAYS} GROUP BY 1, 2").fetchall()
    exact = {(s, a): n for s, a, n in rows}
    total = sum(exact.values())
    got = {(r.song, r.artist): r.plays_estimate for r in jobs.approx_heavy_hitter_songs(spark, sf01).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact.get(k, 0) >= 0.005 * total for k in got)
    assert all(abs(v - exact.get(k, 0)) <= 0.001 * total for k, v in got.items())
