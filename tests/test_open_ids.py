"""Jobs whose surrogate ids are open: rows match the reference SQL, ids are dense and unique."""

import math

import duckdb
import pytest

from playmart import jobs
from playmart.plans import blocks, loading

TABLES = ["listen_log", "song_catalog", "log_lines", "song_docs", "json_paths"]
FACT_SQL = blocks.FACT_SONGPLAYS_SQL


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize(
    "name,sql,first",
    [
        ("build_songplays", FACT_SQL, 0),
        ("identity_key", FACT_SQL, 0),
        ("stream_songplays", FACT_SQL, 0),
        ("append_new_delivery", loading.NEW_DELIVERY_FACT_ROWS_SQL, None),
    ],
)
def test_rows_and_ids(spark, sf001, duck, name, sql, first):
    df = getattr(jobs, name)(spark, sf001)
    cols = [c for c in df.columns if c != "songplay_id"]
    rows = df.select("songplay_id", *cols).collect()
    got = sorted((tuple(_norm(x) for x in r[1:]) for r in rows), key=str)
    exp = sorted((tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall()), key=str)
    assert got == exp
    ids = sorted(r[0] for r in rows)
    start = ids[0] if first is None else first
    assert ids == list(range(start, start + len(ids)))
