"""Raw deliveries read as files from a folder tree equal the same rows read as a table."""

import os

from pyspark.sql import functions as F

from playmart import jobs
from playmart.session import run_dir
from playmart.sources import jsonload as jl
from playmart.sources import tables
from playmart.streaming import events as streams


def _write_files(rows, root, name_col, text_col):
    for r in rows:
        path = f"{root}/{r[name_col]}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r[text_col])


def test_landed_log_files_load_like_the_table(spark, sf001, tmp_path):
    lines = tables.log_lines(spark, sf001)
    files = (
        lines.groupBy("path")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "value"))),
                                      lambda x: x["value"]), "\n").alias("text"))
        .collect()
    )
    root = str(tmp_path / "landing")
    _write_files(files, root, "path", "text")
    paths = jl.event_paths(tables.json_paths(spark, sf001))

    def relative(df):
        return df.withColumn("path", F.regexp_extract("path", r"(log_data/.*)$", 1))

    scanned = relative(jl.scan_lines(spark, root))
    assert scanned.exceptAll(lines).count() == 0 and lines.exceptAll(scanned).count() == 0

    wh = jobs.new_warehouse(spark)
    streamed = streams.raw_log_ingest(
        streams.landing_line_stream(spark, root, max_files=5), paths, run_dir(spark, "test-landing-stream"), wh
    )(spark)
    expected = jl.parse_event_lines(lines, paths).valid
    got = relative(streamed)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Several micro-batches, each in the warehouse's staging table once.
    events = expected.drop("path", "line")
    stored = wh.table("staging_events").select(*events.columns)
    assert stored.exceptAll(events).count() == 0 and events.exceptAll(stored).count() == 0


def test_song_files_scan_like_the_table(spark, sf001, tmp_path):
    docs = tables.song_docs(spark, sf001)
    root = str(tmp_path / "songs")
    _write_files(docs.collect(), root, "path", "body")
    scanned = jl.scan_files(spark, root).withColumn(
        "path", F.regexp_extract("path", r"(song_data/.*)$", 1)
    )
    assert scanned.exceptAll(docs).count() == 0 and docs.exceptAll(scanned).count() == 0
