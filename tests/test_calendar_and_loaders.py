"""Calendar parts and the JSON loaders' conversion rules on hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from playmart.functions import timeparts as tp
from playmart.plans import loading
from playmart.plans.warehouse import Warehouse
from playmart.session import run_dir
from playmart.sources import jsonload as jl
from playmart.schemas import EVENT_COLUMNS

CALENDAR = [
    (1541289600999, "2018-11-04 00:00:00", 0, 4, 44, 11, 2018, 0),
    (1546297199000, "2018-12-31 22:59:59", 22, 31, 1, 12, 2018, 1),
    (1520735400999, "2018-03-11 02:30:00", 2, 11, 10, 3, 2018, 0),
    (-1500, "1969-12-31 23:59:59", 23, 31, 1, 12, 1969, 3),
    (4102444800000, "2100-01-01 00:00:00", 0, 1, 53, 1, 2100, 5),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_calendar_parts_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CALENDAR], "ts long")
        st = tp.ms_to_second_ts("ts")
        rows = df.select(st.cast("string").alias("s"), *tp.calendar_parts(st)).collect()
        assert [tuple(r) for r in rows] == [c[1:] for c in CALENDAR]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


PATHS = [f"$['{c}']" for c in EVENT_COLUMNS]


def _parse(spark, *values):
    # Made-up raw lines for the loader's conversion rules.
    lines = spark.createDataFrame(
        [("f.json", i + 1, v) for i, v in enumerate(values)], "path string, line long, value string"
    )
    return jl.parse_event_lines(lines, PATHS).rows.orderBy("line").collect()


def test_event_value_conversions(spark):
    rows = _parse(
        spark,
        '{"userId": "39"}',
        '{"userId": "", "song": ""}',
        '{"registration": 1540919166796.0}',
        '{"sessionId": "12", "extra": {"a": 1}, "ts": "1.5e12"}',
        '{"fir\\u0073tName": "Zo\\u00eb "}',
        "   ",
    )
    assert rows[0].userId == 39 and rows[0].load_status == "loaded"
    assert rows[1].userId is None and rows[1].song == ""
    assert rows[2].registration == 1540919166796
    assert rows[3].sessionId == 12 and rows[3].ts == 1_500_000_000_000
    assert rows[4].firstName == "Zoë "
    assert rows[5].load_status == "blank"


@pytest.mark.parametrize(
    "value,status",
    [
        ('{"userId": "abc"}', "bad_value"),
        ('{"userId": 1.5}', "bad_value"),
        ('{"userId": 3000000000}', "bad_value"),
        ('{"userId":', "not_one_object"),
        ('{"userId": 1}{"userId": 2}', "not_one_object"),
        ('{"userId": 1}]', "not_one_object"),
        ("[1, 2]", "not_one_object"),
        ('{"length": "2.5"}', "loaded"),
        ('{"length": "x"}', "bad_value"),
    ],
)
def test_event_line_status(spark, value, status):
    assert _parse(spark, value)[0].load_status == status


def test_song_files_match_keys_exactly(spark):
    docs = spark.createDataFrame(
        [
            ("a/b/c/1.json", '{"song_id": "S1", "extra": 1}'),
            ("a/b/c/2.json", '{"Title": "Dawn", "song_id": "S2"}'),
            ("a/b/c/3.json", '\n{\n  "song_id": "S3",\n  "year": "",\n  "duration": "12.5"\n}\n'),
            ("a/b/c/4.json", '{"num_songs": 1.0, "title": "T"}'),
            ("a/b/c/5.json", "  "),
        ],
        "path string, body string",
    )
    rows = {r.path: r for r in jl.parse_song_files(docs).rows.collect()}
    assert rows["a/b/c/1.json"].song_id == "S1" and rows["a/b/c/1.json"].title is None
    assert rows["a/b/c/2.json"].title is None
    assert rows["a/b/c/3.json"].year is None and rows["a/b/c/3.json"].duration == 12.5
    assert rows["a/b/c/4.json"].num_songs == 1 and rows["a/b/c/4.json"].song_id is None
    assert rows["a/b/c/5.json"].load_status == "blank"


def test_path_list_must_match_columns(spark):
    lines = spark.createDataFrame([("f", 1, "{}")], "path string, line long, value string")
    with pytest.raises(jl.LoadError):
        jl.parse_event_lines(lines, PATHS[:-1])


def test_nested_path(spark):
    lines = spark.createDataFrame(
        [("f", 1, '{"b": {"c": [7, "8"]}}')], "path string, line long, value string"
    )
    paths = list(PATHS)
    paths[EVENT_COLUMNS.index("userId")] = "$['b']['c'][1]"
    row = jl.parse_event_lines(lines, paths).valid.collect()[0]
    assert row.userId == 8


def test_strict_load_writes_nothing(spark):
    wh = Warehouse(spark, run_dir(spark, "test-strict"))
    wh.reset()
    lines = spark.createDataFrame(
        [("f", 1, '{"userId": 1}'), ("f", 2, '{"userId": "x"}')],
        "path string, line long, value string",
    )
    paths = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PATHS)], "position int, path string")
    with pytest.raises(jl.LoadError):
        loading.load_event_logs(wh, lines, paths, strict=True)
    assert wh.table("staging_events").count() == 0
    out = loading.load_event_logs(wh, lines, paths)
    assert wh.table("staging_events").count() == 1
    assert out.quarantine.select("line", "reason").collect()[0] == (2, "bad_value")


def test_scan_prefix_round_trip(spark, tmp_path):
    # Made-up files in nested folders, one with a trailing newline.
    (tmp_path / "d" / "A" / "B").mkdir(parents=True)
    (tmp_path / "d_old").mkdir()
    (tmp_path / "d" / "A" / "B" / "x.json").write_text('{"a": 1}\n{"a": 2}\n')
    (tmp_path / "d_old" / "y.json").write_text('{"a": 3}')
    lines = jl.scan_lines(spark, str(tmp_path)).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("f"), "line", "value"
    )
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [("x.json", 1, '{"a": 1}'), ("x.json", 2, '{"a": 2}'), ("y.json", 1, '{"a": 3}')]
