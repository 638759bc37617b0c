"""The loader's value conversion against a plain-Python statement of the same rules.

Lines are generated at random (made up for the test) with values of many JSON
shapes for an int, a bigint, a double and a string column.
"""

import json
import random
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from playmart.schemas import EVENT_COLUMNS
from playmart.sources import jsonload as jl

PATHS = [f"$['{c}']" for c in EVENT_COLUMNS]
INT_RANGE = {"userId": (-(2**31), 2**31 - 1), "ts": (-(2**63), 2**63 - 1)}
CHOICES = [
    lambda r: r.randint(-5, 5),
    lambda r: r.randint(2**31 - 3, 2**31 + 3),
    lambda r: r.randint(1_500_000_000_000, 1_800_000_000_000),
    lambda r: float(r.randint(0, 10**6)),
    lambda r: r.randint(0, 999) + 0.5,
    lambda r: str(r.randint(-99, 99)),
    lambda r: f"{r.randint(0, 99)}.0",
    lambda r: f"{r.randint(1, 9)}.{r.randint(1, 9)}e{r.randint(0, 12)}",
    lambda r: "",
    lambda r: None,
    lambda r: r.choice([True, False]),
    lambda r: {"nested": 1},
    lambda r: [1, 2],
    lambda r: r.choice(["abc", "12x", " 7", "-0", "1e400"]),
]
ABSENT = object()


def _expect_int(v, lo, hi):
    """(value, fits) under the integer rules."""
    if v is ABSENT or v is None or v == "":
        return None, True
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, False
    try:
        d = Decimal(str(v).strip()) if isinstance(v, str) else Decimal(repr(v))
    except InvalidOperation:
        return None, False
    if not d.is_finite() or d != d.to_integral_value() or abs(d) >= Decimal(10) ** 29:
        return None, False
    if not lo <= d <= hi:
        return None, False
    return int(d), True


def _expect_double(v):
    if v is ABSENT or v is None or v == "":
        return None, True
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, False
    try:
        return float(v), True
    except ValueError:
        return None, False


def _line(r):
    obj = {}
    values = {}
    for col in ("userId", "ts", "length"):
        v = ABSENT if r.random() < 0.1 else r.choice(CHOICES)(r)
        values[col] = v
        if v is not ABSENT:
            obj[col] = v
    s = r.choice([ABSENT, None, "", "Späte Lieder", " padded "])
    values["song"] = s
    if s is not ABSENT:
        obj["song"] = s
    return json.dumps(obj, ensure_ascii=r.random() < 0.5), values


def test_conversion_matches_python_rules(spark):
    r = random.Random(20260607)
    cases = [_line(r) for _ in range(400)]
    lines = spark.createDataFrame(
        [("f.json", i + 1, text) for i, (text, _) in enumerate(cases)],
        "path string, line long, value string",
    )
    got = {row.line: row for row in jl.parse_event_lines(lines, PATHS).rows.collect()}
    for i, (text, values) in enumerate(cases):
        row = got[i + 1]
        uid, uid_ok = _expect_int(values["userId"], *INT_RANGE["userId"])
        ts, ts_ok = _expect_int(values["ts"], *INT_RANGE["ts"])
        length, length_ok = _expect_double(values["length"])
        fits = uid_ok and ts_ok and length_ok
        assert row.load_status == ("loaded" if fits else "bad_value"), text
        if fits:
            assert (row.userId, row.ts) == (uid, ts), text
            assert row.length == length, text
            song = values["song"]
            assert row.song == (None if song is ABSENT else song), text


def test_a_filter_on_the_load_status_parses_each_line_once(spark):
    lines = spark.createDataFrame([("f", 1, "{}")], "path string, line long, value string")
    plan = jl.parse_event_lines(lines, PATHS).valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_whole_numbers_are_read_exactly_however_they_are_written(spark):
    """Plain spellings take a short way; every value has to be the one that exact decimals give."""
    whole = {
        "12": 12, "12.0": 12, "1.2E12": 1_200_000_000_000, "-0.0": 0, "+5": 5, " 5": 5, "1e3": 1000, "100e-2": 1,
        "9007199254740993.0": 9_007_199_254_740_993, "9.007199254740993E15": 9_007_199_254_740_993,
        "9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63),
    }
    unfit = ["9223372036854775808", "1.5", "1.0000000000000000001", "1e-2", "NaN", "12.0.0", "12d", "x", "", ".", "1e400"]
    rows = spark.createDataFrame([(t,) for t in [*whole, *unfit]], "t string")
    found = {r["t"]: r["n"] for r in rows.select("t", jl._whole(F.col("t")).alias("n")).collect()}
    assert found == whole | dict.fromkeys(unfit)
