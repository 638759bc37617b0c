"""Loaders of raw JSON deliveries into typed staging rows, with a quarantine.

Two load styles:

* event-log lines go through an ordered JSON path list: path *i* fills
  staging column *i*;
* song files match top-level keys to column names exactly (case-sensitive).

Each input item (a line or a file) gets one status: ``blank`` (skipped),
``not_one_object`` (cut short, two objects, an array or another value),
``bad_value`` (one object, but a value does not convert to its column's type)
or ``loaded``.  Conversion rules: strings are kept as they are; integer
columns accept integers, numbers with a zero fraction and such numbers
quoted; ``""`` in a numeric column is NULL; doubles accept numbers and
numeric strings; anything else makes the item invalid.  All of this is
built-in JSON and cast expressions, evaluated once per item inside Spark.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec

BLANK, NOT_ONE_OBJECT, BAD_VALUE, LOADED = "blank", "not_one_object", "bad_value", "loaded"
_TOP_KEY = re.compile(r"""^\$(?:\['((?:[^'\\]|\\.)*)'\]|\.([A-Za-z_][A-Za-z0-9_]*))$""")
_INT_RANGE = {
    T.IntegerType(): (-(2**31), 2**31 - 1),
    T.LongType(): (-(2**63), 2**63 - 1),
}


class LoadError(RuntimeError):
    """A strict load met an item that cannot load, or the path list is unusable."""


_NUMBER = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: Without an exponent, the text itself shows that a number is whole.
_WHOLE_OR_EXPONENT = r"^\s*[+-]?([0-9]+([.]0*)?|([0-9]+([.][0-9]*)?|[.][0-9]+)[eE][+-]?[0-9]+)\s*$"
#: What the pattern ``\s`` matches.
_SPACES = " \t\n\x0b\f\r"
#: Where the parser puts text that is not valid JSON.
_INVALID, _ANY_KEY = "_invalid", "_any"
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _INVALID, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def top_level_key(path: str) -> str | None:
    """The key of a JSON path naming one top-level key (``$['k']`` or ``$.k``), else None."""
    m = _TOP_KEY.match(path.strip())
    if not m:
        return None
    return m.group(1) if m.group(1) is not None else m.group(2)


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def is_one_object(text: Column) -> Column:
    """Text around exactly one JSON object; whether the object is valid shows when it is parsed."""
    t = F.trim(text, F.lit(_SPACES))
    n = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    return t.startswith("{") & t.endswith("}") & F.coalesce(n == 1, F.lit(False))


def _whole(raw: Column) -> Column:
    """The whole number that a text stands for; null if it has a fraction, does not fit a long or is no number.

    Nearly all whole numbers are written as ``12``, ``12.0`` or ``1.2E12``.  Those that read back as they were
    written need no exact decimal arithmetic, which takes many times longer.
    """
    long, double = raw.try_cast("long"), raw.try_cast("double")
    # Below 2**53 a double is exact.
    plain = F.when(
        raw.contains("."), F.when((double.cast("string") == raw) & (F.abs(double) < 2.0**53) & (double == F.floor(double)), double.cast("long"))
    ).otherwise(F.when(long.cast("string") == raw, long))
    exact = F.when(raw.rlike(_WHOLE_OR_EXPONENT), raw.try_cast("decimal(38,18)"))
    lo, hi = _INT_RANGE[T.LongType()]
    return F.coalesce(plain, F.when((exact == F.floor(exact)) & (exact >= F.lit(lo)) & (exact <= F.lit(hi)), exact.cast("long")))


def _numeric(raw: Column, dtype: T.DataType) -> Column | None:
    """The number that a raw value of a numeric column stands for, before its range is checked; null if there is none."""
    if dtype in _INT_RANGE:
        return _whole(raw)
    if isinstance(dtype, T.DoubleType):
        return F.when(raw.rlike(_NUMBER), raw.try_cast("double"))
    return None


def convert(raw: Column, dtype: T.DataType, num: Column | None = None) -> tuple[Column, Column]:
    """(typed value, does-not-fit flag) for one raw JSON value rendered as text.

    ``num`` is the already computed cast of ``raw`` (see ``_numeric``), if any.
    """
    empty = raw == ""
    if isinstance(dtype, T.StringType):
        return raw, F.lit(False)
    if num is None:
        num = _numeric(raw, dtype)
    if dtype in _INT_RANGE:
        lo, hi = _INT_RANGE[dtype]
        ok = num.isNotNull() & (num >= F.lit(lo)) & (num <= F.lit(hi))
        return F.when(ok, num.cast(dtype)), raw.isNotNull() & ~empty & ~ok
    if isinstance(dtype, T.DoubleType):
        return F.when(~empty, num), raw.isNotNull() & ~empty & num.isNull()
    raise TypeError(f"unsupported column type {dtype}")


def is_valid_object(text: Column) -> Column:
    """Exactly one JSON object that the loader's parser accepts."""
    return is_one_object(text) & F.from_json(text, f"{_ANY_KEY} string, {_INVALID} string", _STRICT)[_INVALID].isNull()


def _parsed_struct(text: Column, paths: list[str]) -> Column | None:
    """One struct of raw values when every path names a distinct top-level key."""
    keys = [top_level_key(p) for p in paths]
    if all(k is not None for k in keys) and len(set(keys)) == len(keys):
        schema = T.StructType([T.StructField(k, T.StringType(), True) for k in [*keys, _INVALID]])
        return F.from_json(text, schema, _STRICT)
    return None


def _extract(text: Column, spec: TableSpec, paths: list[str]) -> list[Column]:
    """Raw text of each column's JSON value."""
    parsed = _parsed_struct(text, paths)
    if parsed is not None:
        return [parsed.getField(top_level_key(p)) for p in paths]
    return [F.get_json_object(text, p) for p in paths]


def _once(rows: DataFrame, keep: list[str], values: list[Column]) -> DataFrame:
    """``keep`` and the computed ``values``, each computed once per row.

    Spark moves a filter below a projection by repeating the projection's expressions in it, as often as they
    are mentioned: a filter on the load status would parse each line many times.  It does not do so for
    generated columns.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*values))))


def parse_items(
    items: DataFrame, text_col: str, spec: TableSpec, paths: list[str], id_cols: list[str]
) -> DataFrame:
    """Parse every item: ``id_cols``, status, the typed columns and the unfit column names.

    Three steps: the JSON text is parsed once into raw values, numeric casts are
    taken once, then types are checked.
    """
    if len(paths) != len(spec.columns):
        raise LoadError(
            f"path list has {len(paths)} entries, {spec.name} has {len(spec.columns)} columns"
        )
    text = F.col(text_col)
    fields = spec.schema.fields
    raw_names = [f"_r{i}" for i in range(len(fields))]
    parsed = _parsed_struct(text, paths)
    if parsed is not None:
        raws = [F.col("_j").getField(top_level_key(p)) for p in paths]
        texts = [parsed.alias("_j")]
    else:
        raws = [F.col(f"_g{i}") for i in range(len(paths))]
        texts = [
            F.from_json(text, f"{_ANY_KEY} string, {_INVALID} string", _STRICT).alias("_j"),
            *[F.get_json_object(text, p).alias(f"_g{i}") for i, p in enumerate(paths)],
        ]
    stage0 = _once(items, id_cols, [is_blank(text).alias("_blank"), is_one_object(text).alias("_around"), *texts])
    stage1 = stage0.select(
        *id_cols,
        "_blank",
        (F.col("_around") & F.col(f"_j.{_INVALID}").isNull()).alias("_one"),
        *[r.alias(n) for r, n in zip(raws, raw_names)],
    )
    nums = {}
    for i, f in enumerate(fields):
        n = _numeric(F.col(raw_names[i]), f.dataType)
        if n is not None:
            nums[i] = n.alias(f"_n{i}")
    stage2 = _once(stage1, stage1.columns, list(nums.values()))
    values, bads = [], []
    for i, f in enumerate(fields):
        num = F.col(f"_n{i}") if i in nums else None
        v, b = convert(F.col(raw_names[i]), f.dataType, num)
        values.append(v)
        bads.append(F.when(b, F.lit(f.name)))
    one = F.col("_one")
    stage3 = stage2.select(
        *id_cols,
        "_blank",
        "_one",
        *[F.when(one, v).alias(f.name) for v, f in zip(values, fields)],
        F.when(one, F.array_compact(F.array(*bads))).alias("bad_columns"),
    )
    status = (
        F.when(F.col("_blank"), BLANK)
        .when(~one, NOT_ONE_OBJECT)
        .when(F.size("bad_columns") > 0, BAD_VALUE)
        .otherwise(LOADED)
    )
    return stage3.select(
        *id_cols, status.alias("load_status"), *[f.name for f in fields], "bad_columns"
    )


def event_paths(paths_table: DataFrame) -> list[str]:
    """The ordered JSON path list (a fixed, small table of one row per column)."""
    rows = paths_table.orderBy("position").collect()
    positions = [int(r["position"]) for r in rows]
    if positions != list(range(1, len(positions) + 1)):
        raise LoadError(f"path positions are not 1..n: {positions}")
    return [r["path"] for r in rows]


def song_paths() -> list[str]:
    """Song files match top-level keys to the column names exactly."""
    return [f"$['{c}']" for c in STAGING_SONGS.columns]


@dataclass
class Parsed:
    """Parsed items of one delivery, split into loadable rows and quarantined items."""

    rows: DataFrame
    spec: TableSpec
    id_cols: list[str]

    @property
    def valid(self) -> DataFrame:
        """Loadable rows: the declared columns, then the item ids."""
        return self.rows.where(F.col("load_status") == LOADED).select(*self.spec.columns, *self.id_cols)

    @property
    def quarantine(self) -> DataFrame:
        """Items that cannot load, with their reason; blank items are not kept."""
        bad = self.rows.where(F.col("load_status").isin(NOT_ONE_OBJECT, BAD_VALUE))
        return bad.select(
            *self.id_cols,
            F.col("load_status").alias("reason"),
            F.coalesce(F.col("bad_columns"), F.array().cast("array<string>")).alias(
                "bad_columns"
            ),
        )

    def status_counts(self) -> DataFrame:
        return self.rows.groupBy("load_status").agg(F.count(F.lit(1)).alias("items"))


#: A task parses this many lines in about a second; where no task has more, moving lines would not pay.
_FEW_LINES = 10_000


def _dealt(lines: DataFrame) -> DataFrame:
    """``lines``, dealt anew by path and line number where the stored files leave most of them to a few tasks.

    Parsing a line takes far longer than moving it.  A delivery in one file, or the lines of a few log files
    among many, would otherwise be parsed by one task, however many cores there are.
    """
    per_task = lines.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    most, total = per_task.agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    uneven = most > _FEW_LINES and most * lines.sparkSession.sparkContext.defaultParallelism > 2 * total
    return lines.repartition("path", "line") if uneven else lines


def parse_event_lines(lines: DataFrame, paths: list[str]) -> Parsed:
    """Event-log lines (path, line, value) through the ordered path list."""
    rows = parse_items(_dealt(lines), "value", STAGING_EVENTS, paths, ["path", "line"])
    return Parsed(rows, STAGING_EVENTS, ["path", "line"])


def parse_song_files(docs: DataFrame) -> Parsed:
    """Song files (path, body), one JSON object per file, keys matched by name."""
    rows = parse_items(docs, "body", STAGING_SONGS, song_paths(), ["path"])
    return Parsed(rows, STAGING_SONGS, ["path"])


def ensure_all_loadable(parsed: Parsed, what: str) -> None:
    """Strict mode: raise, before anything is written, if any item cannot load."""
    bad = parsed.rows.where(F.col("load_status").isin(NOT_ONE_OBJECT, BAD_VALUE)).limit(1).count()
    if bad:
        raise LoadError(f"{what}: some items cannot load; nothing was written")


# -- raw files below a prefix ------------------------------------------------

def scan_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Every line of every file below ``prefix`` (nested folders included).

    Returns (path, line, value) with 1-based line numbers.  Each file is read
    whole, so line numbers are exact; event-log files are small daily parts.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(prefix, wholetext=True)
    parts = files.select(
        F.input_file_name().alias("path"), F.split(F.col("value"), "\n").alias("_parts")
    )
    lines = parts.select(
        "path", F.size("_parts").alias("_n"), F.posexplode("_parts").alias("_i", "value")
    )
    # A final newline ends the last line rather than starting an empty one.
    trailing = (F.col("_i") == F.col("_n") - 1) & (F.col("value") == "")
    return lines.where(~trailing).select(
        "path",
        (F.col("_i") + 1).cast("long").alias("line"),
        F.regexp_replace("value", "\r$", "").alias("value"),
    )


def scan_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file below ``prefix`` as one row: (path, body)."""
    files = spark.read.option("recursiveFileLookup", "true").text(prefix, wholetext=True)
    return files.select(F.input_file_name().alias("path"), F.col("value").alias("body"))
