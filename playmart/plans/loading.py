"""Staging loads from raw deliveries, their quarantine, and load-side checks.

A load parses its delivery once into a written table of parsed items (under
the warehouse folder), then appends the loadable rows to staging and the
rejected items to the quarantine from that table.  A strict load checks the
whole delivery first and writes nothing when any item cannot load.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import timeparts as tp
from playmart.operators.keys import COMPRESSION
from playmart.plans import reports
from playmart.plans.star_view import StarView
from playmart.plans.warehouse import Warehouse
from playmart.session import path_exists
from playmart.sources import jsonload as jl
from playmart.schemas import STAGING_SONGS, TableSpec

FILE_DATE = r"(\d{4}-\d{2}-\d{2})[^/]*$"


@dataclass
class LoadOutcome:
    parsed: jl.Parsed

    @property
    def valid(self) -> DataFrame:
        return self.parsed.valid

    @property
    def quarantine(self) -> DataFrame:
        return self.parsed.quarantine

    def counts(self, table_name: str) -> DataFrame:
        """(table_name, rows_loaded, rows_quarantined) of this load."""
        s = F.col("load_status")
        return self.parsed.rows.agg(
            F.count_if(s == jl.LOADED).alias("rows_loaded"),
            F.count_if(s.isin(jl.NOT_ONE_OBJECT, jl.BAD_VALUE)).alias("rows_quarantined"),
        ).select(F.lit(table_name).alias("table_name"), "rows_loaded", "rows_quarantined")


def _materialize(wh: Warehouse, parsed: jl.Parsed, name: str) -> jl.Parsed:
    """Write the parsed items once; later reads (staging, quarantine) use the written copy."""
    folder = f"{wh.location}/_parsed/{name}"
    parsed.rows.write.option("compression", COMPRESSION).parquet(folder)
    return jl.Parsed(wh.spark.read.parquet(folder), parsed.spec, parsed.id_cols)


def _load(wh: Warehouse, parsed: jl.Parsed, strict: bool, label: str) -> LoadOutcome:
    """Append what can load and quarantine the rest, from one written copy of the parsed items.

    The quarantine entries are written last, in a folder named after the delivery: where it is there, the load is complete.
    """
    if strict:
        jl.ensure_all_loadable(parsed, label)
    delivery = uuid.uuid4().hex[:12]
    stored = _materialize(wh, parsed, f"{parsed.spec.name}/{delivery}")
    wh.append(stored.spec, stored.valid)
    stored.quarantine.write.parquet(f"{wh.location}/{QUARANTINE}/{stored.spec.name}/delivery={delivery}")
    return LoadOutcome(stored)


# -- deliveries of log files: what they brought, and what was taken back ---------

QUARANTINE = "quarantine"
_WITHDRAWN = "path string, delivery string, table_name string"


def _withdrawals(wh: Warehouse, table_name: str) -> DataFrame:
    folder = f"{wh.location}/_withdrawn"
    noted = wh.spark.read.schema(_WITHDRAWN).parquet(folder) if path_exists(wh.spark, folder) else wh.spark.createDataFrame([], _WITHDRAWN)
    return noted.where(F.col("table_name") == table_name).select("path", "delivery").distinct()


def delivered_events(wh: Warehouse, path: str, table_name: str) -> DataFrame:
    """The events that complete loads of the log file ``path`` brought, but for those already withdrawn from a table."""
    spark, spec = wh.spark, schemas.STAGING_EVENTS
    folder = f"{wh.location}/_parsed/{spec.name}"
    fields = f"path string, load_status string, {spec.ddl().replace(' NOT NULL', '')}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], spec.schema)
    copies = spark.read.schema(fields).option("recursiveFileLookup", "true").parquet(folder)
    rows = copies.where(F.col("path") == path).withColumn("delivery", F.regexp_extract(F.col("_metadata.file_path"), "/([0-9a-f]{12})/[^/]*$", 1))
    left = rows.join(_withdrawals(wh, table_name), ["path", "delivery"], "left_anti")
    # A file is delivered a few times at most.
    loads = [r["delivery"] for r in left.select("delivery").distinct().collect()]
    complete = [d for d in loads if path_exists(spark, f"{wh.location}/{QUARANTINE}/{spec.name}/delivery={d}/_SUCCESS")]
    return left.where(F.col("delivery").isin(complete) & (F.col("load_status") == jl.LOADED)).select("delivery", *spec.columns)


def note_withdrawal(wh: Warehouse, path: str, table_name: str) -> None:
    """Note that a table no longer has the rows that the log file ``path`` brought so far."""
    loads = wh.spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.location}/_parsed/{schemas.STAGING_EVENTS.name}").where(F.col("path") == path)
    delivery = F.regexp_extract(F.col("_metadata.file_path"), "/([0-9a-f]{12})/[^/]*$", 1)
    loads.select("path", delivery.alias("delivery"), F.lit(table_name).alias("table_name")).distinct().write.mode("append").parquet(f"{wh.location}/_withdrawn")


def quarantined_lines(wh: Warehouse) -> DataFrame:
    """Event-log lines that could not load, without those of withdrawn files."""
    entries = wh.spark.read.parquet(f"{wh.location}/{QUARANTINE}/{schemas.STAGING_EVENTS.name}")
    return entries.join(_withdrawals(wh, QUARANTINE), ["path", "delivery"], "left_anti").drop("delivery")


def load_event_logs(
    wh: Warehouse, lines: DataFrame, paths_table: DataFrame, strict: bool = False
) -> LoadOutcome:
    """Append the loadable event-log lines to staging_events; quarantine the rest."""
    parsed = jl.parse_event_lines(lines, jl.event_paths(paths_table))
    return _load(wh, parsed, strict, "event-logs")


def load_song_files(wh: Warehouse, docs: DataFrame, strict: bool = False) -> LoadOutcome:
    """Append the loadable song files to staging_songs; quarantine the rest."""
    return _load(wh, jl.parse_song_files(docs), strict, "song-files")


def load_staging(
    wh: Warehouse, lines: DataFrame, paths_table: DataFrame, docs: DataFrame
) -> DataFrame:
    """Both raw sources into staging; rows loaded and quarantined per table."""
    events = load_event_logs(wh, lines, paths_table)
    songs = load_song_files(wh, docs)
    return events.counts("staging_events").unionByName(songs.counts("staging_songs"))


@dataclass
class EtlRun:
    row_counts: DataFrame
    songs_without_id: DataFrame
    reports: dict[str, DataFrame]


def run_etl(wh: Warehouse, lines: DataFrame, paths_table: DataFrame, docs: DataFrame) -> EtlRun:
    """Raw files to staging, the star, the seven counts and the three reports.

    Catalog rows without a song id stay in staging but are left out of the
    songs dimension (its key cannot be NULL); they are returned for review.
    """
    load_event_logs(wh, lines, paths_table)
    load_song_files(wh, docs)
    staged = wh.table("staging_songs")
    wh.build_star(songs_from=staged.where(F.col("song_id").isNotNull()))
    sp, songs, artists = wh.table("songplays"), wh.table("songs"), wh.table("artists")
    out = {
        "most_played_songs": reports.most_played_songs(sp, songs, artists),
        "peak_usage_hours": reports.peak_usage_hours(sp, wh.table("time")),
        "user_demographics": reports.user_demographics(sp, wh.table("users")),
    }
    for name, df in out.items():
        df.write.mode("overwrite").parquet(f"{wh.location}/reports/{name}")
    left_out = f"{wh.location}/reports/songs_without_id"
    staged.where(F.col("song_id").isNull()).write.mode("overwrite").parquet(left_out)
    return EtlRun(wh.row_counts(), wh.spark.read.parquet(left_out), out)


# -- load-side checks --------------------------------------------------------

def column_report(
    items: DataFrame, text_col: str, spec: TableSpec, paths: list[str], unknown_row: bool
) -> DataFrame:
    """Per declared column: items carrying its key and items whose value does not fit.

    Only non-blank items that are exactly one valid JSON object are counted.  With
    ``unknown_row``, one more row counts items holding any other top-level key.
    """
    text = F.col(text_col)
    ok = items.where(~jl.is_blank(text) & jl.is_valid_object(text))
    keys = F.json_object_keys(text)
    raw = jl._extract(text, spec, paths)
    aggs = []
    for i, (field, path, r) in enumerate(zip(spec.schema.fields, paths, raw)):
        key = jl.top_level_key(path)
        present = F.array_contains(keys, key) if key is not None else r.isNotNull()
        _, bad = jl.convert(r, field.dataType)
        aggs += [F.count_if(present).alias(f"p{i}"), F.count_if(bad).alias(f"b{i}")]
    names = spec.columns
    if unknown_row:
        aggs.append(F.count_if(F.exists(keys, lambda k: ~k.isin(*names))).alias("pu"))
    totals = ok.agg(*aggs)
    entries = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"p{i}").alias("present"),
                 F.col(f"b{i}").alias("bad_values"))
        for i, n in enumerate(names)
    ]
    if unknown_row:
        entries.append(
            F.struct(F.lit("_unknown_keys").alias("column_name"), F.col("pu").alias("present"),
                     F.lit(0).cast("long").alias("bad_values"))
        )
    return totals.select(F.inline(F.array(*entries)))


def validate_event_schema(lines: DataFrame, paths_table: DataFrame) -> DataFrame:
    paths = jl.event_paths(paths_table)
    return column_report(lines, "value", schemas.STAGING_EVENTS, paths, unknown_row=False)


def validate_song_schema(docs: DataFrame) -> DataFrame:
    return column_report(docs, "body", STAGING_SONGS, jl.song_paths(), unknown_row=True)


def quarantine_summary(lines: DataFrame, paths_table: DataFrame, docs: DataFrame) -> DataFrame:
    """Items per source and status (blank, not_one_object, bad_value, loaded)."""
    ev = jl.parse_event_lines(lines, jl.event_paths(paths_table)).status_counts()
    so = jl.parse_song_files(docs).status_counts()
    return (
        ev.select(F.lit("log_lines").alias("source"), F.col("load_status").alias("reason"), "items")
        .unionByName(
            so.select(F.lit("song_docs").alias("source"), F.col("load_status").alias("reason"), "items")
        )
        .where(F.col("items") > 0)
    )


def late_arrivals(valid_events: DataFrame) -> DataFrame:
    """Per delivered file date: valid lines, lines whose event day is earlier, and how late."""
    fd = F.to_date(F.regexp_extract("path", FILE_DATE, 1))
    ed = tp.ms_to_date("ts")
    lag_days = F.datediff(fd, ed)
    return (
        valid_events.select(fd.alias("file_date"), ed.alias("_ed"), lag_days.alias("_late"))
        .groupBy("file_date")
        .agg(
            F.count(F.lit(1)).alias("valid_lines"),
            F.count_if(F.col("_ed") < F.col("file_date")).alias("late_lines"),
            F.coalesce(F.max(F.when(F.col("_late") > 0, F.col("_late"))), F.lit(0))
            .cast("int")
            .alias("max_days_late"),
        )
    )


def lost_session_events(events: DataFrame) -> DataFrame:
    """Sessions with gaps in the numbering of their events: events held and lost, gaps and the first lost position.

    Positions count from 0.  Each one held also marks the position after it, so a
    run of held positions begins where there is no such mark, and ends at a mark
    without an event.  A session's rows are never sorted or brought together.
    """
    held = events.where(F.col("itemInSession") >= 0).select(F.col("sessionId").alias("session_id"), F.col("itemInSession").cast("long").alias("at")).where("session_id is not null")
    marks = F.array(F.struct(F.col("at").alias("at"), F.lit(1).alias("mark")), F.struct((F.col("at") + 1).alias("at"), F.lit(2).alias("mark")))
    positions = held.select("session_id", F.inline(marks)).groupBy("session_id", "at").agg(F.bit_or("mark").alias("mark"))
    here, after = F.col("mark") != 2, F.col("mark") == 2
    sessions = positions.groupBy("session_id").agg(
        F.count_if(here).alias("held_events"),
        (F.max(F.when(here, F.col("at"))) + 1 - F.count_if(here)).alias("lost_events"),
        F.count_if((F.col("mark") == 1) & (F.col("at") > 0)).alias("gaps"),
        F.when(F.min(F.when(here, F.col("at"))) > 0, 0).otherwise(F.min(F.when(after, F.col("at")))).cast("long").alias("first_lost"),
    )
    return sessions.where("lost_events > 0")


def reconcile_source(
    wh: Warehouse, lines: DataFrame, paths_table: DataFrame, docs: DataFrame
) -> DataFrame:
    """Stored tables against rows derived again from the raw files, ids ignored.

    Both sides are multisets: ``missing_rows`` counts derived rows absent from
    the store, ``extra_rows`` stored rows absent from the derivation.  The raw
    files are parsed once, and each table is compared in one aggregation that
    nets the copies of every distinct row.
    """
    events = _materialize(wh, jl.parse_event_lines(lines, jl.event_paths(paths_table)), f"reconcile-events/{uuid.uuid4().hex[:12]}").valid
    songs_in = _materialize(wh, jl.parse_song_files(docs), f"reconcile-songs/{uuid.uuid4().hex[:12]}").valid
    events = events.select(*schemas.EVENT_COLUMNS)
    songs_in = songs_in.select(*schemas.SONG_COLUMNS)
    view = StarView(events, songs_in)
    expected = {
        "staging_events": events,
        "staging_songs": songs_in,
        "songplays": view.songplays,
        "users": view.users,
        "songs": view.songs.where(F.col("song_id").isNotNull()),
        "artists": view.artists,
        "time": view.time,
    }
    parts = []
    for name, exp in expected.items():
        stored = wh.table(name).select(*exp.columns)
        both = exp.withColumn("_n", F.lit(1)).unionByName(stored.withColumn("_n", F.lit(-1)))
        net = both.groupBy(*exp.columns).agg(F.sum("_n").alias("_n"))
        count = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).cast("long")
        parts.append(
            net.agg(count(F.col("_n")).alias("missing_rows"), count(-F.col("_n")).alias("extra_rows")).select(
                F.lit(name).alias("table_name"), "missing_rows", "extra_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- reference SQL (DuckDB) over ``log_lines`` and ``song_docs`` ------------------
# The same conversion rules written with DuckDB's own JSON functions: an item is
# blank, not exactly one object, holds a value that does not fit, or loads.

_INT_BOUNDS = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _value_sql(col: str, dtype: str, doc: str) -> tuple[str, str, str]:
    """(typed value, does-not-fit flag, key present) of one column, in DuckDB SQL."""
    key = f"'$.\"{col}\"'"
    t = f"json_type({doc}, {key})"
    s = f"json_extract_string({doc}, {key})"
    nullish = f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND {s} = ''))"
    present = f"({t} IS NOT NULL)"
    if dtype == "string":
        return s, "false", present
    if dtype in _INT_BOUNDS:
        lo, hi = _INT_BOUNDS[dtype]
        d = f"TRY_CAST({s} AS DECIMAL(38, 9))"
        ok = (f"({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND {d} IS NOT NULL "
              f"AND {d} = floor({d}) AND {d} BETWEEN {lo} AND {hi})")
        sql_type = "INTEGER" if dtype == "int" else "BIGINT"
        return f"CASE WHEN {ok} THEN CAST({d} AS {sql_type}) END", f"(NOT {nullish} AND NOT {ok})", present
    dd = f"TRY_CAST({s} AS DOUBLE)"
    ok = f"({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({t} = 'VARCHAR' AND {dd} IS NOT NULL))"
    return f"CASE WHEN {ok} AND NOT {nullish} THEN {dd} END", f"(NOT {nullish} AND NOT {ok})", present


def _parsed_sql(spec: TableSpec, source: str, doc: str, ids: str) -> str:
    """A query of every item with its status, typed columns, unfit flags and key presence."""
    j = "j"  # the item's text when it is exactly one JSON object, else NULL
    cols, bads, pres = [], [], []
    for f in spec.schema.fields:
        v, b, p = _value_sql(f.name, f.dataType.simpleString(), j)
        cols.append(f"{v} AS \"{f.name}\"")
        bads.append(f"coalesce({b}, false) AS \"bad_{f.name}\"")
        pres.append(f"coalesce({p}, false) AS \"has_{f.name}\"")
    any_bad = " OR ".join(_value_sql(f.name, f.dataType.simpleString(), j)[1] for f in spec.schema.fields)
    names = ", ".join(f"'{c}'" for c in spec.columns)
    return f"""(
  SELECT {ids},
    CASE WHEN blank THEN 'blank' WHEN j IS NULL THEN 'not_one_object'
         WHEN {any_bad} THEN 'bad_value' ELSE 'loaded' END AS load_status,
    {", ".join(cols)},
    {", ".join(bads)},
    {", ".join(pres)},
    len(list_filter(json_keys(j), lambda k: k NOT IN ({names}))) > 0 AS has_unknown
  FROM (
    SELECT *, regexp_full_match(coalesce({doc}, ''), '\\s*') AS blank,
           CASE WHEN json_valid({doc}) THEN
             CASE WHEN json_type(CASE WHEN json_valid({doc}) THEN {doc} ELSE '0' END) = 'OBJECT'
                  THEN {doc} END END AS j
    FROM {source}
  )
)"""


_EV = _parsed_sql(schemas.STAGING_EVENTS, "log_lines", "value", "path, line")
_SO = _parsed_sql(STAGING_SONGS, "song_docs", "body", "path")
_EV_COLS = ", ".join(f'"{c}"' for c in schemas.EVENT_COLUMNS)
_SO_COLS = ", ".join(f'"{c}"' for c in STAGING_SONGS.columns)

LOAD_EVENT_LOGS_SQL = f"SELECT {_EV_COLS}, path, line FROM {_EV} WHERE load_status = 'loaded'"

STREAM_RAW_LOG_INGEST_SQL = LOAD_EVENT_LOGS_SQL

LOST_SESSION_EVENTS_SQL = f"""
WITH held AS (
    SELECT DISTINCT sessionId, CAST(itemInSession AS BIGINT) AS place
    FROM (SELECT sessionId, itemInSession FROM listen_log UNION ALL SELECT sessionId, itemInSession FROM {_EV} WHERE load_status = 'loaded')
    WHERE sessionId IS NOT NULL AND itemInSession >= 0
), steps AS (
    SELECT *, coalesce(lag(place) OVER (PARTITION BY sessionId ORDER BY place), -1) AS before FROM held
)
SELECT sessionId AS session_id, count(*) AS held_events, max(place) + 1 - count(*) AS lost_events,
    count_if(place > before + 1) AS gaps, min(before + 1) FILTER (place > before + 1) AS first_lost
FROM steps GROUP BY sessionId HAVING max(place) + 1 > count(*)
"""

LOAD_SONG_FILES_SQL = f"SELECT {_SO_COLS}, path FROM {_SO} WHERE load_status = 'loaded'"

LOAD_STAGING_SQL = f"""
SELECT 'staging_events' AS table_name, count(*) FILTER (WHERE load_status = 'loaded') AS rows_loaded,
       count(*) FILTER (WHERE load_status IN ('not_one_object', 'bad_value')) AS rows_quarantined
FROM {_EV}
UNION ALL
SELECT 'staging_songs', count(*) FILTER (WHERE load_status = 'loaded'),
       count(*) FILTER (WHERE load_status IN ('not_one_object', 'bad_value'))
FROM {_SO}
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT 'log_lines' AS source, load_status AS reason, count(*) AS items FROM {_EV} GROUP BY 2
UNION ALL SELECT 'song_docs', load_status, count(*) FROM {_SO} GROUP BY 2
"""

RESUME_AFTER_STOP_SQL = f"""
SELECT path, count(*) FILTER (WHERE load_status = 'loaded') AS loaded_rows,
       count(*) FILTER (WHERE load_status IN ('not_one_object', 'bad_value')) AS quarantined_lines
FROM {_EV} GROUP BY path
"""


def _column_report_sql(spec: TableSpec, parsed: str, unknown_row: bool) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"has_{c}\") AS present, "
        f"count(*) FILTER (WHERE \"bad_{c}\") AS bad_values FROM {parsed} "
        f"WHERE load_status IN ('bad_value', 'loaded')"
        for c in spec.columns
    ]
    if unknown_row:
        parts.append(
            f"SELECT '_unknown_keys', count(*) FILTER (WHERE has_unknown), CAST(0 AS BIGINT) "
            f"FROM {parsed} WHERE load_status IN ('bad_value', 'loaded')"
        )
    return "\nUNION ALL ".join(parts)


VALIDATE_EVENT_SCHEMA_SQL = _column_report_sql(schemas.STAGING_EVENTS, _EV, False)
VALIDATE_SONG_SCHEMA_SQL = _column_report_sql(STAGING_SONGS, _SO, True)

LATE_ARRIVALS_SQL = f"""
WITH v AS (
  SELECT CAST(regexp_extract(path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})[^/]*$', 1) AS DATE) AS file_date,
         CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
  FROM {_EV} WHERE load_status = 'loaded'
)
SELECT file_date, count(*) AS valid_lines,
       count(*) FILTER (WHERE event_date < file_date) AS late_lines,
       CAST(coalesce(max(file_date - event_date) FILTER (WHERE event_date < file_date), 0) AS INTEGER)
         AS max_days_late
FROM v GROUP BY 1
"""

_RAW_STAR = f"""
WITH se AS (SELECT {_EV_COLS} FROM {_EV} WHERE load_status = 'loaded'),
ss AS (SELECT {_SO_COLS} FROM {_SO} WHERE load_status = 'loaded'),
plays AS (SELECT * FROM se WHERE page = 'NextSong' AND userId IS NOT NULL),
sp AS (
  SELECT make_timestamp(CAST(trunc(p.ts / 1000) AS BIGINT) * 1000000) AS start_time
  FROM plays p JOIN ss s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
)"""

RUN_ETL_SQL = _RAW_STAR + """
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM se
UNION ALL SELECT 'staging_songs', count(*) FROM ss
UNION ALL SELECT 'songplays', count(*) FROM sp
UNION ALL SELECT 'users', count(*) FROM (
  SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays)
UNION ALL SELECT 'songs', count(*) FROM (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss WHERE song_id IS NOT NULL)
UNION ALL SELECT 'artists', count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM ss)
UNION ALL SELECT 'time', count(*) FROM sp
"""

RECONCILE_SOURCE_SQL = """
SELECT t AS table_name, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM (VALUES ('staging_events'), ('staging_songs'), ('songplays'), ('users'), ('songs'),
             ('artists'), ('time')) v(t)
"""

_ORDER_REST = ", ".join(
    f'"{c}" NULLS LAST' for c in schemas.EVENT_COLUMNS if c != "ts"
)

UPSERT_USERS_SQL = f"""
WITH delivered AS (SELECT {_EV_COLS}, 0 AS src FROM {_EV} WHERE load_status = 'loaded'),
stored AS (SELECT {_EV_COLS}, 1 AS src FROM listen_log),
p AS (SELECT * FROM (SELECT * FROM delivered UNION ALL SELECT * FROM stored)
      WHERE page = 'NextSong' AND userId IS NOT NULL)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp(ts * 1000) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, src, {_ORDER_REST}) AS rn
      FROM p)
WHERE rn = 1
"""

UPSERT_SONGS_SQL = f"""
WITH stored AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY
      (title IS NULL)::INT + (artist_id IS NULL)::INT + (year IS NULL)::INT + (duration IS NULL)::INT,
      title NULLS LAST, artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS rn
    FROM song_catalog) WHERE rn = 1),
delivered AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY path DESC) AS rn
    FROM {_SO} WHERE load_status = 'loaded' AND song_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM delivered
UNION ALL
SELECT * FROM stored WHERE song_id NOT IN (SELECT song_id FROM delivered)
"""

LOAD_JSON_PATHS_SQL = LOAD_EVENT_LOGS_SQL
LOAD_JSON_AUTO_SQL = LOAD_SONG_FILES_SQL
VALIDATE_SCHEMA_SQL = VALIDATE_EVENT_SCHEMA_SQL

# Fact rows (without ids) that a raw delivery adds to a warehouse built from
# ``listen_log`` and ``song_catalog``: delivered plays matched to the catalog
# enlarged by the delivered song files.
NEW_DELIVERY_FACT_ROWS_SQL = f"""
WITH se AS (SELECT {_EV_COLS} FROM {_EV} WHERE load_status = 'loaded'),
cat AS (SELECT {_SO_COLS} FROM song_catalog
        UNION ALL SELECT {_SO_COLS} FROM {_SO} WHERE load_status = 'loaded'),
plays AS (SELECT * FROM se WHERE page = 'NextSong' AND userId IS NOT NULL)
SELECT make_timestamp(CAST(trunc(p.ts / 1000) AS BIGINT) * 1000000) AS start_time,
       p.userId AS user_id, p.level, s.song_id, s.artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent
FROM plays p JOIN cat s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""

_BAD_LIST = ", ".join(
    f"CASE WHEN \"bad_{c}\" THEN '{c}' END" for c in schemas.EVENT_COLUMNS
)
_ONE_OBJECT = "load_status IN ('bad_value', 'loaded')"
_COERCED = ", ".join(
    f'CASE WHEN {_ONE_OBJECT} THEN "{c}" END AS "{c}"' for c in schemas.EVENT_COLUMNS
)

LOAD_COERCE_TYPES_SQL = f"""
SELECT path, line, load_status, {_COERCED},
       CASE WHEN {_ONE_OBJECT}
            THEN list_filter([{_BAD_LIST}], lambda x: x IS NOT NULL) END AS bad_columns
FROM {_EV}
"""
