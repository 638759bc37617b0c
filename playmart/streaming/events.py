"""Structured Streaming versions of the warehouse's event processing.

Event time is the instant of ``ts`` (epoch milliseconds) as a ``TIMESTAMP``
(watermarks require it); results are reported as ``TIMESTAMP_NTZ`` wall clock
in UTC, so nothing depends on the session time zone.  Every query keeps a
checkpoint, and every sink write is idempotent per micro-batch id (a batch
replayed after a failure overwrites its own output), so a restart neither
loses nor repeats rows.

Aggregations that must end in a final answer run in update mode and write a
changelog (one folder per micro-batch); the final result is the latest
version of each key.  The watermark bounds the state of windowed queries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playmart.functions import timeparts as tp
from playmart.operators import star
from playmart.operators.keys import first_per_key
from playmart.operators.sequence import with_carried
from playmart.plans.warehouse import Warehouse
from playmart.schemas import EVENT_COLUMNS, SONGPLAYS, STAGING_EVENTS
from playmart.session import path_exists
from playmart.sources import jsonload as jl

LATENESS = "3 days"
SESSION_GAP_MS = 1_800_000


def event_time() -> Column:
    return F.timestamp_millis(F.col("ts"))


def instant_to_wall(ts: Column) -> Column:
    """A ``TIMESTAMP`` instant as ``TIMESTAMP_NTZ`` UTC wall clock, zone-independent."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), tp.epoch())


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming exactly one table's file or folder; the file source needs a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def event_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The event log as a stream, in stored order."""
    reader = spark.readStream.schema(STAGING_EVENTS.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_glob(data_dir, "listen_log")).select(*EVENT_COLUMNS)


def line_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Raw event-log lines (path, line, value) as a stream."""
    reader = spark.readStream.schema("path string, line bigint, value string")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_glob(data_dir, "log_lines"))


def landing_line_stream(spark: SparkSession, prefix: str, max_files: int = 100) -> DataFrame:
    """Raw event-log files landing below ``prefix`` as (path, line, value), oldest first."""
    files = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
        .text(prefix, wholetext=True)
    )
    parts = files.select(
        F.input_file_name().alias("path"), F.split(F.col("value"), "\n").alias("_p")
    )
    lines = parts.select(
        "path", F.size("_p").alias("_n"), F.posexplode("_p").alias("_i", "value")
    )
    trailing = (F.col("_i") == F.col("_n") - 1) & (F.col("value") == "")
    return lines.where(~trailing).select(
        "path", (F.col("_i") + 1).cast("long").alias("line"), "value"
    )


# -- sinks ------------------------------------------------------------------------

class Changelog:
    """Per-micro-batch output folders; the final result is each key's latest row.

    Every ``merge_every`` batches the latest rows so far are written as one
    merged table.  Reading takes the newest merged table and the batches after
    it, so its cost follows the number of keys, not the age of the stream.
    """

    def __init__(self, folder: str, key: Sequence[str], values: Sequence[str], merge_every: int = 50):
        self.folder, self.key, self.values = folder.rstrip("/"), list(key), list(values)
        self.merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/batches/batch_id={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            merged = self._latest(df.sparkSession, batch_id)
            merged.write.mode("overwrite").parquet(f"{self.folder}/merged/batch_id={batch_id}")

    def _unmerged(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest merged rows (of a batch ahead of ``before``) and all later changes."""
        changes = spark.read.parquet(f"{self.folder}/batches")
        if not path_exists(spark, f"{self.folder}/merged"):
            return changes
        merged = spark.read.parquet(f"{self.folder}/merged")
        if before is not None:
            merged = merged.where(F.col("batch_id") < before)
        last = merged.agg(F.max("batch_id")).first()[0]
        if last is None:
            return changes
        return changes.where(F.col("batch_id") > last).unionByName(merged.where(F.col("batch_id") == last))

    def _latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return first_per_key(self._unmerged(spark, before), self.key, [-F.col("batch_id")], self.values)

    def latest(self, spark: SparkSession) -> DataFrame:
        return self._latest(spark)


def run_until_caught_up(
    df: DataFrame, mode: str, on_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything available now, then stop; the checkpoint allows a later resume."""
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- windowed counts ----------------------------------------------------------------

def plays_per_minute(events: DataFrame, folder: str) -> Callable[[SparkSession], DataFrame]:
    """Events and plays per one-minute event-time window; rows up to 3 days late count."""
    play = (F.col("page") == "NextSong") & F.col("userId").isNotNull()
    counts = (
        events.withColumn("et", event_time())
        .withWatermark("et", LATENESS)
        .groupBy(F.window("et", "1 minute"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum(play.cast("long")).alias("plays"))
        .select(instant_to_wall(F.col("window.start")).alias("window_start"), "events", "plays")
    )
    log = Changelog(f"{folder}/changelog", ["window_start"], ["events", "plays"])
    run_until_caught_up(counts, "update", log.write, f"{folder}/checkpoint")
    return log.latest


def active_users_sliding(events: DataFrame, folder: str) -> Callable[[SparkSession], DataFrame]:
    """Distinct listeners and plays per one-hour window sliding every 15 minutes.

    Exact distinct counts are not a streaming aggregate, so the stream keeps
    one row per (window, listener); the final count is taken over the
    changelog's latest rows.
    """
    per_user = (
        events.where(F.col("userId").isNotNull())
        .withColumn("et", event_time())
        .withWatermark("et", LATENESS)
        .groupBy(F.window("et", "1 hour", "15 minutes"), "userId")
        .agg(F.sum((F.col("page") == "NextSong").cast("long")).alias("plays"))
        .select(instant_to_wall(F.col("window.start")).alias("window_start"), "userId", "plays")
    )
    log = Changelog(f"{folder}/changelog", ["window_start", "userId"], ["plays"])
    run_until_caught_up(per_user, "update", log.write, f"{folder}/checkpoint")

    def final(spark: SparkSession) -> DataFrame:
        latest = log.latest(spark)
        return latest.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("active_users"), F.sum("plays").cast("long").alias("plays")
        )

    return final


def running_top_songs(events: DataFrame, folder: str, k: int = 10):
    """Play counts per (song, artist) maintained over the whole stream; top k at read time."""
    counts = (
        events.where(star.is_play())
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    log = Changelog(f"{folder}/changelog", ["song", "artist"], ["plays"])
    run_until_caught_up(counts, "update", log.write, f"{folder}/checkpoint")

    def final(spark: SparkSession) -> DataFrame:
        latest = log.latest(spark)
        order = [F.col("plays").desc(), F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last()]
        top = latest.orderBy(*order).limit(k)
        return top.select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "song",
            "artist",
            "plays",
        )

    return final


# -- row-level streams ----------------------------------------------------------------

def dedupe_events(events: DataFrame, folder: str) -> Callable[[SparkSession], DataFrame]:
    """Each distinct event once, however late its copies arrive.

    Per micro-batch: copies inside the batch are dropped with an ordinary
    de-duplication, which reduces them map-side, so a hot group of copies never
    reaches one task whole; then the batch's events are anti-joined (NULLs
    equal) with the events already emitted for the same event days.  Copies
    share their event time, so only those days' partitions of the output are
    read.  Output is stored per (event day, batch id) and a replayed batch
    overwrites only its own partitions.
    """
    spark = events.sparkSession
    rows_path = f"{folder}/rows"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.select(*EVENT_COLUMNS).dropDuplicates().withColumn(
            "day", tp.ms_to_date("ts")
        )
        new = firsts
        if path_exists(spark, rows_path):
            # The batch's few days as literals: only their partitions are read.
            days = [r["day"] for r in firsts.select("day").distinct().collect()]
            stored = spark.read.schema(firsts.schema.add("batch_id", "long")).parquet(rows_path)
            earlier = stored.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
            cond = [firsts[c].eqNullSafe(earlier[c]) for c in EVENT_COLUMNS + ["day"]]
            new = firsts.join(earlier, cond, "left_anti")
        (
            new.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(rows_path)
        )

    run_until_caught_up(events, "append", on_batch, f"{folder}/checkpoint")
    return lambda s: s.read.parquet(rows_path).select(*EVENT_COLUMNS)


def songplays_stream(events: DataFrame, catalog: DataFrame, folder: str, wh: Warehouse):
    """Plays matched to the static catalog and appended to the warehouse's fact table.

    Each micro-batch's facts get dense ids continuing after the highest stored
    one.  ``folder`` holds the stream's checkpoint; a restart with the same
    folder and warehouse neither loses nor repeats facts.  While it runs, the
    stream must be the only one to add facts.
    """
    following: list[int] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The stored ids are looked up once a run, and again after a replayed batch.
        first = following.pop() if following else wh.max_id() + 1
        added = wh.append_once(SONGPLAYS, lambda: star.songplays(batch, catalog, first), f"{folder}/facts/batch_id={batch_id}")
        if added is not None:
            following.append(first + added)

    run_until_caught_up(events.where(star.is_play()), "append", on_batch, f"{folder}/checkpoint")
    return lambda _: wh.table(SONGPLAYS.name)


def raw_log_ingest(lines: DataFrame, paths: list[str], folder: str, wh: Warehouse):
    """Parse and validate landing lines per micro-batch: staging rows and a quarantine.

    Valid rows are appended to the warehouse's ``staging_events``.  ``folder``
    keeps them with their path and line, next to the quarantine.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = jl.parse_event_lines(batch, paths)
        rows = parsed.rows.checkpoint(eager=True)
        parsed = jl.Parsed(rows, parsed.spec, parsed.id_cols)
        for kind, found in (("staging", parsed.valid), ("quarantine", parsed.quarantine)):
            found.write.mode("overwrite").parquet(f"{folder}/{kind}/batch_id={batch_id}")
        wh.append_once(STAGING_EVENTS, lambda: parsed.valid, f"{folder}/appended/batch_id={batch_id}")

    run_until_caught_up(lines, "append", on_batch, f"{folder}/checkpoint")
    cols = EVENT_COLUMNS + ["path", "line"]
    return lambda spark: spark.read.parquet(f"{folder}/staging").select(*cols)


# -- listening sessions (custom stateful operator) -----------------------------------

SESSION_OUT = "user_id int, start_ms long, last_ms long, plays long, deleted boolean"
SESSION_STATE = "starts array<long>, lasts array<long>, plays array<long>"


def _merge_sessions(intervals: list[tuple[int, int, int, bool]]) -> list[list]:
    """Merge (start, last play, plays, touched) sessions whose 30-minute coverage overlaps.

    A merged session is touched when any of its parts is.
    """
    merged: list[list] = []
    for s, last, n, touched in sorted(intervals):
        if merged and s < merged[-1][1] + SESSION_GAP_MS:
            merged[-1][1] = max(merged[-1][1], last)
            merged[-1][2] += n
            merged[-1][3] = merged[-1][3] or touched
        else:
            merged.append([s, last, n, touched])
    return merged


def _sessions_of(moments: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """The (start, last play, plays, touched) sessions of plays at ``moments``."""
    ts = np.sort(moments)
    opens = np.flatnonzero(np.diff(ts, prepend=ts[:1] - SESSION_GAP_MS) >= SESSION_GAP_MS)
    ends = np.append(opens[1:], len(ts))
    return [(s, last, n, True) for s, last, n in zip(ts[opens].tolist(), ts[ends[: len(opens)] - 1].tolist(), (ends[: len(opens)] - opens).tolist())]


def _sessionize(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    user = int(key[0])
    if state.hasTimedOut:
        state.remove()
        return
    old: list[tuple[int, int, int, bool]] = []
    if state.exists:
        starts, lasts, plays = state.get
        old = [(s, last, n, False) for s, last, n in zip(starts, lasts, plays)]
    # Plays arrive in Arrow-sized chunks; each chunk is merged into the sessions
    # right away, so memory follows the number of sessions, not of plays.
    merged = _merge_sessions(old)
    for chunk in batches:
        merged = _merge_sessions([tuple(m) for m in merged] + _sessions_of(chunk["ts"].to_numpy("int64")))
    live_starts = {m[0] for m in merged}
    rows = [(user, s, last, n, False) for s, last, n, touched in merged if touched]
    rows += [(user, s, last, n, True) for s, last, n, _ in old if s not in live_starts]
    # No play behind the watermark arrives any more, so sessions that ended there are final.
    watermark = state.getCurrentWatermarkMs()
    open_ = [m for m in merged if m[1] + SESSION_GAP_MS > watermark]
    if open_:
        state.update(tuple([m[i] for m in open_] for i in range(3)))
        state.setTimeoutTimestamp(max(m[1] for m in open_) + SESSION_GAP_MS)
    elif state.exists:
        state.remove()
    yield pd.DataFrame(rows, columns=["user_id", "start_ms", "last_ms", "plays", "deleted"])


def session_windows(events: DataFrame, folder: str):
    """Listening sessions per listener, closed after 30 minutes without a play.

    Spark's session windows cannot run in update mode, so sessions are kept
    by a grouped stateful operator: it merges each listener's new plays into
    the open sessions, emits every changed session, and emits a retraction
    for a session absorbed into an earlier-starting one.  A session leaves the
    state once the watermark passes its end.
    """
    plays = (
        events.where(star.is_play())
        .select("userId", "ts")
        .withColumn("et", event_time())
        .withWatermark("et", LATENESS)
    )
    out = plays.groupBy("userId").applyInPandasWithState(
        _sessionize, SESSION_OUT, SESSION_STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    log = Changelog(f"{folder}/changelog", ["user_id", "start_ms"], ["last_ms", "plays", "deleted"])
    run_until_caught_up(out, "update", log.write, f"{folder}/checkpoint")

    def final(spark: SparkSession) -> DataFrame:
        latest = log.latest(spark)
        return latest.where(~F.col("deleted")).select(
            "user_id",
            tp.ms_to_ts("start_ms").alias("session_start"),
            tp.ms_to_ts(F.col("last_ms") + SESSION_GAP_MS).alias("session_end"),
            "plays",
        )

    return final


# -- adverts followed by a visit to the upgrade page -------------------------------------

ADVERT_WINDOW_MS = 3_600_000


def _next_visits(moments: DataFrame) -> DataFrame:
    """Adverts among ``moments`` (userId, ts, is_visit) with the listener's next visit within the hour, if any."""
    # Backwards in time, the next visit is the last one seen; at equal times the advert comes first, so that visit does not count.
    back = moments.select("userId", "ts", (-F.col("ts")).alias("back"), "is_visit", F.when(F.col("is_visit"), F.col("ts")).alias("visit"))
    seen = with_carried(back, ["userId"], ["back", "is_visit"], "visit", "next_visit", F.ceil(F.col("back") / tp.MS_PER_DAY))
    soon = F.when(F.col("next_visit") <= F.col("ts") + ADVERT_WINDOW_MS, F.col("next_visit"))
    return seen.where(~F.col("is_visit")).select("userId", "ts", soon.alias("upgrade_ms"))


def advert_upgrades(events: DataFrame, folder: str):
    """Adverts played to free listeners, with the listener's first visit to the upgrade page in the hour after.

    Adverts and visits are kept by day.  A micro-batch looks again at the adverts
    of its own listeners, from the day before its rows on, and stores what it finds
    as the latest answer for each.  So a visit counts however late it or the advert
    arrives, and a batch costs no more than its listeners' rows of a few days.
    """
    moment = F.col("userId").isNotNull() & F.col("ts").isNotNull() & (((F.col("page") == "Roll Advert") & (F.col("level") == "free")) | (F.col("page") == "Upgrade"))
    kept, schema = f"{folder}/moments", "userId int, ts long, is_visit boolean, day date, batch_id long"
    log = Changelog(f"{folder}/changelog", ["userId", "ts"], ["upgrade_ms"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("userId", "ts", (F.col("page") == "Upgrade").alias("is_visit")).distinct()
        placed = new.select("*", tp.ms_to_date("ts").alias("day"), F.lit(batch_id).cast("long").alias("batch_id"))
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(kept)
        stored = spark.read.schema(schema).parquet(kept).where(F.col("batch_id") <= batch_id)
        own = stored.where(F.col("batch_id") == batch_id)
        # The batch's few days as literals: only their folders and those next to them are read.
        days = {r["day"] + dt.timedelta(days=n) for r in own.select("day").distinct().collect() for n in (-1, 0, 1)}
        near = stored.where(F.col("day").isin(sorted(days))).join(own.select("userId").distinct(), "userId", "left_semi")
        # Later visits of the last day's adverts are in the day after; those of the day after itself may lie beyond.
        answered = _next_visits(near.select("userId", "ts", "is_visit").distinct())
        last = {d for d in days if d + dt.timedelta(days=1) in days}
        log.write(answered.where(tp.ms_to_date("ts").isin(sorted(last))), batch_id)

    run_until_caught_up(events.where(moment), "append", on_batch, f"{folder}/checkpoint")
    return lambda spark: log.latest(spark).select(
        F.col("userId").alias("user_id"), tp.ms_to_ts("ts").alias("advert_at"), tp.ms_to_ts("upgrade_ms").alias("upgrade_at")
    )


# -- reference SQL (DuckDB): the batch results each stream must end with ----------

STREAM_PLAYS_PER_MINUTE_SQL = """
SELECT make_timestamp((ts // 60000) * 60000000) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong' AND userId IS NOT NULL) AS plays
FROM listen_log GROUP BY 1
"""

STREAM_SESSION_WINDOWS_SQL = """
WITH p AS (SELECT userId, ts FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL),
g AS (SELECT userId, ts,
        CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
               OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) >= 1800000
             THEN 1 ELSE 0 END AS s FROM p),
n AS (SELECT userId, ts, sum(s) OVER (PARTITION BY userId ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM g)
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp((max(ts) + 1800000) * 1000) AS session_end, count(*) AS plays
FROM n GROUP BY userId, sno
"""

STREAM_DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM listen_log"

STREAM_ACTIVE_USERS_SLIDING_SQL = """
WITH r AS (SELECT userId, page, (ts // 900000) * 900000 AS q FROM listen_log
           WHERE userId IS NOT NULL),
w AS (SELECT userId, page, q - k * 900000 AS ws FROM r, range(4) t(k))
SELECT make_timestamp(ws * 1000) AS window_start, count(DISTINCT userId) AS active_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM w GROUP BY 1
"""

STREAM_RUNNING_TOP_SONGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song NULLS LAST, artist NULLS LAST) AS INTEGER)
         AS rank, song, artist, plays
FROM (SELECT song, artist, count(*) AS plays FROM listen_log
      WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY 1, 2
      ORDER BY plays DESC, song NULLS LAST, artist NULLS LAST LIMIT 10)
"""

STREAM_ADVERT_UPGRADES_SQL = """
WITH adverts AS (SELECT DISTINCT userId, ts FROM listen_log WHERE page = 'Roll Advert' AND level = 'free' AND userId IS NOT NULL)
SELECT userId AS user_id, epoch_ms(a.ts) AS advert_at, epoch_ms((
    SELECT min(v.ts) FROM listen_log v WHERE v.page = 'Upgrade' AND v.userId = a.userId AND v.ts > a.ts AND v.ts <= a.ts + 3600000
)) AS upgrade_at
FROM adverts a
"""
