"""Runnable jobs, one per named query: each takes ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet files named
``<table>.parquet``.  Jobs that store tables create a fresh warehouse below
the shared folder (``spark.checkpoint.dir``), so runs never collide.
Each job returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.operators import star
from playmart.plans import (
    blocks,
    catalog,
    churn,
    external_reports,
    fact_reports,
    habits,
    incremental,
    listening,
    loading,
    quality,
    recommend,
    reports,
    upkeep,
)
from playmart.plans.star_view import from_inputs
from playmart.plans.warehouse import Warehouse
from playmart.session import run_dir, ship_package
from playmart.sources import jsonload, tables
from playmart.streaming import events as streams


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    """An empty warehouse (all seven tables created) in a fresh folder."""
    wh = Warehouse(spark, run_dir(spark, label))
    wh.reset()
    return wh


def _loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = new_warehouse(spark)
    wh.run_etl(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return wh


# -- reports over the star -------------------------------------------------

def most_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    v = from_inputs(spark, data_dir)
    return reports.most_played_songs(v.songplays, v.songs, v.artists)


def peak_usage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    v = from_inputs(spark, data_dir)
    return reports.peak_usage_hours(v.songplays, v.time)


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    v = from_inputs(spark, data_dir)
    return reports.user_demographics(v.songplays, v.users)


# -- warehouse pipelines ---------------------------------------------------

def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, load both inputs into staging, build the star and count all seven tables."""
    return _loaded_warehouse(spark, data_dir).row_counts()


def rerun_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and build twice without a reset; both runs append."""
    wh = _loaded_warehouse(spark, data_dir)
    wh.run_etl(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return wh.row_counts()


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """With the inputs standing as staging, fill the five star tables and count them."""
    wh = new_warehouse(spark)
    wh.load_staging(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    wh.build_star()
    return wh.row_counts([t.name for t in schemas.STAR_TABLES])


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    events, catalog = tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    wh.append(schemas.SONGPLAYS, star.songplays(events, catalog, wh.max_id() + 1))
    return wh.table("songplays")


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    wh.append(schemas.USERS, star.users(tables.listen_log(spark, data_dir)))
    return wh.table("users")


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    wh.append(schemas.SONGS, star.songs(tables.song_catalog(spark, data_dir)))
    return wh.table("songs")


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    wh.append(schemas.ARTISTS, star.artists(tables.song_catalog(spark, data_dir)))
    return wh.table("artists")


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then derive ``time`` from the stored facts."""
    wh = new_warehouse(spark)
    events, catalog = tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    wh.append(schemas.SONGPLAYS, star.songplays(events, catalog, wh.max_id() + 1))
    wh.append(schemas.TIME, star.time_rows(wh.table("songplays")))
    return wh.table("time")


# -- listener activity over the event log ---------------------------------

def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.daily_active_users(tables.listen_log(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.monthly_active_users(tables.listen_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.session_summary(tables.listen_log(spark, data_dir))


def listening_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.listening_time_per_user(tables.listen_log(spark, data_dir))


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.error_rate_by_hour(tables.listen_log(spark, data_dir))


def platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.platform_mix(tables.listen_log(spark, data_dir))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.plays_cube(tables.listen_log(spark, data_dir))


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.registration_cohorts(tables.listen_log(spark, data_dir))


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.latest_user_profile(tables.listen_log(spark, data_dir))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.level_changes(tables.listen_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.user_level_history(tables.listen_log(spark, data_dir))


def session_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.session_flow(tables.listen_log(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.inactivity_sessions(tables.listen_log(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.listening_streaks(tables.listen_log(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.weekly_retention(tables.listen_log(spark, data_dir))


def new_listener_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.new_listener_first_week(tables.listen_log(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.upgrade_funnel(tables.listen_log(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.churned_users(tables.listen_log(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.duplicate_events(tables.listen_log(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.approx_session_length_quantiles(tables.listen_log(spark, data_dir))


# -- reports over the fact table -----------------------------------------

def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.plays_by_hour(from_inputs(spark, data_dir).songplays)


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.plays_by_weekday_hour(from_inputs(spark, data_dir).songplays)


def rolling_7day_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.rolling_7day_plays(from_inputs(spark, data_dir).songplays)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.top_artists(from_inputs(spark, data_dir).songplays)


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.top_songs_per_day(from_inputs(spark, data_dir).songplays)


def top_songs_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.top_songs_by_level(from_inputs(spark, data_dir).songplays)


def plays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.plays_by_state(from_inputs(spark, data_dir).songplays)


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.approx_listeners_per_song(from_inputs(spark, data_dir).songplays)


def release_decade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    v = from_inputs(spark, data_dir)
    return fact_reports.release_decade_mix(v.songplays, v.catalog)


def demographics_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    v = from_inputs(spark, data_dir)
    return fact_reports.demographics_by_location(v.songplays, v.users)


def catalog_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.catalog_match_rate(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.unmatched_plays(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def near_miss_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return fact_reports.near_miss_matches(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


# -- catalog clean-up ------------------------------------------------------

def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.dedupe_catalog(tables.song_catalog(spark, data_dir))


def canonical_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.canonical_artists(tables.song_catalog(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.artist_name_variants(tables.song_catalog(spark, data_dir))


def recording_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.recording_clusters(tables.song_catalog(spark, data_dir))


# -- data quality ----------------------------------------------------------

def _stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    wh = new_warehouse(spark)
    wh.load_staging(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    wh.build_star()
    return {t.name: wh.table(t.name) for t in schemas.STAR_TABLES}


def profile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_anomalies(
        tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_keys(_stored_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(
        _stored_star(spark, data_dir),
        tables.listen_log(spark, data_dir),
        tables.song_catalog(spark, data_dir),
    )


# -- raw deliveries ----------------------------------------------------------

def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-log lines into staging_events; returns the loaded rows with path and line."""
    wh = new_warehouse(spark)
    out = loading.load_event_logs(
        wh, tables.log_lines(spark, data_dir), tables.json_paths(spark, data_dir)
    )
    return out.valid


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files into staging_songs; returns the loaded rows with their path."""
    wh = new_warehouse(spark)
    return loading.load_song_files(wh, tables.song_docs(spark, data_dir)).valid


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    return loading.load_staging(
        wh,
        tables.log_lines(spark, data_dir),
        tables.json_paths(spark, data_dir),
        tables.song_docs(spark, data_dir),
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to a reset warehouse, star built, seven tables counted, reports written."""
    wh = new_warehouse(spark)
    run = loading.run_etl(
        wh,
        tables.log_lines(spark, data_dir),
        tables.json_paths(spark, data_dir),
        tables.song_docs(spark, data_dir),
    )
    return run.row_counts


def validate_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.validate_event_schema(
        tables.log_lines(spark, data_dir), tables.json_paths(spark, data_dir)
    )


def validate_song_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.validate_song_schema(tables.song_docs(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.quarantine_summary(
        tables.log_lines(spark, data_dir),
        tables.json_paths(spark, data_dir),
        tables.song_docs(spark, data_dir),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = jsonload.parse_event_lines(
        tables.log_lines(spark, data_dir),
        jsonload.event_paths(tables.json_paths(spark, data_dir)),
    )
    return loading.late_arrivals(parsed.valid)


# -- incremental maintenance -------------------------------------------------

BACKFILL_DAY = dt.date(2026, 4, 15)


def partitioned_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    events, cat = tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    facts = star.songplays(events, cat, 0)
    return incremental.export_partitioned(facts, run_dir(spark, "fact-export"))


def backfill_day(spark: SparkSession, data_dir: str, day: dt.date = BACKFILL_DAY) -> DataFrame:
    """Store the facts by day, then rebuild ``day`` alone, replacing only its partition."""
    events, cat = tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    folder = run_dir(spark, "fact-days")
    incremental.write_fact_days(star.songplays(events, cat, 0), folder)
    return incremental.backfill_day(events, cat, folder, day)


def keyed_star_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    events, cat = tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    return incremental.keyed_star_rebuild(wh, events, cat)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed users from the event log, merged with the plays of a raw log delivery."""
    table = incremental.KeyedTable(spark, run_dir(spark, "users-keyed"))
    table.replace(incremental.keyed_users_table(star.plays(tables.listen_log(spark, data_dir))))
    delivered = jsonload.parse_event_lines(
        tables.log_lines(spark, data_dir), jsonload.event_paths(tables.json_paths(spark, data_dir))
    ).valid
    return table.replace(incremental.merge_users(table.read(), star.plays(delivered)))


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed songs from the catalog, merged with a delivery of raw song files."""
    table = incremental.KeyedTable(spark, run_dir(spark, "songs-keyed"))
    table.replace(incremental.keyed_songs(tables.song_catalog(spark, data_dir)))
    delivered = jsonload.parse_song_files(tables.song_docs(spark, data_dir)).valid
    return table.replace(incremental.merge_songs(table.read(), delivered))


def append_new_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and build from the typed inputs, then add the raw delivery incrementally."""
    wh = _loaded_warehouse(spark, data_dir)
    return incremental.append_delivery(
        wh,
        tables.log_lines(spark, data_dir),
        tables.json_paths(spark, data_dir),
        tables.song_docs(spark, data_dir),
    )


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """An event-log load stopped twice part-way (once mid-commit), then resumed to the end."""
    lines = tables.log_lines(spark, data_dir)
    paths = jsonload.event_paths(tables.json_paths(spark, data_dir))
    load = incremental.ResumableLoad(new_warehouse(spark), run_dir(spark, "resumable-load"), paths)
    load.run(lines, files_per_commit=4, stop_after=1)
    load.run(lines, files_per_commit=4, stop_after=2)
    load.run(lines, files_per_commit=4)
    return load.per_file()


# -- streaming -----------------------------------------------------------------

def stream_plays_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    final = streams.plays_per_minute(
        streams.event_stream(spark, data_dir), run_dir(spark, "stream-plays-per-minute")
    )
    return final(spark)


def stream_advert_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.advert_upgrades(streams.event_stream(spark, data_dir), run_dir(spark, "stream-adverts"))(spark)


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    final = streams.session_windows(
        streams.event_stream(spark, data_dir), run_dir(spark, "stream-sessions")
    )
    return final(spark)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    final = streams.dedupe_events(
        streams.event_stream(spark, data_dir), run_dir(spark, "stream-dedupe")
    )
    return final(spark)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    final = streams.songplays_stream(
        streams.event_stream(spark, data_dir),
        tables.song_catalog(spark, data_dir),
        run_dir(spark, "stream-songplays"),
        new_warehouse(spark),
    )
    return final(spark)


def stream_active_users_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    final = streams.active_users_sliding(
        streams.event_stream(spark, data_dir), run_dir(spark, "stream-active-users")
    )
    return final(spark)


def stream_running_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    final = streams.running_top_songs(
        streams.event_stream(spark, data_dir), run_dir(spark, "stream-top-songs")
    )
    return final(spark)


def stream_raw_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = jsonload.event_paths(tables.json_paths(spark, data_dir))
    final = streams.raw_log_ingest(
        streams.line_stream(spark, data_dir), paths, run_dir(spark, "stream-raw-ingest"), new_warehouse(spark)
    )
    return final(spark)


# -- sketches and graphs -------------------------------------------------------

def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return listening.approx_heavy_hitter_songs(tables.listen_log(spark, data_dir))


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.artist_transition_rank(tables.listen_log(spark, data_dir))


def reconcile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files and build the star, then compare it with a fresh derivation."""
    wh = new_warehouse(spark)
    lines, paths = tables.log_lines(spark, data_dir), tables.json_paths(spark, data_dir)
    docs = tables.song_docs(spark, data_dir)
    loading.run_etl(wh, lines, paths, docs)
    return loading.reconcile_source(wh, lines, paths, docs)


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed songs per listener from an implicit-feedback model of all facts."""
    ship_package(spark)
    return recommend.recommend_songs(from_inputs(spark, data_dir).songplays)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return listening.similar_artists(tables.listen_log(spark, data_dir))


def listening_by_hour_and_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.listening_by_hour_and_platform(tables.listen_log(spark, data_dir))


def session_length_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.session_length_by_tier(tables.listen_log(spark, data_dir))


def paid_conversion_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.paid_conversion_by_cohort(tables.listen_log(spark, data_dir))


# -- building blocks, each on its own ------------------------------------------

def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_equals(tables.listen_log(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_not_null(tables.listen_log(spark, data_dir))


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_plays(tables.listen_log(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.project_rename(tables.listen_log(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.distinct_rows(tables.listen_log(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.count_rows(tables.listen_log(spark, data_dir))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.group_count(tables.listen_log(spark, data_dir))


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.group_count_distinct(tables.listen_log(spark, data_dir))


def order_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.order_desc(tables.listen_log(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.top_k(tables.listen_log(spark, data_dir))


def int_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.int_divide(tables.listen_log(spark, data_dir))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.epoch_to_timestamp(tables.listen_log(spark, data_dir))


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.extract_hour(tables.listen_log(spark, data_dir))


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.extract_day(tables.listen_log(spark, data_dir))


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.extract_week(tables.listen_log(spark, data_dir))


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.extract_month(tables.listen_log(spark, data_dir))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.extract_year(tables.listen_log(spark, data_dir))


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.extract_weekday(tables.listen_log(spark, data_dir))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.dedupe_by_key(tables.listen_log(spark, data_dir))


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.join_composite_key(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def identity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.identity_key(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.enforce_not_null(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    v = from_inputs(spark, data_dir)
    return blocks.join_star(v.songplays, v.songs, v.artists)


def join_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    v = from_inputs(spark, data_dir)
    return blocks.join_timestamp(v.songplays, v.time)


def join_user(spark: SparkSession, data_dir: str) -> DataFrame:
    v = from_inputs(spark, data_dir)
    return blocks.join_user(v.songplays, v.users)


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows one build would write, without ids (see identity_key for ids)."""
    return from_inputs(spark, data_dir).songplays


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_inputs(spark, data_dir).users


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_inputs(spark, data_dir).songs


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_inputs(spark, data_dir).artists


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_inputs(spark, data_dir).time


def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines through the ordered path list (typed rows, nothing written)."""
    return jsonload.parse_event_lines(
        tables.log_lines(spark, data_dir), jsonload.event_paths(tables.json_paths(spark, data_dir))
    ).valid


def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song files by key name (typed rows, nothing written)."""
    return jsonload.parse_song_files(tables.song_docs(spark, data_dir)).valid


def load_coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event line with its load status, converted values and unfit columns."""
    return jsonload.parse_event_lines(
        tables.log_lines(spark, data_dir), jsonload.event_paths(tables.json_paths(spark, data_dir))
    ).rows


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log appended twice to an empty staging table, read back."""
    wh = new_warehouse(spark)
    for _ in range(2):
        wh.append(schemas.STAGING_EVENTS, tables.listen_log(spark, data_dir))
    return wh.table("staging_events")


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-log lines checked against the staging-event schema."""
    return validate_event_schema(spark, data_dir)


# -- listening habits --------------------------------------------------------

def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.song_skip_rate(tables.listen_log(spark, data_dir))


def listener_year_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.listener_year_recap(tables.listen_log(spark, data_dir))


def peak_concurrent_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.peak_concurrent_listeners(tables.listen_log(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.shared_accounts(tables.listen_log(spark, data_dir))


def lost_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the sessions of the stored event log and the delivered log files together."""
    delivered = jsonload.parse_event_lines(tables.log_lines(spark, data_dir), jsonload.event_paths(tables.json_paths(spark, data_dir))).valid
    position = ["sessionId", "itemInSession"]
    return loading.lost_session_events(tables.listen_log(spark, data_dir).select(*position).unionByName(delivered.select(*position)))


def predict_listener_churn(spark: SparkSession, data_dir: str, moment: int | None = None) -> DataFrame:
    return churn.predict_listener_churn(tables.listen_log(spark, data_dir), moment)


# -- figures for others --------------------------------------------------------

def artist_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return external_reports.artist_payouts(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def anonymous_listener_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return external_reports.anonymous_listener_export(tables.listen_log(spark, data_dir))


# -- late songs and erasure ----------------------------------------------------

def recover_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """With both event sources matched to the stored catalog, deliver the song files and add the plays they recover."""
    wh = new_warehouse(spark)
    wh.load_staging(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    loading.load_event_logs(wh, tables.log_lines(spark, data_dir), tables.json_paths(spark, data_dir))
    wh.build_star()
    return incremental.recover_late_songs(wh, tables.song_docs(spark, data_dir))


def erase_cancelled_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and build the warehouse, then erase everyone who confirmed a cancellation."""
    wh = _loaded_warehouse(spark, data_dir)
    return incremental.erase_listeners(wh, incremental.cancelled_listeners(tables.listen_log(spark, data_dir)))


# -- upkeep of stored tables ---------------------------------------------------

def refresh_daily_song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily song totals of the event log, then bring them up to date with the delivered log files."""
    cat = tables.song_catalog(spark, data_dir)
    totals = upkeep.DailySongTotals(spark, run_dir(spark, "daily-songs"))
    totals.add(tables.listen_log(spark, data_dir), cat, spark.createDataFrame([("listen_log",)], "path string"))
    return totals.refresh(tables.log_lines(spark, data_dir), jsonload.event_paths(tables.json_paths(spark, data_dir)), cat)


def withdraw_log_file(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the star from the event log and the delivered log files, then take back one file (the first by path)."""
    wh = new_warehouse(spark)
    lines = tables.log_lines(spark, data_dir)
    wh.load_staging(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    loading.load_event_logs(wh, lines, tables.json_paths(spark, data_dir))
    wh.build_star()
    return upkeep.withdraw_log_file(wh, path or lines.agg({"path": "min"}).first()[0])


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the facts to a table by day in many small loads, then merge each day's files."""
    events, cat = tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    stored = upkeep.FactDays(new_warehouse(spark))
    facts = star.songplays(events, cat, 0)
    stored.append(facts.repartition(SMALL_LOADS))
    return stored.compact()


#: Files that the example of small loads leaves for each day.
SMALL_LOADS = 16
