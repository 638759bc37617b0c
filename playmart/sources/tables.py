"""Readers for the already-typed input tables stored as Parquet in one folder.

Each reader selects the declared columns in declared order, so a Parquet scan
reads only those columns and later filters push down into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed app event log, in staging-event layout."""
    return _typed(read(spark, data_dir, "listen_log"), STAGING_EVENTS)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed song catalog, in staging-song layout."""
    return _typed(read(spark, data_dir, "song_catalog"), STAGING_SONGS)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-log lines: (path, line, value)."""
    return read(spark, data_dir, "log_lines").select("path", "line", "value")


def song_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files: (path, body)."""
    return read(spark, data_dir, "song_docs").select("path", "body")


def json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event loader's ordered JSON path list: (position, path)."""
    return read(spark, data_dir, "json_paths").select("position", "path")
