"""The star schema as DataFrames over given staging inputs, without writing.

Reports over "the tables one load and build would write" can be computed
from this view directly: the fact rows here equal the stored ones apart from
their surrogate ids, which no report reads, and ``time`` is derived from the
same fact rows that the stored build would read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import star
from playmart.sources import tables


@dataclass
class StarView:
    events: DataFrame
    catalog: DataFrame

    @property
    def songplays(self) -> DataFrame:
        """Fact rows without ids."""
        return star.songplay_rows(self.events, self.catalog)

    @property
    def users(self) -> DataFrame:
        return star.users(self.events)

    @property
    def songs(self) -> DataFrame:
        return star.songs(self.catalog)

    @property
    def artists(self) -> DataFrame:
        return star.artists(self.catalog)

    @property
    def time(self) -> DataFrame:
        return star.time_rows(self.songplays)


def from_inputs(spark: SparkSession, data_dir: str) -> StarView:
    """The star one load and build would write from the typed input tables."""
    return StarView(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
