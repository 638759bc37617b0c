"""The warehouse: seven catalog tables in one Spark database, and its pipelines.

Tables are Parquet data-source tables registered in the session catalog.  Each
creation gives a table a new folder under the warehouse location, so dropping
a table only forgets it and a re-created table always starts empty.  Files are
deleted only after a table or partition no longer uses them, and only in folders
that the same ``Warehouse`` object made.  Appends go through Spark's job commit, so a
failed insert (for example a NULL in a NOT NULL column) leaves the table as it
was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import star
from playmart.operators.keys import COMPRESSION, require_not_null
from playmart.schemas import TableSpec
from playmart.session import path_exists


class Warehouse:
    """A Spark database holding the staging tables and the star schema."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._made: set[str] = set()
        #: Folders with erased rows that another run made; whoever owns them has to delete them.
        self.left_over: list[str] = []
        self.database = database or f"playmart_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}/_db'"
        )

    # -- catalog ---------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create_tables(self, specs: Iterable[TableSpec] = schemas.ALL_TABLES) -> None:
        """Create each table that does not exist yet, empty and typed."""
        for spec in specs:
            if self.exists(spec.name):
                continue
            folder = f"{self.location}/{spec.name}/{uuid.uuid4().hex[:12]}"
            self.spark.sql(
                f"CREATE TABLE {self.qualified(spec.name)} ({spec.ddl()}) "
                f"USING parquet OPTIONS (compression '{COMPRESSION}') LOCATION '{folder}'"
            )
            self._made.add(folder)

    def drop_tables(self, specs: Iterable[TableSpec] = schemas.ALL_TABLES) -> None:
        """Forget each table; a missing table is not an error."""
        for spec in specs:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(spec.name)}")

    def reset(self) -> None:
        """Drop, then create: seven empty tables."""
        self.drop_tables()
        self.create_tables()

    # -- data ------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _conform(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        typed = rows.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        )
        return require_not_null(typed, spec.required, spec.name)

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append rows, matched to the declared columns by name; NOT NULL enforced."""
        self._conform(spec, rows).write.insertInto(self.qualified(spec.name), overwrite=False)

    def append_once(self, spec: TableSpec, rows: Callable[[], DataFrame], folder: str) -> int | None:
        """Append the rows that ``folder`` stands for, exactly once, however often the call is repeated or stops.

        The rows are written to ``folder`` first.  Once they are complete there, they are never made again: a
        repeated call only moves the files that are not yet in the table.  Returns the number of rows, or None
        where they were already complete.  Tables are not read, so the cost does not grow with them.
        """
        added = None
        if not path_exists(self.spark, f"{folder}/_SUCCESS"):
            self._conform(spec, rows()).write.mode("overwrite").option("compression", COMPRESSION).parquet(folder)
            added = self.spark.read.schema(spec.schema).parquet(folder).count()
        jvm = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        source, target = jvm.Path(folder), jvm.Path(self._folder(spec.name))
        files = source.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(target)
        for file in files.listStatus(source):
            name = file.getPath().getName()
            if name.startswith("part-") and not files.rename(file.getPath(), jvm.Path(target, name)):
                raise OSError(f"{name} could not be moved to {target.toString()}")
        self.spark.catalog.refreshTable(f"{self.database}.{spec.name}")
        return added

    def _folder(self, name: str) -> str:
        """The folder that a table's files are in."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def _delete(self, folder: str) -> None:
        """Deletes a former folder if it is one that this object made, or lies in one; otherwise notes it in ``left_over``."""
        plain = lambda path: "/" + path.split(":", 1)[-1].strip("/")
        made = next((m for m in self._made if f"{plain(folder)}/".startswith(f"{plain(m)}/")), None)
        if made is None:
            self.left_over.append(folder)
            return
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        if plain(folder) == plain(made):
            self._made.remove(made)

    def new_folder(self, name: str) -> str:
        """A folder of its own for new files of a table."""
        folder = f"{self.location}/{name}/{uuid.uuid4().hex[:12]}"
        self._made.add(folder)
        return folder

    def create_partitioned(self, name: str, ddl: str, by: str) -> None:
        """Create a table with a folder for each value of ``by``, unless it exists."""
        if not self.exists(name):
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({ddl}) USING parquet OPTIONS (compression '{COMPRESSION}') PARTITIONED BY ({by}) LOCATION '{self.new_folder(name)}'")

    def switch_partition(self, name: str, partition: str, folder: str) -> None:
        """Point a partition at ``folder``, in one step, and delete its former files."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)} PARTITION ({partition})")
        former = described.where("col_name = 'Location'").first()["data_type"]
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} PARTITION ({partition}) SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        self._delete(former)

    def overwrite(self, spec: TableSpec, rows: DataFrame, purge: bool = False) -> None:
        """Replace the table's rows; NOT NULL enforced.

        The new rows go to a fresh folder and the table is then pointed at it,
        so a failed write leaves the table as it was and readers never see a
        half-written table.  The rows may read the table itself.  With ``purge``,
        the former files are deleted after the switch.
        """
        former = self._folder(spec.name) if purge else None
        folder = f"{self.location}/{spec.name}/{uuid.uuid4().hex[:12]}"
        self._conform(spec, rows).write.option("compression", COMPRESSION).parquet(folder)
        self._made.add(folder)
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(f"{self.database}.{spec.name}")
        if former is not None:
            self._delete(former)

    def max_id(self) -> int:
        """Highest stored songplay id, or -1 when the fact table is empty."""
        row = self.table("songplays").agg(F.max("songplay_id")).first()
        return -1 if row[0] is None else int(row[0])

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """One row per table: (table_name, row_count); 0 for an empty table."""
        names = list(names or [t.name for t in schemas.ALL_TABLES])
        parts = [
            self.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- pipelines -------------------------------------------------------
    def load_staging(self, events: DataFrame, catalog: DataFrame) -> None:
        """Append typed event and catalog rows to the two staging tables."""
        self.append(schemas.STAGING_EVENTS, events)
        self.append(schemas.STAGING_SONGS, catalog)

    def build_star(self, songs_from: DataFrame | None = None) -> None:
        """Fill songplays, users, songs, artists and then time from staging.

        Each step appends.  The fact ids continue after the highest stored id.
        ``time`` reads the stored fact table after it is written, as the
        warehouse's load order requires.  ``songs_from`` optionally replaces
        the catalog rows used for the songs dimension (the catalog used for
        matching is always the whole staging table).
        """
        events = self.table("staging_events")
        catalog = self.table("staging_songs")
        first_id = self.max_id() + 1
        self.append(schemas.SONGPLAYS, star.songplays(events, catalog, first_id))
        self.append(schemas.USERS, star.users(events))
        self.append(schemas.SONGS, star.songs(catalog if songs_from is None else songs_from))
        self.append(schemas.ARTISTS, star.artists(catalog))
        self.append(schemas.TIME, star.time_rows(self.table("songplays")))

    def run_etl(self, events: DataFrame, catalog: DataFrame) -> None:
        """Load both inputs into staging and build the star, appending."""
        self.load_staging(events, catalog)
        self.build_star()
