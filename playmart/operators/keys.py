"""Surrogate keys, NOT NULL enforcement and one-row-per-key selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import run_dir

#: Codec of stored rows: about as fast as Parquet's default, with smaller files.
COMPRESSION = "zstd"


def with_dense_ids(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start .. start + N - 1``, each once.

    The rows are first written as Parquet below the shared checkpoint folder.
    A row's id is its file's offset plus its position in the file, both of which
    stay the same however Spark splits the files or recomputes tasks.  The
    offsets come from one count per file; nothing runs in a single task over the
    rows themselves.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "dense-ids")
    df.write.option("compression", COMPRESSION).parquet(folder)
    stable = spark.read.parquet(folder)
    counts = stable.groupBy(F.col("_metadata.file_name").alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    placed = stable.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    return (
        # One small row per file: without the hint, Spark may shuffle all rows before it sees that.
        placed.join(F.broadcast(offsets), "_file")
        .withColumn(id_col, F.lit(start).cast("long") + F.col("_off") + F.col("_at"))
        .drop("_file", "_at", "_off")
    )


def require_not_null(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail the job that evaluates a row holding NULL in any of ``columns``.

    The check sits in the write's projection, so a failing insert aborts the
    write job and the target table keeps its earlier files.
    """
    required = set(columns)
    out = []
    for c in df.columns:
        if c in required:
            msg = F.lit(f"NULL value in NOT NULL column {table}.{c}")
            out.append(F.when(F.col(c).isNull(), F.raise_error(msg)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Sort-key fields ordering ``c`` ascending with NULLs last."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def desc_nulls_last(c: Column | str) -> list[Column]:
    """Sort-key fields ordering a numeric ``c`` descending with NULLs last."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), -col]


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Per key, the ``values`` of the row that sorts first by ``order``.

    Implemented as a ``min`` over a struct of the sort fields and the values,
    which Spark aggregates partially on the map side: a key holding a large
    share of the rows is reduced inside each task before any shuffle, instead
    of being sorted in one task as a ranking window would.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(v).alias(f"_v_{v}") for v in values]
    best = df.groupBy(*key).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*key, *[F.col(f"_best._v_{v}").alias(v) for v in values])
