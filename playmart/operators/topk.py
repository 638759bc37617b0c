"""Top-k per group with ties kept, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group: Sequence[str],
    item: str,
    score: str,
    k: int,
    spread: int = 64,
) -> DataFrame:
    """Rows whose ``rank`` (1 + items of the group with a strictly higher score) is <= k.

    First each group is split into ``spread`` slices by a hash of the item and
    ranked within its slice: an item of global rank <= k also has fewer than k
    better items in its slice, so only slice-local top-k rows survive.  The
    final rank is then taken over at most ``spread * k`` candidates per group
    (plus ties), whatever the group's size.
    """
    group = list(group)
    sliced = df.withColumn("_slice", F.pmod(F.hash(F.col(item)), F.lit(spread)))
    w_local = Window.partitionBy(*group, "_slice").orderBy(F.col(score).desc())
    candidates = sliced.withColumn("_lr", F.rank().over(w_local)).where(F.col("_lr") <= k)
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    return (
        candidates.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .drop("_slice", "_lr")
    )


def top_k_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    slice_by: str,
    k: int,
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order`` (column ``rank`` 1..k).

    As in ``top_k_with_ties``, rows are first cut to the top k of their hash
    slice, which always contains the group's global top k.
    """
    group = list(group)
    sliced = df.withColumn("_slice", F.pmod(F.hash(F.col(slice_by)), F.lit(spread)))
    w_local = Window.partitionBy(*group, "_slice").orderBy(*order)
    candidates = sliced.withColumn("_lr", F.row_number().over(w_local)).where(F.col("_lr") <= k)
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .drop("_slice", "_lr")
    )
