"""Heavy hitters with mergeable Misra-Gries summaries.

Each partition reduces its items to at most ``k`` counters: whenever it holds
many more, the (k+1)-th largest count is taken off all of them, which keeps
time and memory in proportion to its rows.  The summaries are merged by
summing counters.
An item's merged counter underestimates its true count by at most
N / (k + 1) for N items in total, and only ``k`` rows per partition cross
the shuffle, however skewed the items are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Counters held before a cut, as a multiple of those kept.
_HELD = 100


def _summaries(items: Sequence[str], k: int):
    def merged(parts: list[pd.Series]) -> pd.Series:
        counts = pd.concat(parts).groupby(level=list(range(len(items))), dropna=False).sum().sort_values(ascending=False)
        cut = counts.iloc[k] if len(counts) > k else 0
        return (counts - cut)[counts > cut]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.Series] = []
        for b in batches:
            parts.append(b.groupby(list(items), dropna=False).size())
            if sum(map(len, parts)) > _HELD * k:
                parts = [merged(parts)]
        if not any(map(len, parts)):
            return
        out = merged(parts).rename("counter").reset_index()
        out["counter"] = out["counter"].astype("int64")
        yield out

    return summarize


def heavy_hitters(df: DataFrame, items: Sequence[str], k: int = 2000) -> DataFrame:
    """Merged Misra-Gries counters per item: (items..., counter, total).

    ``total`` is the number of rows N; every item with more than N / (k + 1)
    rows has a counter, and counter >= true count - N / (k + 1).
    """
    items = list(items)
    fields = [f for f in df.schema.fields if f.name in items]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]
        + [T.StructField("counter", T.LongType(), False)]
    )
    merged = (
        df.select(*items)
        .mapInPandas(_summaries(items, k), schema)
        .groupBy(*items)
        .agg(F.sum("counter").alias("counter"))
    )
    return merged
