"""Splits very frequent phrases, so that no group of occurrences is one task's work.

The occurrences of a phrase are sorted by the words after it, and once more by
the words before it.  In sorted order those that share a longer phrase stand
together, so one pass over parts of a bounded size counts how many share each
longer phrase; only the counts of the parts' first and last rows have to be added
up across parts.  For every occurrence this gives the longest stretch to
either side that still more than ``limit`` occurrences share.

A run of words around the phrase either leaves that stretch on some side, or it
lies inside.  Those that leave it share one word more, which at most ``limit``
occurrences do: these form groups of their own.  Runs inside belong to text that
very many occurrences share.  There, occurrences with equal stretches are merged
first, so each run is looked up once for each different stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import stored

_SIDES = "side int, phrase long, words binary, id long, row long, at int, sure int, at_first int, at_last int, part long, edge int, size long"
#: Rows that are counted at once: a task's memory depends on them, not on the size of its partition.
_PART_ROWS = 100_000


def _word_matrix(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of words, words as numbers) of byte strings with ``width`` bytes a word."""
    counts = np.array([len(w) for w in words]) // width
    cells = np.zeros((len(words), counts.max(), width), np.uint8)
    cells[np.arange(counts.max()) < counts[:, None]] = np.frombuffer(b"".join(words), np.uint8).reshape(-1, width)
    numbers = np.zeros(cells.shape[:2], np.int64)
    for i in range(width):
        numbers = numbers * 256 + cells[:, :, i]
    return counts, numbers


def _shared_stretches(limit: int, width: int, part_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the occurrences of a sorted partition in parts of about ``part_rows`` rows."""
    part, rows = TaskContext.get().partitionId() << 32, []
    for batch in batches:
        if batch.num_rows:
            rows.append(batch)
        if sum(b.num_rows for b in rows) >= part_rows:
            yield from _counted_part(limit, width, part, pa.Table.from_batches(rows))
            part, rows = part + 1, []
    if rows:
        yield from _counted_part(limit, width, part, pa.Table.from_batches(rows))


def _counted_part(limit: int, width: int, part: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Per occurrence of a sorted part, how many words more than ``limit`` occurrences share.

    ``sure`` counts them for stretches that lie within the part.  ``at_first`` and ``at_last`` say how
    many words the occurrence shares with the part's first and last row, whose stretches may go on in
    other parts; rows with an ``edge`` count those (0: of the first row, 1: of the last).
    """
    words = table.column("words").to_pylist()
    side, phrase = table.column("side").to_numpy(), table.column("phrase").to_numpy()
    counts, numbers = _word_matrix(words, width)
    n = len(words)
    differ = numbers[1:] != numbers[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), numbers.shape[1]) if numbers.shape[1] else np.zeros(n - 1, np.int64)
    common = np.minimum(common, np.minimum(counts[1:], counts[:-1]))
    common[(side[1:] != side[:-1]) | (phrase[1:] != phrase[:-1])] = -1
    sure, at_first, at_last = np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n, np.int32)
    edges = []
    for length in range(1, numbers.shape[1] + 1):
        stretch = np.concatenate([[0], np.cumsum(common < length)])
        sizes, last = np.bincount(stretch), stretch[-1]
        sure[(sizes[stretch] > limit) & (stretch > 0) & (stretch < last)] = length
        if counts[0] >= length:
            at_first[stretch == 0] = length
            edges.append((side[0], phrase[0], words[0][: width * length], 0, sizes[0]))
        if counts[-1] >= length:
            at_last[stretch == last] = length
            edges.append((side[-1], phrase[-1], words[-1][: width * length], 1, sizes[-1] if last else 0))
    for name, values in (("sure", sure), ("at_first", at_first), ("at_last", at_last), ("part", np.full(n, part, np.int64))):
        table = table.append_column(name, pa.array(values))
    table = table.append_column("edge", pa.nulls(n, pa.int32())).append_column("size", pa.nulls(n, pa.int64()))
    yield from table.to_batches()
    if edges:
        side, phrase, words, edge, size = zip(*edges)
        own = {"side": side, "phrase": phrase, "words": words, "part": [part] * len(edges), "edge": edge, "size": size}
        yield pa.record_batch([pa.array(own.get(f.name, [None] * len(edges)), f.type) for f in table.schema], schema=table.schema)


def split_frequent(around: DataFrame, limit: int, others: int, phrase_words: int, width: int) -> tuple[DataFrame, DataFrame]:
    """(suffixes in groups of ``limit`` at most, matches) for the occurrences of phrases with more than ``limit``.

    ``around`` has phrase, id, row, at, before (words before the phrase, backwards) and after, ``width`` bytes a
    word.  The suffixes have the same columns; their ``phrase`` stands for the longer phrase they share.  Matches
    (id, row, start, end, first_id) are the runs of ``others`` words besides the phrase that lie in very frequent text.
    """
    occurrences = stored(around, "frequent")
    place = ["phrase", "id", "row", "at"]
    sides = occurrences.select(F.lit(0).alias("side"), "phrase", F.col("after").alias("words"), "id", "row", "at").unionByName(
        occurrences.select(F.lit(1).alias("side"), "phrase", F.col("before").alias("words"), "id", "row", "at")
    )
    order = ["side", "phrase", "words", "row", "at"]
    dealt = sides.repartitionByRange(*order).sortWithinPartitions(*order)
    counted = stored(dealt.mapInArrow(partial(_shared_stretches, limit, width, _PART_ROWS), _SIDES), "stretches")

    edges = counted.where("edge is not null").select("side", "phrase", "words", "part", "edge", "size")
    same = ["side", "phrase", "words"]
    frequent = edges.groupBy(*same).agg(F.sum("size").alias("total")).where(F.col("total") > limit)
    length = (F.octet_length("words") / width).cast("int")
    reach = edges.join(frequent, same).groupBy("part").agg(F.max(F.when(F.col("edge") == 0, length)).alias("first"), F.max(F.when(F.col("edge") == 1, length)).alias("last"))
    # One row a part.
    rows = counted.where("edge is null").join(F.broadcast(reach), "part", "left")
    shared = F.greatest("sure", F.least("at_first", F.coalesce("first", F.lit(0))), F.least("at_last", F.coalesce("last", F.lit(0))))
    rows = rows.withColumn("shared", shared)

    def of(side: int, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    spans = stored(rows.groupBy(*place).agg(of(1, "words").alias("before"), of(0, "words").alias("after"), of(1, "shared").alias("left"), of(0, "shared").alias("right")), "spans")

    def start(words: str, n: Column) -> Column:
        return F.substring(F.col(words), F.lit(1), (n * width).cast("int"))

    def longer(side: int, words: str, n: str) -> Column:
        return F.when(F.octet_length(words) > F.col(n) * width, F.xxhash64(F.lit(side), "phrase", start(words, F.col(n) + 1)))

    keys = F.filter(F.array(longer(0, "after", "right"), longer(1, "before", "left")), lambda k: k.isNotNull())
    suffixes = spans.select(F.explode(keys).alias("phrase"), "id", "row", "at", "before", "after")

    inside = spans.where(F.col("left") + F.col("right") >= others).select(
        *place, start("before", F.least("left", F.lit(others))).alias("before"), start("after", F.least("right", F.lit(others))).alias("after")
    ).withColumn("stretch", F.xxhash64("phrase", "before", "after"))
    # Keys come back as aggregates, so each join deals both sides anew and Spark can split a frequent one.
    merged = inside.groupBy("stretch").agg(
        *[F.min(c).alias(c) for c in ("phrase", "before", "after")], F.min(F.struct("id", "row")).alias("first")
    )
    fewest = F.greatest(F.lit(0), others - (F.octet_length("after") / width).cast("int"))
    runs = merged.select("*", F.explode(F.sequence(fewest, (F.octet_length("before") / width).cast("int"))).alias("ahead")).select(
        "stretch", "ahead", "first", F.xxhash64("phrase", "ahead", start("before", F.col("ahead")), start("after", others - F.col("ahead"))).alias("run")
    )
    earliest = runs.groupBy("run").agg(F.min("run").alias("key"), F.min("first").alias("earliest")).drop("run")
    known = runs.join(earliest, F.col("run") == F.col("key")).groupBy("stretch").agg(
        F.min("stretch").alias("key"), F.collect_list(F.struct("ahead", "earliest")).alias("runs")
    ).drop("stretch")
    earlier = F.filter("runs", lambda r: r["earliest"]["row"] != F.col("row"))
    whole = F.array(
        F.struct(
            (F.col("at") - F.array_max(F.transform("runs", lambda r: r["ahead"]))).alias("start"),
            (F.col("at") - F.array_min(F.transform("runs", lambda r: r["ahead"])) + others + phrase_words).alias("end"),
            F.array_min(F.transform("runs", lambda r: r["earliest"]))["id"].alias("first_id"),
        )
    )
    each = F.transform(
        earlier,
        lambda r: F.struct((F.col("at") - r["ahead"]).alias("start"), (F.col("at") - r["ahead"] + others + phrase_words).alias("end"), r["earliest"]["id"].alias("first_id")),
    )
    matches = inside.join(known, F.col("stretch") == F.col("key")).select("id", "row", F.inline(F.when(F.size(earlier) == F.size("runs"), whole).otherwise(each)))
    return suffixes, matches
