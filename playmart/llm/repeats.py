"""Long passages that documents share, by a sparse suffix array.

Indexing every suffix of a corpus takes many times its size, so only suffixes at
content-selected positions are kept.  Each run of ``WINDOW`` phrases (of
``PHRASE`` words) selects the one with the smallest hash; equal passages of
``MIN_WORDS`` words therefore select equal positions, wherever they stand.

Phrases that occur once end there.  The other suffixes are sorted by the text
that follows.  Each is compared with the nearest suffixes of earlier documents
(by id) on both sides and with the earliest document that has the phrase, and
the match is extended word by word to the left and right, as far as the next
selected position can be.  Neighbours share the most text after the phrase, not
before it, so unless the earliest document shares all of it, each run of
``MIN_WORDS`` words around the phrase is also looked up among the phrase's
earlier documents.  Matches of at least ``MIN_WORDS`` words count, and those that
touch are joined.  A passage is thus never reported for the first document that
has it, and removing reported passages keeps one copy.

A phrase with more than ``GROUP`` occurrences would be one task's work.  It is
made longer first, word by word, until fewer share it (``frequent_phrases``).

Defined results: words are separated by ASCII white space.  Null, empty and
short texts have no passages.  Passages that only repeat within one document are
left alone.  Rows equal in id and text count as one document.  Rows without an
id come before all others.  ``first_id`` is the smallest id among the documents
that share at least ``MIN_WORDS`` words of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.columns import free_name, stored
from playmart.llm.frequent_phrases import split_frequent

MIN_WORDS = 50
PHRASE = 10
WINDOW = MIN_WORDS - PHRASE + 1
GROUP = 2048
#: Bytes kept of each word's hash where words are compared.
_CODE = 3
_POSITION_BITS = 20
_SECTION = (1 << _POSITION_BITS) - MIN_WORDS
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` or more powers of ``base`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(1 << max(16, n.bit_length()), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_borders(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in a text's bytes."""
    inside = np.concatenate([[False], ~_SEPARATES[data], [False]])
    change = np.flatnonzero(inside[1:] != inside[:-1])
    return change[::2], change[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for every word, from running sums over the text's bytes."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = word_borders(data)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_MULTIPLIER, len(data))[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` words."""
    n = len(words) - length + 1
    runs = np.zeros(n, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(_MULTIPLIER) + words[i : i + n]
    return _mixed(runs)


def _smallest_phrases(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of the smallest phrase of every window, hashes of all phrases)."""
    n = len(words) - PHRASE + 1
    if n < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    phrases = _run_hashes(words, PHRASE)
    # Position in the low bits: the smallest number of a window also says where it is.
    low = np.uint64((1 << _POSITION_BITS) - 1)
    placed = np.full(-(-n // WINDOW) * WINDOW, ~np.uint64(0))
    placed[:n] = (phrases & ~low) | (np.arange(n, dtype=np.uint64) & low)
    blocks = placed.reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(back[: n - WINDOW + 1], ahead[WINDOW - 1 : n])
    return (smallest & low).astype(np.int64), phrases


def selected_phrases(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the phrases that are smallest in some window."""
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    # Sections share MIN_WORDS - 1 words, so every window lies in one of them.
    for start in range(0, max(1, len(words) - MIN_WORDS + 1), _SECTION):
        smallest, phrases = _smallest_phrases(words[start : start + _SECTION + MIN_WORDS - 1])
        at = np.unique(smallest)
        places.append(at + start)
        hashes.append(phrases[at])
    at, first = np.unique(np.concatenate(places), return_index=True)
    return at, np.concatenate(hashes)[first]


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, places, hashes = [], [], []
        for i, text in enumerate(batch.column(2).to_pylist()):
            at, found = selected_phrases(word_hashes(text))
            owner.append(np.full(len(at), i))
            places.append(at)
            hashes.append(found)
        if owner:
            owner = pa.array(np.concatenate(owner))
            yield pa.record_batch(
                [pa.array(np.concatenate(hashes).view(np.int64)), batch.column(0).take(owner), batch.column(1).take(owner), pa.array(np.concatenate(places).astype(np.int32))],
                names=["phrase", "id", "row", "at"],
            )


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each selected place of a text, the words around it: as far as the next selected place can be.

    The words before the phrase are stored backwards, the nearest first.
    """
    for batch in batches:
        out = []
        for id_, row, text, places in zip(*[c.to_pylist() for c in batch.columns]):
            codes = word_hashes(text).view(np.uint8).reshape(-1, 8)[:, :_CODE].tobytes()
            for place in places:
                here = place["at"]
                left = codes[_CODE * max(0, here - WINDOW) : _CODE * here][::-1]
                right = codes[_CODE * (here + PHRASE) : _CODE * (here + PHRASE + WINDOW)]
                out.append((place["phrase"], id_, row, here, left, right))
            if len(out) > 20_000:
                yield _suffix_batch(out)
                out = []
        if out:
            yield _suffix_batch(out)


_SUFFIX = pa.schema([("phrase", pa.int64()), ("id", pa.int64()), ("row", pa.int64()), ("at", pa.int32()), ("before", pa.binary()), ("after", pa.binary())])


def _suffix_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SUFFIX)], schema=_SUFFIX)


def _common(a: bytes, b: bytes) -> int:
    """Number of equal words at the start of two word sequences."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // _CODE
    low, high = 0, n // _CODE
    while high - low > 1:
        middle = (low + high) // 2
        if a[_CODE * low : _CODE * middle] == b[_CODE * low : _CODE * middle]:
            low = middle
        else:
            high = middle
    return low


def _order(id_: int | None, row: int = 0) -> tuple:
    return id_ is not None, id_ or 0, row


def _matches(group: list[tuple]) -> Iterator[tuple]:
    """(id, row, start, end, id of the earlier document) for suffixes sorted by the text after them.

    A suffix is (id, row, place, words before it backwards, words after it).
    """
    order = [_order(s[0], s[1]) for s in group]
    partners: list[set[int]] = [set() for _ in group]
    first = min(range(len(group)), key=order.__getitem__)
    for way in (range(len(group)), range(len(group) - 1, -1, -1)):
        smaller: list[int] = []
        for i in way:
            while smaller and order[smaller[-1]] >= order[i]:
                smaller.pop()
            if smaller:
                partners[i].add(smaller[-1])
            smaller.append(i)
    open_ = set()
    for i, (id_, row, at, before, after) in enumerate(group):
        words = (len(before) + len(after)) // _CODE
        if order[first] < order[i] and words >= MIN_WORDS - PHRASE:
            partners[i].add(first)
            open_.add(i)
        for j in partners[i]:
            left, right = _common(before, group[j][3]), _common(after, group[j][4])
            if left + right >= MIN_WORDS - PHRASE:
                yield id_, row, at - left, at + PHRASE + right, group[j][0]
            if left + right == words and order[j] == order[first]:
                open_.discard(i)
    if open_ and len(group) > 2:
        yield from _matching_runs(group, order, open_)


def _matching_runs(group: list[tuple], order: list[tuple], open_: set[int]) -> Iterator[tuple]:
    """Matches of ``MIN_WORDS`` words around the phrase, for the suffixes in ``open_``, with the earliest document that has them."""
    others = _CODE * (MIN_WORDS - PHRASE)
    seen: dict[tuple[int, bytes], int] = {}
    for i in sorted(range(len(group)), key=order.__getitem__):
        id_, row, at, before, after = group[i]
        around = before[::-1] + after
        for start in range(max(0, len(before) - others), min(len(before), len(around) - others) + 1, _CODE):
            ahead = len(before) - start
            j = seen.setdefault((ahead, around[start : start + others]), i)
            if i in open_ and order[j] < order[i]:
                begin = at - ahead // _CODE
                yield id_, row, begin, begin + MIN_WORDS, group[j][0]


_MATCH = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("first_id", pa.int64())])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Goes through sorted suffixes and matches those of one phrase."""
    key, group, out = None, [], []

    def close() -> None:
        if len(group) > 1:
            out.extend(_matches(group))

    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for phrase, *suffix in zip(*columns):
            if key != phrase:
                close()
                key, group = phrase, []
                if len(out) > 20_000:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), _MATCH)], schema=_MATCH)
                    out = []
            group.append(tuple(suffix))
    close()
    if out:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), _MATCH)], schema=_MATCH)


_PASSAGES = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("words", T.IntegerType()).add("first_id", T.LongType()))


@F.pandas_udf(_PASSAGES)
def _joined(found: pd.Series) -> pd.Series:
    """Joins matches that overlap or touch."""

    def join(matches) -> list[dict]:
        whole: list[list] = []
        for start, end, first in sorted(((m["start"], m["end"], m["first_id"]) for m in matches), key=lambda m: (m[0], m[1], _order(m[2]))):
            if whole and start <= whole[-1][1]:
                whole[-1][1] = max(whole[-1][1], end)
                whole[-1][2] = min(whole[-1][2], first, key=_order)
            else:
                whole.append([start, end, first])
        return [{"start": s, "words": e - s, "first_id": f} for s, e, f in whole]

    return pd.Series([join(m) for m in found], dtype="object")


def _row(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def _matched(docs: DataFrame, id_col: str, text_col: str, group: int) -> DataFrame:
    """Per document with repeated text: row, id and ``found``, matches (start, end, first_id) that may overlap."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), _row(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    phrases = stored(texts.mapInArrow(_phrases, "phrase long, id long, row long, at int"), "phrases")
    often = stored(phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "counts")

    def around(chosen: DataFrame) -> DataFrame:
        wanted = phrases.join(chosen, "phrase").groupBy("row").agg(F.collect_set(F.struct("at", "phrase")).alias("places"))
        return texts.join(wanted, "row").select("id", "row", "text", "places").mapInArrow(_suffixes, "phrase long, id long, row long, at int, before binary, after binary")

    suffixes, found = around(often.where(F.col("n") <= group)), None
    frequent = often.where(F.col("n") > group)
    if not frequent.isEmpty():
        longer, found = split_frequent(around(frequent), group, MIN_WORDS - PHRASE, PHRASE, _CODE)
        suffixes = suffixes.unionByName(longer)
    dealt = suffixes.repartition("phrase").sortWithinPartitions("phrase", "after", "id", "row", "at")
    matches = dealt.mapInArrow(_neighbours, "id long, row long, start int, end int, first_id long")
    if found is not None:
        matches = matches.unionByName(found)
    return matches.groupBy("row", "id").agg(F.collect_set(F.struct("start", "end", "first_id")).alias("found"))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group: int = GROUP) -> DataFrame:
    """Per document with repeated passages: id, row (a hash of id and text) and ``passages``.

    A passage has its first word's number ``start``, its number of ``words`` and
    ``first_id``, an earlier document that shares it.
    """
    return _matched(docs, id_col, text_col, group).select("id", "row", _joined("found").alias("passages"))


def cut_passages(text: str, matches: list) -> str:
    """``text`` without the words from each match's ``start`` to its ``end`` and the white space after them."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    starts = np.append(word_borders(data)[0], len(data))
    keep = np.ones(len(data), bool)
    for m in matches:
        keep[starts[m["start"]] : starts[m["end"]]] = False
    return data[keep].tobytes().decode("utf-8", "surrogatepass")


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, matches: pd.Series) -> pd.Series:
    return pd.Series([t if m is None or t is None else cut_passages(t, m) for t, m in zip(texts, matches)], dtype="object")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each repeated passage left only in the first document that has it."""
    row, matches = free_name(docs, "row"), free_name(docs, "matches")
    found = _matched(docs, id_col, text_col, GROUP).select(F.col("row").alias(row), F.col("found").alias(matches))
    joined = docs.withColumn(row, _row(id_col, text_col)).join(found, row, "left")
    changed = F.when(F.col(matches).isNull(), F.col(text_col)).otherwise(_cut(F.col(text_col), F.col(matches)))
    return joined.withColumn(text_col, changed).select(*docs.columns)


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document already has."""
    found = shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.inline("passages")).select(
        "doc_id", F.col("start").alias("start_word"), F.col("words").alias("n_words"), F.col("first_id").alias("first_doc_id")
    )
