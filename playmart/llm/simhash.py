"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits, one for each bit position of the hashes of the
text's word shingles: the bit is set when more than half of the hashes set it.
Two fingerprints are linked when at most three bits differ.

Candidates come from an index over six ring segments of the fingerprint.  Three
differing bits leave at least three whole segments equal, so linked
fingerprints share one of twenty (segment triple, value) keys.  Inside a key, a
pair must first pass the pigeonring condition: from some segment on, every
chain of consecutive segments stays within its share of the bit budget.  Only
pairs that pass get the full Hamming check.

Equal fingerprints are merged before any of this, and a key's members are
joined by at most one link each, so a group of copies of any size costs rows in
proportion to its size.  A key shared by very many different fingerprints is
split by a second set of keys, whose groups cannot exceed 2**13 members.

Defined results: a null or empty text, or one of white space only, has
fingerprint zero and is linked like any other.  A text with fewer words than a
shingle is one shingle.  Repeated rows get equal results.  Rows with a null id
take part, but a component's id is its smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import free_name
from playmart.operators.graph import linked_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS = 6
#: A key with more different fingerprints than this is split further.
GROUP_LIMIT = 4096
_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, _HASHES_AT_ONCE):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                for i in range(start, min(last, start + _HASHES_AT_ONCE))
            ),
            dtype="<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    bits = (2 * ones > last).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit column with the fingerprint's bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return of(text)


def fingerprint_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _mask(positions) -> int:
    """Signed 64-bit number with these bits set."""
    value = sum(1 << int(p) for p in positions)
    return value - (1 << 64) if value >= 1 << 63 else value


def _segments() -> list[np.ndarray]:
    return np.array_split(np.arange(64), SEGMENTS)


def _triples() -> list[tuple[int, ...]]:
    return list(combinations(range(SEGMENTS), SEGMENTS - MAX_BITS))


def within_budget(differing: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The pigeonring condition on XORs of fingerprints (an array of uint64).

    True where some segment starts a ring of chains whose differing bits never
    exceed max_bits * (chain length / number of segments).  Pairs within
    ``max_bits`` always pass.
    """
    per = np.stack(
        [
            np.bitwise_count(differing & np.uint64(_mask(s) & ((1 << 64) - 1))).astype(np.int16)
            for s in _segments()
        ]
    )
    passed = np.zeros(len(differing), bool)
    for start in range(SEGMENTS):
        so_far = np.zeros(len(differing), np.int16)
        holds = np.ones(len(differing), bool)
        for length in range(1, SEGMENTS + 1):
            so_far = so_far + per[(start + length - 1) % SEGMENTS]
            holds &= so_far * SEGMENTS <= max_bits * length
        passed |= holds
    return passed


def _linked(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    differing = a ^ b
    near = within_budget(differing, max_bits)
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    return near


def _forest(members: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect each component of a group: one per member at most."""
    left, right = [], []
    rest = members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = _linked(rest, at, max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), at, np.uint64))
                right.append(found)
                reached.extend(found)
    return left, right


_LINKS = "a long, b long, part int"


def _links_in_groups(max_bits: int, limit: int | None):
    """Reads rows (part, key, fp) sorted by part, key and fp; writes links.

    A group over ``limit`` members is passed on as rows (fp, null, part) while
    it streams by, so no more than ``limit`` members are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        n_held, at, over = 0, None, False

        def out(a, b, part) -> pa.RecordBatch:
            a = np.concatenate(a) if a else np.empty(0, np.uint64)
            right = pa.nulls(len(a), pa.int64()) if b is None else pa.array(
                (np.concatenate(b) if b else np.empty(0, np.uint64)).view(np.int64)
            )
            return pa.record_batch(
                [pa.array(a.view(np.int64)), right, pa.array(np.full(len(a), part, np.int32))],
                names=["a", "b", "part"],
            )

        def close() -> Iterator[pa.RecordBatch]:
            if over:
                yield out(held, None, at[0])
            elif n_held > 1:
                yield out(*_forest(np.concatenate(held), max_bits), at[0])

        for batch in batches:
            part = batch.column(0).to_numpy(zero_copy_only=False)
            key = batch.column(1).to_numpy(zero_copy_only=False)
            fp = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(fp):
                continue
            new = np.flatnonzero((part[1:] != part[:-1]) | (key[1:] != key[:-1])) + 1
            starts = np.concatenate([[0], new])
            ends = np.concatenate([new, [len(fp)]])
            # Groups that lie wholly inside the batch and have two members: all at once.
            inner = (starts > 0) & (ends < len(fp))
            two = inner & (ends - starts == 2)
            a, b = fp[starts[two]], fp[starts[two] + 1]
            near = _linked(a, b, max_bits)
            if near.any():
                yield out([a[near]], [b[near]], 0)
            for s, e in zip(starts[~(inner & (ends - starts <= 2))], ends[~(inner & (ends - starts <= 2))]):
                if at != (part[s], key[s]):
                    yield from close()
                    held, n_held, at, over = [], 0, (part[s], key[s]), False
                held.append(fp[s:e])
                n_held += e - s
                if limit is not None and n_held > limit:
                    over = True
                if over:
                    yield out(held, None, at[0])
                    held = []
        if at is not None:
            yield from close()

    return run


def _keyed(prints: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """(part, key, fp): one row per mask."""
    keys = F.array(*[F.struct(F.lit(p).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for p, m in masks])
    return prints.select(F.explode(keys).alias("k"), "fp").select("k.part", "k.key", "fp")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect the different fingerprints in column ``fp`` within ``max_bits``.

    Fewer links than pairs: two fingerprints within ``max_bits`` are connected,
    maybe by way of others.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the index finds up to {MAX_BITS} differing bits")
    segments = _segments()
    triples = _triples()
    coarse = [(t, _mask(np.concatenate([segments[i] for i in kept]))) for t, kept in enumerate(triples)]

    def in_groups(keyed: DataFrame, limit: int | None) -> DataFrame:
        dealt = keyed.repartition("part", "key").sortWithinPartitions("part", "key", "fp")
        return dealt.mapInArrow(_links_in_groups(max_bits, limit), _LINKS)

    first = in_groups(_keyed(prints, coarse), group_limit).checkpoint()
    # Keys with too many members: also fix all but three of eight parts of the free bits.
    fine = []
    for t, kept in enumerate(triples):
        free = np.array_split(np.concatenate([segments[i] for i in range(SEGMENTS) if i not in kept]), 8)
        fixed = np.concatenate([segments[i] for i in kept])
        for n, parts in enumerate(combinations(range(8), 8 - MAX_BITS)):
            fine.append((t, n, _mask(np.concatenate([fixed, *[free[i] for i in parts]]))))
    per_triple = len(fine) // len(triples)
    table = F.array(*[F.lit(m) for _, _, m in fine])
    crowded = first.where(F.col("b").isNull()).select(F.col("a").alias("fp"), "part").distinct()
    split = crowded.select(
        F.explode(F.sequence(F.col("part") * per_triple, F.col("part") * per_triple + (per_triple - 1))).alias("part"), "fp"
    ).select("part", F.col("fp").bitwiseAND(F.get(table, F.col("part"))).alias("key"), "fp")
    return first.where(F.col("b").isNotNull()).select("a", "b").unionByName(in_groups(split, None).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: its id, fingerprint (long) and component_id, the smallest id reachable over links."""
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("id").alias("id"))
    roots = linked_components(fingerprint_links(classes.select("fp"), max_bits), "a", "b")
    rooted = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "id", F.coalesce("component", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def first_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that of the smallest id.

    Rows are told apart by id and text; of rows equal in both, one stays.  Where
    a component has no id at all, or an id more than once, the text's hash decides.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    named = docs.select(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), row.alias("row")).alias("id"), F.col(text_col).alias("text"))
    found = near_duplicates(named, "id", "text")
    name = free_name(docs, "row")
    kept = found.where(F.col("id") == F.col("component_id")).groupBy("id").count().groupBy(F.col("id.row").alias(name)).agg(F.max("count").alias("n")).checkpoint()
    rows = docs.withColumn(name, row)
    once = rows.join(kept.where("n = 1").select(name), name, "left_semi")
    if kept.where("n > 1").isEmpty():
        return once.select(*docs.columns)
    several = rows.join(kept.where("n > 1").select(name), name, "left_semi").dropDuplicates([name])
    return once.unionByName(several).select(*docs.columns)


def simhash_components(spark, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate component it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", fingerprint_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")
