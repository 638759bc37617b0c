"""Exact co-occurrence counts between items as a sparse matrix product.

For items (rows) and the members they share (columns) of an incidence matrix X,
``X @ X.T`` counts, for every item pair, the members they have in common.
Items get dense indexes in their sort order and are cut into blocks.  A member's
list of items goes once to each block that has one of them, so a block holds all
it needs to count whole rows of the product: for one item after the other, it
counts the items in the lists of its members.  No pair is shuffled before its
count is complete, and where only the closest items are wanted, the others never
leave their task.  The work is the sum of the squared list lengths, not the
square of the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.keys import with_dense_ids

#: (item, member) rows of the items in one block, about.
_BLOCK_ENTRIES = 1_000_000
_SIZES_ROW = 8192
_PAIRS = pa.schema([("i", pa.int64()), ("j", pa.int64()), ("shared", pa.int64())])


def _row_counts(lists: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_items: int, at_once: int) -> tuple[np.ndarray, np.ndarray]:
    """(items, how many of the given lists have each); ``at_once`` bounds the entries held beside the lists."""
    ends = np.cumsum(lengths)
    cuts = np.searchsorted(ends, np.arange(at_once, ends[-1], at_once))
    dense = np.zeros(n_items, np.int64) if len(cuts) or ends[-1] > n_items else None
    for part in np.split(np.arange(len(lengths)), np.unique(cuts)):
        size = lengths[part]
        entries = lists[np.repeat(starts[part] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        if dense is None:
            return np.unique(entries, return_counts=True)
        dense += np.bincount(entries, minlength=n_items)
    found = np.flatnonzero(dense)
    return found, dense[found]


def _block_rows(item_block: int, at_once: int, closest: int | None):
    def multiply(table: pa.Table) -> pa.Table:
        """Rows of the product for the items of one block, from the item lists of their members and all items' sizes."""
        block = table.column("block")[0].as_py()
        is_sizes = table.column("sizes").is_valid()
        numbers = table.filter(is_sizes)
        n_of = np.zeros(pc.sum(pc.list_value_length(numbers.column("sizes"))).as_py(), np.int64)
        n_of[numbers.column("items").combine_chunks().flatten().to_numpy()] = numbers.column("sizes").combine_chunks().flatten().to_numpy()
        members = table.filter(pc.invert(is_sizes)).column("items")
        lengths = pc.list_value_length(members).to_numpy().astype(np.int64)
        lists = np.concatenate([c.flatten().to_numpy() for c in members.chunks])
        starts = np.cumsum(lengths) - lengths
        own = np.flatnonzero(lists // item_block == block)
        own = own[np.argsort(lists[own], kind="stable")]
        member = np.searchsorted(starts, own, side="right") - 1
        out = []
        for of_item, i in _groups(member, lists[own]):
            j, shared = _row_counts(lists, starts[of_item], lengths[of_item], len(n_of), at_once)
            keep = j > i if closest is None else j != i
            j, shared = j[keep], shared[keep]
            if closest is not None and len(j) > closest:
                likeness = shared / (n_of[i] + n_of[j] - shared)
                near = np.flatnonzero(likeness >= np.partition(likeness, -closest)[-closest])
                near = near[np.lexsort((j[near], -likeness[near]))[:closest]]
                j, shared = j[near], shared[near]
            out.append((np.full(len(j), i), j, shared))
        return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*out)], schema=_PAIRS)

    return multiply


def _groups(values: np.ndarray, sorted_keys: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    keys, first = np.unique(sorted_keys, return_index=True)
    yield from zip(np.split(values, first[1:]), keys.tolist())


def shared_members(
    incidence: DataFrame,
    item: str,
    member: str,
    item_block: int | None = None,
    member_block: int = 4_000_000,
    closest: int | None = None,
) -> DataFrame:
    """(item_a, item_b, shared) for every unordered pair of items sharing a member.

    ``incidence`` holds distinct (item, member) rows; item_a < item_b.  With
    ``closest``, each item_a instead has the item_b that are most like it, that
    many at most: by shared members over all members of both, then by item_b.
    ``item_block`` is the number of items in a block, ``member_block`` the number
    of list entries that are counted at once.
    """
    spark = incidence.sparkSession
    sized = incidence.where(F.col(item).isNotNull() & F.col(member).isNotNull()).groupBy(item).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    # Written in sort order, so that indexes compare as the items do.
    items = with_dense_ids(sized.orderBy(item), "_i", 0).withColumn("_i", F.col("_i").cast("int"))
    n_items, entries = items.agg(F.count(F.lit(1)), F.coalesce(F.sum("_n"), F.lit(0))).first()
    if item_block is None:
        blocks = max(2 * spark.sparkContext.defaultParallelism, entries // _BLOCK_ENTRIES)
        item_block = max(1, -(-n_items // blocks))
    blocks = -(-n_items // item_block)
    lists = incidence.join(items, item).where(F.col(member).isNotNull()).groupBy(member).agg(F.collect_list("_i").alias("items"))
    touched = F.array_distinct(F.transform("items", lambda i: F.floor(i / item_block).cast("long")))
    wanted = lists.select(F.explode(touched).alias("block"), "items", F.lit(None).cast("array<int>").alias("sizes"))
    sizes = items.groupBy(F.floor(F.col("_i") / _SIZES_ROW).alias("_s")).agg(F.collect_list(F.struct("_i", "_n")).alias("_r"))
    everywhere = spark.range(blocks).withColumnRenamed("id", "block").crossJoin(sizes.select(F.col("_r._i").alias("items"), F.col("_r._n").alias("sizes")))
    dealt = wanted.unionByName(everywhere).repartition(max(1, blocks), "block")
    pairs = dealt.groupBy("block").applyInArrow(_block_rows(item_block, member_block, closest), "i long, j long, shared long")
    names_a = items.select(F.col("_i").cast("long").alias("i"), F.col(item).alias("item_a"))
    names_b = items.select(F.col("_i").cast("long").alias("j"), F.col(item).alias("item_b"))
    return pairs.join(names_a, "i").join(names_b, "j").select("item_a", "item_b", "shared")
