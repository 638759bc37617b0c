"""Exact top-k search by inner product over integer vectors.

Candidates are stored column by column, so a query adds up its scores one block
of dimensions at a time over contiguous memory.  After each block, the lengths
of the vectors' unread parts bound what a score can still gain or lose.  A
candidate whose best possible score is below the k-th best guaranteed one is
dropped, and the survivors are compacted before the next block is read.

Queries and candidates meet in bounded blocks: every task compares some queries
with some candidates and returns k rows a query at most, so the work spreads
over as many tasks as the data asks for.

Defined results: a vector that is null, empty or holds a null or non-finite
component takes no part, nor does one without an id.  Vectors are compared with
those of the same number of dimensions.  A query is never its own neighbour;
rows that repeat its id count as the query itself, and an id asked more than
once is asked with its smallest vector.  Equal scores are ordered by id.
Scores must fit a 64-bit integer: components beyond 2**28 raise an error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DIMS = 16
QUERIES_PER_TASK = 1024
CANDIDATES_PER_TASK = 16384
_LARGEST = 1 << 28


def best_of_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, own: np.ndarray, k: int, block_dims: int = BLOCK_DIMS):
    """(candidate positions, scores) that can be among the k best of ``query``.

    ``columns`` is dimensions x candidates (int64).  ``rest[j]`` holds the
    lengths of the candidates' components from dimension block j on.  Positions
    in ``own`` are left out.  Ties at the k-th score are all returned.
    """
    alive = np.delete(np.arange(columns.shape[1]), own)
    scores = np.zeros(len(alive), np.int64)
    for j, start in enumerate(range(0, len(query), block_dims)):
        part = columns[start : start + block_dims]
        scores = scores + query[start : start + block_dims] @ (part if len(alive) == part.shape[1] else part[:, alive])
        if len(alive) > k:
            tail = query[start + block_dims :].astype(np.float64)
            # One unit and a relative margin more than the bound: rounding never drops a candidate.
            room = rest[j + 1][alive] * np.sqrt(tail @ tail) * (1 + 1e-9) + (1 if len(tail) else 0)
            low = scores - room
            floor = np.partition(low, len(low) - k)[len(low) - k]
            keep = scores + room >= floor
            alive, scores = alive[keep], scores[keep]
    return alive, scores


def _search(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            ids = candidates["id"].to_numpy()
            columns = np.ascontiguousarray(np.stack(candidates["v"].to_numpy()).astype(np.int64).T)
            squares = columns.astype(np.float64) ** 2
            starts = range(0, len(columns), BLOCK_DIMS)
            rest = [np.sqrt(squares[s:].sum(axis=0)) for s in starts] + [np.zeros(len(ids))]
            order = np.argsort(ids, kind="stable")
            for query_id, vector in zip(queries["id"], queries["v"]):
                own = order[np.searchsorted(ids, query_id, "left", order) : np.searchsorted(ids, query_id, "right", order)]
                at, scores = best_of_block(np.asarray(vector, np.int64), columns, rest, own, k)
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return run


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each row where ``is_query`` holds.

    ``vector_col`` holds arrays of whole numbers.
    """
    v = F.col(vector_col)
    fits = F.when(F.exists(v, lambda x: F.abs(x) > _LARGEST), F.raise_error(F.lit("vector component out of range"))).otherwise(F.lit(True))
    usable = v.isNotNull() & (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull()) & F.col(id_col).isNotNull()
    rows = vectors.where(usable).where(fits).select(
        F.col(id_col).cast("long").alias("id"), v.cast("array<long>").alias("v"), F.size(v).alias("dims"), is_query.alias("asked")
    )
    asked = rows.where("asked").groupBy("id").agg(F.min("v").alias("v")).withColumn("dims", F.size("v"))
    n = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    candidate_blocks = -(-n[0] // CANDIDATES_PER_TASK) or 1
    query_blocks = -(-n[1] // QUERIES_PER_TASK) or 1

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int").alias(own)
        return frame.select("id", "v", "dims", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    by = ["dims", "qb", "cb"]
    left = dealt(asked, "qb", query_blocks, "cb", candidate_blocks).groupBy(*by)
    right = dealt(rows, "cb", candidate_blocks, "qb", query_blocks).groupBy(*by)
    partial = left.cogroup(right).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vector: Column, factor: int = 1024) -> Column:
    """Floor of ``factor`` times each component; null if the vector holds a null or non-finite component."""
    values = vector.cast("array<double>")
    finite = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * factor)))


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, by integer inner product."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_neighbours(rows, F.col("vec_id") % 100 == 0)
