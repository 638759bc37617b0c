"""Iterative graph algorithms as repeated DataFrame joins and aggregations.

Each iteration's result is checkpointed to the shared checkpoint folder, which
cuts the lineage (plans stay small) and lets a lost executor recompute only
the current iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.keys import with_dense_ids
from playmart.session import run_dir


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b).

    ``component`` is the smallest node reachable.  Each round moves every
    node's larger neighbours to its smallest one, then does the same among the
    smaller neighbours, which about halves the length of every chain.  Rounds
    go on until the links no longer change: each node then points at its
    component's smallest node.  Links with a null end are ignored.  A node with
    very many links only ever meets them in joins that Spark can split.
    """

    def settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        kept = pairs.where(F.col("u") != F.col("v")).distinct().checkpoint()
        mark = kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return kept, tuple(mark)

    pairs, mark = settled(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))
    before = None
    while mark != before:
        before = mark
        ends = F.array(F.struct(F.col("u").alias("n"), F.col("v").alias("m")), F.struct(F.col("v").alias("n"), F.col("u").alias("m")))
        both = pairs.select(F.inline(ends))
        # Keys come back as aggregates ("k"): each join then deals both sides anew, and Spark can split a node with many links.
        lowest = both.groupBy("n").agg(F.min("n").alias("k"), F.min("m").alias("r")).select("k", F.least("k", "r").alias("r"))
        larger = both.where("m > n").join(lowest, F.col("n") == F.col("k")).select(F.col("m").alias("u"), F.col("r").alias("v"))
        root = larger.groupBy("u").agg(F.min("u").alias("k"), F.min("v").alias("r")).select("k", "r")
        smaller = larger.join(root, F.col("u") == F.col("k")).select(F.col("v").alias("u"), F.col("r").alias("v"))
        pairs, mark = settled(smaller.union(root))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select("v", "v").distinct()
    )


def connected_components(nodes: DataFrame, links: DataFrame, node: str, via: Sequence[str]) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``links`` holds (node, via...) rows: nodes sharing a ``via`` value are
    connected.  Each node is linked to the smallest node with the same via
    value, so no pairs of nodes are generated.  Returns (node, component).
    """
    via = list(via)
    edges = links.select(node, *via).distinct()
    first = edges.groupBy(*via).agg(F.min(node).alias("_first"))
    found = linked_components(edges.join(first, via).select(node, "_first"), node, "_first")
    return nodes.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", node).alias("component")
    )


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 500,
) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to one.

    Iterates r(b) = (1 - d)/N + d * (sum_a r(a) * w(a,b) / W(a) + D/N) until
    the L1 change is below ``tol``.  Nodes are numbered, and the edges are dealt
    by their source once and kept there: a round moves only ranks and what flows
    into each node, as numbers.  Edges with a null end are ignored.  Returns
    (node, rank).
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "edges")
    edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).groupBy(
        F.col(src).alias("_src"), F.col(dst).alias("_dst")
    ).agg(F.sum(weight).alias("_w")).write.parquet(folder)
    e = spark.read.parquet(folder)
    names = with_dense_ids(e.select(F.col("_src").alias("node")).union(e.select("_dst")).distinct(), "_id")
    numbered = e.join(names.select(F.col("node").alias("_src"), F.col("_id").alias("_a")), "_src").join(
        names.select(F.col("node").alias("_dst"), F.col("_id").alias("_b")), "_dst"
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = numbered.select("_a", "_b", "_w").repartition(parts, "_a").persist()
    try:
        out_w = links.groupBy(F.col("_a").alias("_id")).agg(F.sum("_w").alias("_W"))
        nodes = names.select("_id").join(out_w, "_id", "left").checkpoint(eager=True)
        n = nodes.count()
        if n == 0:
            return names.select("node", F.lit(0.0).alias("rank"))
        ranks = nodes.withColumn("rank", F.lit(1.0 / n))
        dangling = nodes.where(F.col("_W").isNull()).count() / n
        for _ in range(max_iter):
            shares = ranks.where(F.col("_W").isNotNull()).select(
                F.col("_id").alias("_from"), (F.col("rank") / F.col("_W")).alias("_share")
            )
            flow = links.join(shares, F.col("_a") == F.col("_from")).groupBy("_b").agg(
                F.sum(F.col("_share") * F.col("_w")).alias("_in")
            )
            base = (1.0 - damping) / n + damping * dangling / n
            # Each round reads the previous ranks twice, so its plan would double every
            # round; checkpointing every round keeps the plan to one round.
            new = ranks.join(flow, F.col("_id") == F.col("_b"), "left").select(
                "_id",
                "_W",
                (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("_old"),
            ).checkpoint(eager=True)
            stats = new.agg(
                F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                F.sum(F.when(F.col("_W").isNull(), F.col("rank"))).alias("dangling"),
            ).first()
            ranks = new.drop("_old")
            dangling = stats["dangling"] or 0.0
            if stats["delta"] is not None and stats["delta"] < tol:
                return ranks.join(names, "_id").select("node", "rank")
    finally:
        links.unpersist()
    raise RuntimeError(f"PageRank did not converge to {tol} in {max_iter} rounds")
