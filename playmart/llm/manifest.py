"""A dataset's manifest as a Merkle tree, with a proof of membership for every row.

A row's leaf is the SHA-256 digest of its columns.  Leaves are ordered within
their group (for example a language).  Every ``FANOUT`` consecutive nodes become
the digest of their concatenation, level by level, until one is left: the group's
root.  The groups' roots, in the order of the groups, give the dataset's root the
same way.

A row's proof lists its siblings on every level up to the root.  Written out row
by row, that would look up the same upper nodes again and again.  Proofs are
therefore made for a span of neighbouring leaves at once: the nodes that these
leaves miss between them are named by their coordinates (tree, level, run), fetched
in one join, and the nodes inside the span are derived from its own leaves.

Digests are lowercase hexadecimal text, also where they are hashed again.

Defined results: null values have a mark of their own, which no text can equal.
Rows without a group come first, as do rows without an id in their group; rows
with equal ids are ordered by their leaves.  An empty dataset has no rows and no
root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import stored
from playmart.operators.keys import with_dense_ids

FANOUT = 8
#: Levels that one span of leaves derives itself.
SPAN_LEVELS = 4
_DIGEST = 64
#: Name of the tree over the groups' roots; those of the groups start with another sign.
_GROUPS = "*"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each as its number of UTF-8 bytes, a colon and its text, or a dash if null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, proof: Column, places: Column) -> Column:
    """The root that follows from a leaf, its siblings on every level and its place among them."""

    def up(node: Column, level: Column) -> Column:
        before = level["place"] * _DIGEST
        return F.sha2(F.concat(F.left(level["nodes"], before), node, F.substring(level["nodes"], before + 1, F.length(level["nodes"]))), 256)

    return F.aggregate(F.zip_with(proof, places, lambda n, p: F.struct(n.alias("nodes"), p.alias("place"))), leaf, up)


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _height(count: Column) -> Column:
    """Levels above ``count`` nodes until one is left."""
    powers = F.array(*[F.lit(FANOUT**i) for i in range(21)])
    return F.size(F.filter(powers, lambda p: p < count))


def _span_levels(leaves: list[str], levels: int) -> list[list[str]]:
    """Nodes of every level of a span, the leaves first."""
    found = [leaves]
    for _ in range(levels):
        below = found[-1]
        found.append([_digest(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return found


def _top_of_span(rows: pa.Table, levels: int) -> pa.Table:
    tree, span, height = (rows.column(c)[0] for c in ("tree", "span", "height"))
    top = _span_levels(rows.sort_by("n").column("leaf").to_pylist(), min(levels, height.as_py()))[-1]
    return pa.table({"tree": pa.array([tree.as_py()]), "height": pa.array([height.as_py()], pa.int32()), "at": pa.array([span.as_py()]), "node": pa.array(top)})


def _runs(nodes: DataFrame, level: int, highest: int) -> tuple[DataFrame | None, DataFrame]:
    """(runs of siblings on every level from ``level`` on, top nodes) for nodes (tree, height, at, node) of that level."""
    runs, tops = None, nodes.where(F.col("height") <= level)
    while level < highest:
        own = F.transform(F.array_sort(F.collect_list(F.struct("at", "node"))), lambda n: n["node"])
        up = nodes.where(F.col("height") > level).groupBy("tree", "height", F.floor(F.col("at") / FANOUT).alias("run")).agg(own.alias("nodes"))
        up = stored(up.withColumn("level", F.lit(level)), "manifest-runs")
        runs = up if runs is None else runs.unionByName(up)
        nodes = up.select("tree", "height", F.col("run").alias("at"), F.sha2(F.array_join("nodes", ""), 256).alias("node"))
        level += 1
        tops = tops.unionByName(nodes.where(F.col("height") == level))
    return runs, tops


def _expand(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proofs of a span's leaves, from its own nodes and those fetched from above."""
    rows = rows.sort_by("n")
    own = _span_levels(rows.column("leaf").to_pylist(), min(levels, rows.column("height")[0].as_py()))[:-1]
    fetched = above.sort_by([("of_groups", "ascending"), ("level", "ascending")]).to_pylist()
    shared = ["".join(n for i, n in enumerate(f["nodes"]) if i != f["place"]) for f in fetched]
    shared_places = [f["place"] for f in fetched]
    proofs, places = [], []
    for at in range(rows.num_rows):
        proof, place = [], []
        for nodes in own:
            start = at - at % FANOUT
            proof.append("".join(nodes[start:at] + nodes[at + 1 : start + FANOUT]))
            place.append(at - start)
            at //= FANOUT
        proofs.append(proof + shared)
        places.append(place + shared_places)
    rows = rows.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
    return rows.append_column("places", pa.array(places, pa.list_(pa.int32())))


def with_proofs(rows: DataFrame, id_col: str, group_col: str, leaf_col: str = "leaf", span_levels: int = SPAN_LEVELS) -> DataFrame:
    """Adds ``subroot``, ``root``, ``proof`` (siblings on every level, concatenated) and ``places`` to rows with a leaf.

    ``places`` says how many siblings of each level stand before the row's own node.
    """
    own = {f"own{i}": c for i, c in enumerate(rows.columns)}
    packed = rows.select(F.col(group_col).alias("part"), F.col(id_col).alias("id"), F.col(leaf_col).alias("leaf"), *[F.col(c).alias(o) for o, c in own.items()])
    numbered = with_dense_ids(packed.orderBy("part", "id", "leaf"), "number")
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("-"))
    sizes = numbered.groupBy("part").agg(F.min("number").alias("start"), F.count(F.lit(1)).alias("size"))
    parts = stored(with_dense_ids(sizes.select("*", tree.alias("tree"), _height(F.col("size")).alias("height")).orderBy("part"), "part_at"), "manifest-groups")
    highest, height = parts.agg(F.max("height"), _height(F.count(F.lit(1)))).first()
    if highest is None:
        return rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("proof", "array<string>"), ("places", "array<int>"))])

    of = parts.withColumnRenamed("part", "of")
    placed = numbered.join(of, F.col("part").eqNullSafe(F.col("of"))).withColumn("n", F.col("number") - F.col("start"))
    leaves = stored(placed.select("tree", "height", "part_at", "n", F.floor(F.col("n") / FANOUT**span_levels).alias("span"), "leaf", *own), "manifest-leaves")
    spans = leaves.select("tree", "height", "span", "n", "leaf").groupBy("tree", "span").applyInArrow(lambda rows: _top_of_span(rows, span_levels), "tree string, height int, at long, node string")
    runs, tops = _runs(stored(spans, "manifest-spans"), span_levels, highest)
    subroots = stored(tops.join(parts.select("tree", "part_at"), "tree").select("tree", "part_at", "node"), "manifest-subroots")
    # The groups' roots are the leaves of one more tree.
    group_runs, top = _runs(subroots.select(F.lit(_GROUPS).alias("tree"), F.lit(height).alias("height"), F.col("part_at").alias("at"), "node"), 0, height)
    root = top.first()["node"]

    # Coordinates that each span's leaves miss; every span of a run shares them.
    some = leaves.select("tree", "span", "height", "part_at").distinct()

    def wanted(tree: Column, at: Column, first: int, last: Column, of_groups: bool) -> DataFrame:
        levels = F.when(last > first, F.sequence(F.lit(first), last - 1)).otherwise(F.array().cast("array<int>"))
        each = some.select(F.col("tree").alias("for_tree"), F.col("span").alias("for_span"), tree.alias("tree"), at.alias("at"), F.explode(levels).alias("level"))
        here = F.floor(F.col("at") / F.pow(F.lit(float(FANOUT)), F.col("level") - first)).cast("long")
        return each.select("for_tree", "for_span", "tree", "level", F.floor(here / FANOUT).alias("run"), (here % FANOUT).cast("int").alias("place"), F.lit(of_groups).alias("of_groups"))

    missing = wanted(F.lit(_GROUPS), F.col("part_at"), 0, F.lit(height), True).unionByName(wanted(F.col("tree"), F.col("span"), span_levels, F.col("height"), False))
    known = [r.select("tree", "level", "run", "nodes") for r in (runs, group_runs) if r is not None]
    if known:
        above = missing.join(known[0] if len(known) == 1 else known[0].unionByName(known[1]), ["tree", "level", "run"])
    else:
        above = missing.where("false").withColumn("nodes", F.array().cast("array<string>"))
    above = above.select(F.col("for_tree").alias("tree"), F.col("for_span").alias("span"), "of_groups", "level", "place", "nodes")
    kept = leaves.drop("part_at")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    proofs = kept.groupBy("tree", "span").cogroup(above.groupBy("tree", "span")).applyInArrow(lambda rows, above: _expand(rows, above, span_levels), f"{schema}, proof array<string>, places array<int>")
    named = proofs.join(subroots.select("tree", F.col("node").alias("subroot")), "tree")
    return named.select(*[F.col(o).alias(c) for o, c in own.items()], "subroot", F.lit(root).alias("root"), "proof", "places")


def proven_documents(spark, data_dir: str, span_levels: int = SPAN_LEVELS) -> DataFrame:
    """Every document's proof of membership, tried on a copy of which about a third lost its capital letters."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf_digest(*map(F.col, columns), F.col("text")).alias("leaf"), F.when(changed, leaf_digest(*map(F.col, columns), lower)).alias("copy"))
    proven = with_proofs(leaves, "doc_id", "lang", span_levels=span_levels)
    root = folded(F.coalesce("copy", "leaf"), F.col("proof"), F.col("places"))
    checked = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), root.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
