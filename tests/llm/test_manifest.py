"""The dataset manifest against a tree built in one piece, on rows made up for the tests."""

import hashlib
import zlib

from pyspark.sql import functions as F

from playmart.llm import manifest


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves):
    """(root, siblings of every leaf from the bottom up, as the levels' (before, after))."""
    nodes, at, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, p in enumerate(at):
            start = p // 8 * 8
            proofs[i].append((nodes[start:p], nodes[p + 1 : start + 8]))
            at[i] = p // 8
        nodes = [_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append(row)
    trees = {g: _tree([_leaf(*r) for r in own]) for g, own in groups.items()}
    root, above = _tree([t[0] for t in trees.values()])
    found = {}
    for (group, own), upper in zip(groups.items(), above):
        for row, proof in zip(own, trees[group][1]):
            text = row[4]
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node = _leaf(*row[:4], text)
            for before, after in proof + upper:
                node = _digest(*before, node, *after)
            siblings = [s for before, after in proof + upper for s in before + after]
            found[row[0]] = (_leaf(*row), trees[group][0], root, _digest(*siblings), node, node == root)
    return found


def _check(spark, tmp_path, rows, **options):
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.proven_documents(spark, str(tmp_path), **options).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == _expected(rows) and len(found) == len(rows)


def test_proofs_equal_a_tree_built_in_one_piece(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", ("en", "en", "fr", "é", None)[i % 5] if i else "lone", i, f"Text {i} É" if i % 11 else None) for i in range(300)]
    _check(spark, tmp_path, rows)


def test_groups_of_several_spans(spark, tmp_path):
    _check(spark, tmp_path, [(i, "s", f"l{i % 13}" if i % 2 else "en", i, "A") for i in range(-200, 500)], span_levels=1)


def test_odd_datasets(spark, tmp_path):
    _check(spark, tmp_path / "one", [(5, None, None, None, None)])
    empty = spark.createDataFrame([], "id long, kind string, leaf string")
    assert manifest.with_proofs(empty, "id", "kind").columns == ["id", "kind", "leaf", "subroot", "root", "proof", "places"]
    assert manifest.with_proofs(empty, "id", "kind").count() == 0
    # Rows without an id, repeated rows, and columns named like the operator's own.
    rows = [(None, "a", "0" * 64, 1), (None, "a", "1" * 64, 2), (3, "a", "2" * 64, 3), (3, "a", "2" * 64, 3)]
    proven = manifest.with_proofs(spark.createDataFrame(rows, "id long, tree string, leaf string, n long"), "id", "tree")
    checked = proven.select("id", "n", (manifest.folded(F.col("leaf"), F.col("proof"), F.col("places")) == F.col("root")).alias("ok")).collect()
    assert sorted(r["n"] for r in checked) == [1, 2, 3, 3] and all(r["ok"] for r in checked)
