"""SimHash components and shared passages against brute force, on texts made up for the tests."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from playmart.llm import frequent_phrases, repeats, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(n))


def _fingerprint(text):
    """The fingerprint's definition, bit by bit."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, bits=3):
    """Smallest position reachable, by comparing all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    base = _words(rng, 400)
    texts = [None, "", " \n", "One", "one", "one Two", "É é\x1cx y"] + [_words(rng, 60) for _ in range(20)]
    for _ in range(60):  # near copies: a word or two changed
        words = base.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, None, "a", 0) for i, t in enumerate(texts)], DOCS)
    expected = [_fingerprint(t) for t in texts]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == expected
    assert [rows[i]["component_id"] for i in range(len(texts))] == _components(expected)
    assert len(set(expected)) > 30


def test_crowded_keys_are_split_without_losing_links(spark):
    rng = np.random.default_rng(5)
    center = int(rng.integers(1 << 62))
    prints = {center}
    while len(prints) < 150:  # a cloud of fingerprints around one
        value = rng.choice(sorted(prints))
        for bit in rng.integers(0, 64, int(rng.integers(1, 5))):
            value = int(value) ^ (1 << int(bit))
        prints.add(value % (1 << 63))
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = simhash.fingerprint_links(frame, group_limit=5).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    assert [find(p) for p in prints] == [prints[i] for i in _components(prints)]


def test_pigeonring_keeps_every_close_pair():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 64, (5000, 3))
    close = np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64), axis=1)
    assert simhash.within_budget(close).all()
    assert simhash.within_budget(rng.integers(0, 1 << 63, 5000, dtype=np.uint64)).mean() < 0.01


def test_first_of_each_keeps_one_row_and_all_columns(spark):
    rng = random.Random(9)
    a, b = _words(rng, 50), _words(rng, 50)
    # A column of the documents may have any name.
    clashing = spark.createDataFrame([(1, a, "own"), (2, a, "own")], "doc_id long, text string, row string")
    assert [tuple(r) for r in simhash.first_of_each(clashing).collect()] == [(1, a, "own")]
    assert sorted(repeats.without_repeats(clashing).collect())[0]["row"] == "own"
    rows = [(5, a, "x", None, 1), (2, a, "y", "s", 1), (2, a, "y", "s", 1), (7, b, None, None, None), (None, b, "z", None, 2), (7, _words(rng, 50), "q", None, 3)]
    kept = simhash.first_of_each(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(2, a), (7, b), (7, rows[5][1])])
    assert simhash.first_of_each(spark.createDataFrame([], DOCS)).count() == 0


def _repeated_words(texts, size=50):
    """Word positions inside a run of ``size`` words that an earlier text also has."""
    seen, found = {}, []
    for text in texts:
        words = (text or "").split()
        runs = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
        found.append({p for i, r in enumerate(runs) if r in seen for p in range(i, i + size)})
        for r in runs:
            seen[r] = True
    return found


def test_shared_passages_equal_brute_force(spark):
    rng = random.Random(4)
    passages = [_words(rng, n) for n in (50, 51, 60, 90, 300, 49, 30)]
    texts = [None, "", _words(rng, 20)]
    for i in range(80):
        parts = [_words(rng, rng.randint(5, 80)) for _ in range(3)]
        texts.append(f"{parts[0]} {passages[i % 7]} {parts[1]}\n{rng.choice(passages)}\t{parts[2]}")
    texts.append(texts[5])
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS)
    expected = _repeated_words(texts)
    found = [set() for _ in texts]
    for r in repeats.shared_passages(docs).collect():
        for p in r["passages"]:
            assert p["first_id"] < r["id"]
            found[r["id"]] |= set(range(p["start"], p["start"] + p["words"]))
    assert found == expected

    cleaned = repeats.without_repeats(docs)
    assert cleaned.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert len(kept) == len(texts) and kept[0] is None and kept[2] == texts[2]
    for passage in passages[:5]:
        assert sum(passage in (t or "") for t in kept.values()) == 1
    assert kept[len(texts) - 1] == ""


def test_very_frequent_phrases_are_split(spark):
    rng = random.Random(8)
    common = _words(rng, 70)
    texts = [f"{_words(rng, 6)} {common} {_words(rng, 6)}" for _ in range(repeats.GROUP + 600)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    left = repeats.without_repeats(docs).collect()
    assert sum(common in r["text"] for r in left) == 1
    # Some neighbours of the passage agree with another text's by chance and go with it.
    assert all(8 <= len(r["text"].split()) <= 12 for r in left if common not in r["text"])


def _found_words(docs, n, group):
    found = [set() for _ in range(n)]
    for r in repeats.shared_passages(docs, group=group).collect():
        for p in r["passages"]:
            found[r["id"]] |= set(range(p["start"], p["start"] + p["words"]))
    return found


@pytest.mark.parametrize("group", [repeats.GROUP, 8])
def test_passages_around_a_common_phrase_equal_brute_force(spark, group):
    """A phrase in most texts; few texts share the words before it, after it, or on both sides."""
    rng = random.Random(12)
    line = _words(rng, 14)
    sides = [_words(rng, 60).split() for _ in range(6)]
    texts = []
    for _ in range(150):
        before, after, cut = rng.choice(sides), rng.choice(sides), rng.randint(0, 45)
        own = [_words(rng, 60) for _ in range(2)]
        texts.append(" ".join([own[0], *before[60 - cut :], line, *after[: rng.randint(0, 45)], own[1]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _found_words(docs, len(texts), group) == _repeated_words(texts)


def test_frequent_passages_repeated_inside_documents_equal_brute_force(spark):
    rng = random.Random(21)
    common = _words(rng, 70)
    texts = [" ".join([_words(rng, 60), common, _words(rng, 60), common, _words(rng, 60)]) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _found_words(docs, len(texts), 8) == _repeated_words(texts)


@pytest.mark.parametrize("group", [repeats.GROUP, 2])
def test_a_document_without_an_id_comes_first(spark, group):
    rng = random.Random(22)
    passage = _words(rng, 100)
    rows = [(i, f"{_words(rng, 60)} {passage} {_words(rng, 60)}") for i in (3, None, 1, 2)]
    found = repeats.shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), group=group).collect()
    assert sorted((r["id"], [tuple(p) for p in r["passages"]]) for r in found) == [(i, [(60, 100, None)]) for i in (1, 2, 3)]


@pytest.mark.parametrize("group", [repeats.GROUP, 40, 3, 1])
def test_the_split_of_frequent_phrases_does_not_change_results(spark, group):
    """Passages and the earliest document that shares each of them, against a lookup of every run of 50 words."""
    rng = random.Random(5)
    short = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 2))) for _ in range(n))
    passages = [short(n) for n in (50, 51, 60, 90, 300, 49, 30, 120)]
    texts = [f"{short(rng.randint(0, 80))} {passages[i % 8]} {short(rng.randint(0, 4))} {rng.choice(passages)}\t{short(rng.randint(0, 80))}" for i in range(120)]
    texts += [None, "", *texts[5:7] * 6]
    ids = [None if i == 40 else i for i in range(len(texts))]
    first, expected = {}, {}
    for i in sorted(range(len(texts)), key=lambda i: (ids[i] is not None, i)):
        words, found = (texts[i] or "").split(), []
        runs = [" ".join(words[k : k + 50]) for k in range(len(words) - 49)]
        for k, run in enumerate(runs):
            owner = first.setdefault(run, i)
            if owner != i:
                if found and k <= found[-1][0] + found[-1][1]:
                    start, _, earlier = found.pop()
                else:
                    start, earlier = k, ids[owner]
                found.append((start, k + 50 - start, None if None in (earlier, ids[owner]) else min(earlier, ids[owner])))
        if found:
            expected[ids[i]] = found
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    assert {r["id"]: [tuple(p) for p in r["passages"]] for r in repeats.shared_passages(docs, group=group).collect()} == expected


def test_frequent_phrases_are_counted_in_small_parts(spark, monkeypatch):
    """Stretches that go on over many parts are counted in full."""
    monkeypatch.setattr(frequent_phrases, "_PART_ROWS", 10)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        test_frequent_passages_repeated_inside_documents_equal_brute_force(spark)
        test_passages_around_a_common_phrase_equal_brute_force(spark, 8)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_counting_frequent_phrases_does_not_hold_a_whole_partition(monkeypatch):
    monkeypatch.setattr(frequent_phrases, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    read = 0

    def batches():
        nonlocal read
        for _ in range(50):
            read += 1
            yield pa.record_batch({"side": pa.array([0] * 10, pa.int32()), "phrase": [1] * 10, "words": [b"abcdef"] * 10, "id": range(10), "row": range(10), "at": pa.array([0] * 10, pa.int32())})

    next(frequent_phrases._shared_stretches(5, 3, 30, batches()))
    assert read == 3
