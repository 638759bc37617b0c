"""Packing, the quality classifier and vector search, on made-up rows and the labelled sample."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm import packing, quality, topk


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts; one spells a special token.
    texts = [None, "", "It's <|endoftext|> here", "a\x1cb 'tis WE'RE", "word " * 9000, *[f"text {i} " * (i % 60) for i in range(300)]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)], "doc_id long, text string, length int")
    rows = packing.pack(packing.token_pieces(docs, path, with_ids=True), ["doc_id", "piece"]).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])[:: 2 if i == 3 else 1]
        assert [t for r in own for t in r["ids"]] == ids
        assert [r["length"] for r in own[:-1]] == [4096] * (len(own) - 1)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(places) <= -(-sum(r["length"] for r in rows) // 4096) + 1


def test_words_without_an_end_or_with_two_keep_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = ["\u3000", "one", "two", "word\u201d", "three"]
    own = [np.array(Tokenizer.from_file(path).encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert packing.WordTokenizer(path)._encode_parts(words) == own


def test_plans_hold_every_count():
    rng = np.random.default_rng(0)
    for counts in ({}, {4096: 3}, {1: 1}, {3000: 10}, {2049: 5, 2047: 5}, {int(k): int(n) for k, n in zip(rng.integers(1, 4097, 500), rng.integers(1, 50, 500))}):
        held = dict.fromkeys(counts, 0)
        for contents, n in packing.plan_sequences(counts, rounds=50):
            assert sum(k * t for k, t in contents) <= 4096 and n > 0
            for k, t in contents:
                held[k] += t * n
        assert held == counts
    assert sum(n for _, n in packing.plan_sequences({2049: 5, 2047: 5})) == 5


def test_plans_of_long_pieces_come_close_to_the_lower_bound():
    """Two to five pieces fill a sequence here, which best fit alone packs 5% above the bound."""
    lengths, counts = np.unique(np.random.default_rng(0).integers(700, 1900, 100_000), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist())))
    least = -(-int((lengths * counts).sum()) // packing.CAPACITY)
    assert least == 31_715 and sum(n for _, n in plan) <= 32_000


def test_quality_on_held_out_labels(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    model = quality.fit(docs, labels)
    scored = docs.join(labels, "doc_id").where(quality.held_out(F.col("doc_id"))).select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    right = [(r["score"] >= quality.THRESHOLD) == bool(r["quality"]) for r in scored]
    assert sum(right) / len(right) > 0.9
    assert all(r["score"] >= quality.THRESHOLD for r in scored if r["quality"])
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string").select(quality.quality_score(F.col("text"), model)).collect()
    assert odd[0] == odd[1] and all(0 <= r[0] <= 1 for r in odd)


def test_long_texts_are_scored_as_in_one_piece(monkeypatch):
    rng = np.random.default_rng(0)
    model = quality.train(["good text here"] * 8 + ["%%% ### &&&"] * 8, [1] * 8 + [0] * 8, steps=5)
    text = "".join(rng.choice(list("abc #"), 5000))
    whole = quality.score_text(text, model)
    monkeypatch.setattr(quality, "_BYTES_AT_ONCE", 512)
    assert abs(quality.score_text(text, model) - whole) < 1e-6


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES_PER_TASK", 100)
    monkeypatch.setattr(topk, "QUERIES_PER_TASK", 3)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (700, 40)).astype(np.float32)
    vectors[50:80] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, []), (1100, [1.0, None]), (1200, [float("nan")] * 40), (1300, [0.5, 0.5]), (None, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, v array<float>").select("vec_id", topk.scaled(F.col("v")).alias("vector"))
    found = {}
    for r in topk.top_neighbours(frame, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64)
    assert sorted(found) == list(range(0, 700, 100))
    for q in found:
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert [found[q][n] for n in range(1, 11)] == [(i, scores[i]) for i in best]
