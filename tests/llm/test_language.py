"""Language identification: held-out accuracy on the sample, n-gram counts against a plain count, odd rows."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from playmart.llm import language


def test_held_out_documents_get_their_language(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.identified_documents(spark, sf01).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == docs.count()
    tested = [r for r in found if r["held_out"]]
    assert np.mean([r["lang"] == r["lang_pred"] for r in tested]) > 0.95 and len(tested) > 200
    assert all(0 <= r["score"] <= 1 for r in found)


def test_ngrams_are_counted_over_the_whole_text(monkeypatch):
    text = "Ab ab, 12 Éa" * 50
    at, damped = language.ngram_counts(text)
    data = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ").encode()
    grams = Counter(data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1))
    assert sorted(np.round(np.exp(damped - 1)).astype(int)) == sorted(grams.values())
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 7)
    again = language.ngram_counts(text)
    assert (again[0] == at).all() and np.allclose(again[1], damped)


def test_texts_without_letters_and_strange_texts(spark):
    # Made-up texts in two kinds of gibberish.
    texts = [("aba bab aab " * 5 + "ab" * i, "x") for i in range(20)] + [("xyx yxy xxy " * 5 + "xy" * i, "y") for i in range(20)]
    model = language.train([t for t, _ in texts], [lang for _, lang in texts])
    rows = [(None,), ("",), ("12 !? ²",), ("baab abab",), ("yx xy",), ("言語" * 20,)]
    found = [r[0] for r in spark.createDataFrame(rows, "t string").select(language.language(F.col("t"), model)).collect()]
    assert [r["lang"] for r in found[:5]] == ["und", "und", "und", "x", "y"]
    assert found[5]["lang"] in ("x", "y") and [r["rejected"] for r in found] == [True] * 3 + [found[3]["rejected"], found[4]["rejected"], True]
    assert language.train([None, "12"], ["x", "y"]) is None and language.identify("text", None) == ("und", 0.0, True)
    assert language.fit(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")) is None
