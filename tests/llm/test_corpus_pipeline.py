"""The whole corpus pipeline on made-up documents with nulls, copies, shared passages and personal data."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_handle_odd_ones(spark, tmp_path):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    passage = words(80)
    texts = {i: words(60) for i in range(20)} | {20: f"{words(30)} {passage} {words(30)}", 21: f"{words(30)} {passage} {words(30)}", 22: None, 23: "", 24: f"{words(30)} jo@mail.example.com"}
    texts |= {30 + i: texts[0] for i in range(5)}
    rows = [(i, t, None, "s", 0) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    # Without labels nothing can be learned, so no document is rejected.
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert kept[0] == texts
    assert set(kept[1]) == set(range(23)) | {24}
    assert passage in kept[2][20] and passage not in kept[2][21] and all(kept[2][i] == texts[i] for i in range(20))
    assert "jo@mail.example.com" not in kept[3][24] and kept[3][24].endswith(".example.com") and kept[3][22] is None

    packed = corpus_pipeline.run(spark, str(tmp_path), key="made up")
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept[3])
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
