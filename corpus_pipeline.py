"""Cleans a document corpus in stages and packs what is left into training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
in the shared folder and read again.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import packing, pseudonyms, quality, repeats, simhash
from playmart.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects.

    Null and empty texts are scored like any other.  Without labels of both kinds nothing can be learned, and every
    document stays.
    """
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if model is None:
        return docs
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates; null and empty texts are one group."""
    return simhash.first_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that an earlier document already has; null and short texts stay as they are."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str | None = None) -> DataFrame:
    """Replaces personal data by pseudonyms; equal values stay linked, between runs only with the same ``key``.

    Null texts stay null.
    """
    return docs.withColumn("text", pseudonyms.pseudonymise(F.col("text"), key)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces and their places in sequences of 4096 tokens; a null or empty text is one end token."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, path), ["doc_id", "piece", "ids_crc32"])


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("PII", hide_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """The packed sequences of the cleaned documents; ``key`` is the secret behind the pseudonyms, drawn anew if not given."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        kept = stage(spark, docs, sf_dir, key) if stage is hide_personal_data else stage(spark, docs, sf_dir)
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
