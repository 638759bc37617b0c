"""The language of texts, by the nearest of several centroids per language.

A text becomes a vector of its letters' n-grams (one to three bytes, lower case),
counted over the whole text, damped by a logarithm and weighted by how few
training texts have them (TF-IDF), with length one.  The training texts of each
language are clustered by cosine; a language's centroids then stand for its
different kinds of text.  A text gets the language of the centroid with the
largest cosine.  It is rejected if it lies further from that centroid than every
training text of the centroid did.

Training reads about ``TRAINING_ROWS`` texts of every language, chosen by a hash,
each of ``TRAINING_CHARS`` characters at most.  Scoring runs in Arrow batches on
the executors with a model of a few megabytes.

Defined results: a text that is null or has no letter has language ``und`` and
score 0, and is rejected.  So is every text if nothing could be learned.  Repeated
rows get equal results; equal cosines go to the language that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 600
#: Longer texts are not among those trained on.
TRAINING_CHARS = 50_000
#: Centroids of each language.
CENTROIDS = 3
UNKNOWN = "und"
_BITS = 15
_LONGEST = 3
_CLUSTER_ROUNDS = 8
_BYTES_AT_ONCE = 1 << 20
_LETTER = regex.compile(r"\p{L}").search
#: Letters and bytes beyond ASCII as they are, all else as a blank.
_KEPT = np.where([chr(b).isalpha() if b < 128 else True for b in range(256)], np.arange(256), 32).astype(np.uint32)


@dataclass
class Model:
    """``languages`` and ``least`` cosine by centroid; ``centroids``: n-gram hashes x centroids, weighted; ``weights`` of the n-grams."""

    languages: list[str]
    least: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, damped counts) of a text's n-grams."""
    data = _KEPT[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)]
    total = np.zeros(1 << _BITS, np.int64)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        part = data[start : start + _BYTES_AT_ONCE + _LONGEST - 1]
        gram = np.zeros(len(part), np.uint32)
        for n in range(1, _LONGEST + 1):
            gram = gram[: len(part) - n + 1] * np.uint32(257) + part[n - 1 :]
            own = gram[:_BYTES_AT_ONCE]
            total += np.bincount((own * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(32 - _BITS), minlength=1 << _BITS)
    at = np.flatnonzero(total)
    return at, 1 + np.log(total[at]).astype(np.float32)


def _clusters(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(centroids of length one, every vector's cosine and centroid) by repeated assignment to the nearest."""
    # To begin with, vectors as far from the mean as each other go together.
    order = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    centres = np.stack([vectors[part].mean(axis=0) for part in np.array_split(order, min(k, len(order)))])
    for _ in range(_CLUSTER_ROUNDS):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([vectors[nearest == c].mean(axis=0) for c in np.unique(nearest)])
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres, vectors @ centres.T


def train(texts: list[str], languages: list[str], centroids: int = CENTROIDS) -> Model | None:
    """Learns the centroids of every language; None without a text that has a letter."""
    known = [(lang, *ngram_counts(text)) for text, lang in zip(texts, languages) if _LETTER(text or "")]
    if not known:
        return None
    found = np.bincount(np.concatenate([at for _, at, _ in known]), minlength=1 << _BITS)
    weights = (np.log((1 + len(known)) / (1 + found)) + 1).astype(np.float32)
    names, least, columns = [], [], []
    for lang in sorted({lang for lang, _, _ in known}):
        own = [(at, n) for name, at, n in known if name == lang]
        vectors = np.zeros((len(own), 1 << _BITS), np.float32)
        for row, (at, n) in zip(vectors, own):
            row[at] = n * weights[at]
            row /= np.linalg.norm(row)
        centres, cosines = _clusters(vectors, centroids)
        nearest = cosines.argmax(axis=1)
        for c, centre in enumerate(centres):
            names.append(lang)
            least.append(cosines[nearest == c, c].min(initial=1.0))
            columns.append(centre)
    return Model(names, np.array(least), np.stack(columns, axis=1) * weights[:, None], weights)


def identify(text: str | None, model: Model | None) -> tuple[str, float, bool]:
    """(language, cosine, whether the text lies too far from what was learned)."""
    if model is None or not _LETTER(text or ""):
        return UNKNOWN, 0.0, True
    at, n = ngram_counts(text)
    cosines = n @ model.centroids[at] / np.linalg.norm(n * model.weights[at])
    best = int(cosines.argmax())
    return model.languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < model.least[best])


def language(text: Column, model: Model | None) -> Column:
    """Struct (lang, score, rejected) for a text column."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t, model) for t in texts], columns=["lang", "score", "rejected"])

    return of(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Learns from about ``rows`` documents of every value of ``lang``; held-out ones never count."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).where(F.length("text") <= TRAINING_CHARS).select("text", "lang")
    counts = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    n = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("lang"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * n < F.lit(rows << 30)
    # A text that many rows repeat is trained on once.
    pairs = known.where(drawn).select("lang", "text").distinct().collect()
    pairs = sorted((r["lang"], r["text"]) for r in pairs)
    return train([t for _, t in pairs], [lang for lang, _ in pairs])


def identified_documents(spark, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs)
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
