"""A text quality score from a small convolutional network over bytes.

The text's bytes are cut into chunks of ``CHUNK`` that overlap by half and cover
the whole text.  ``FILTERS`` learned filters, each ``WIDTH`` bytes wide, run over
every chunk; their mean activation in a chunk says how much of the chunk looks
like the filter's pattern.  Over the chunks, each filter's largest mean is kept
(max-pooling), and a logistic unit combines these into one probability.

The first layer reads its weights from a table by byte value, so a filter costs
one table row for each byte.  Training runs on the driver over a bounded number
of labelled texts (``TRAINING_ROWS``); scoring runs in Arrow batches on the
executors with a model of a few kilobytes.

Defined results: a null text is an empty one, and all empty texts get one score.
Rows without a label are never trained on.  Repeated rows get equal scores.  Without
labels of both kinds there is no model, and every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 256
FILTERS = 12
WIDTH = 4
TRAINING_ROWS = 4000
TRAINING_STEPS = 700
#: Labelled texts with more characters are not among those trained on, which bounds what training holds.
TRAINING_CHARS = 200_000
_BATCH = 16
THRESHOLD = 0.3
_BYTES_AT_ONCE = 1 << 18


@dataclass
class Model:
    """``table``: WIDTH x 256 x FILTERS weights of the filters; ``bias``: theirs; ``out``: of the logistic unit, its bias last."""

    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray


def _bytes(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    return np.concatenate([data, np.zeros(max(WIDTH, CHUNK // 2 - len(data)), np.uint8)])


def _activations(data: np.ndarray, model: Model) -> np.ndarray:
    """Positions x filters, after the rectifier."""
    n = len(data) - WIDTH + 1
    total = np.take(model.table[0], data[:n], axis=0)
    for k in range(1, WIDTH):
        total += np.take(model.table[k], data[k : k + n], axis=0)
    total += model.bias
    return np.maximum(total, 0, out=total)


def _chunk_means(data: np.ndarray, model: Model) -> np.ndarray:
    """Overlapping chunks x filters: means over two neighbouring half chunks."""
    half = CHUNK // 2
    positions = len(data) - WIDTH + 1
    sums = []
    step = _BYTES_AT_ONCE // half * half
    for start in range(0, positions, step):
        active = _activations(data[start : min(start + step, positions) + WIDTH - 1], model)
        sums.append(np.add.reduceat(active, np.arange(0, len(active), half), axis=0))
    sums = np.concatenate(sums)
    counts = np.full(len(sums), half)
    counts[-1] = positions - half * (len(sums) - 1)
    if len(sums) == 1:
        return sums / half
    # The last chunk ends with the text; a short rest only counts with its neighbour.
    return (sums[:-1] + sums[1:]) / (counts[:-1] + counts[1:])[:, None]


def _probability(pooled: np.ndarray, model: Model) -> float:
    return float(1 / (1 + np.exp(-np.clip(pooled @ model.out[:-1] + model.out[-1], -30, 30))))


def score_text(text: str | None, model: Model) -> float:
    """Probability that the text is of good quality."""
    return _probability(_chunk_means(_bytes(text), model).max(axis=0), model)


def train(texts: list[str], labels: list[int], steps: int = TRAINING_STEPS, seed: int = 0, rate: float = 0.01) -> Model:
    """Fits the network by Adam, one small batch of texts at a time."""
    rng = np.random.default_rng(seed)
    model = Model(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), np.zeros(FILTERS + 1, np.float32)
    )
    model.out[:-1] = rng.normal(0, 0.5, FILTERS)
    weights = [model.table, model.bias, model.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    data = [_bytes(t) for t in texts]
    half = CHUNK // 2
    order = np.empty(0, np.int64)
    for step in range(1, steps + 1 if data else 1):
        while len(order) < _BATCH:
            order = np.append(order, rng.permutation(len(data)))
        batch, order = order[:_BATCH], order[_BATCH:]
        grads = [np.zeros_like(w) for w in weights]
        for i in batch:
            means = _chunk_means(data[i], model)
            top, pooled = means.argmax(axis=0), means.max(axis=0)
            error = _probability(pooled, model) - labels[i]
            grads[2] += error * np.append(pooled, 1)
            # Only each filter's strongest chunk has a share in the score.
            for chunk in np.unique(top):
                own = np.flatnonzero(top == chunk)
                piece = data[i][chunk * half : (chunk + 2) * half + WIDTH - 1]
                positions = len(piece) - WIDTH + 1
                active = (_activations(piece, model)[:, own] > 0) * (error * model.out[own] / max(half, positions))
                grads[1][own] += active.sum(axis=0)
                for k in range(WIDTH):
                    for f, column in zip(own, active.T):
                        grads[0][k, :, f] += np.bincount(piece[k : k + positions], column, 256)
        for w, g, m, v in zip(weights, grads, first, second):
            g /= _BATCH
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def quality_score(text: Column, model: Model | None) -> Column:
    """The model's score of a text column, 0 to 1; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, model) for t in texts], dtype="float64")

    return of(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Trains on ``rows`` labelled documents at most, chosen by a hash of their id; held-out ones never count.

    None if they do not have labels of both kinds.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    pairs = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARS).select("text", "quality").collect()
    pairs = sorted((r["text"] or "", int(r["quality"])) for r in pairs)
    if len({q for _, q in pairs}) < 2:
        return None
    return train([t for t, _ in pairs], [q for _, q in pairs])


def scored_documents(spark, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
