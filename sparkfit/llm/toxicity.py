"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: each weight has its own learning rate, and an L1
penalty keeps only weights with lasting evidence, so the model is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.samples import labelled_sample
from sparkfit.llm.text import blocks, id_field, mix, raw, word_hashes

HASH_BITS = 20
MAX_TRAINING_ROWS = 12_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.01

# Upper-case ASCII letters become lower case; ASCII punctuation becomes a space.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def features(text: bytes) -> np.ndarray:
    """Hashed words, word pairs and pairs with one word skipped, as weight indices."""
    words = mix(word_hashes(text.translate(FOLD).split()))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    return (np.concatenate([words, pairs, skips]) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def fit_ftrl(texts: list[bytes], labels: list[int]) -> tuple[np.ndarray, float]:
    """Weights by index and the intercept, fitted in the given order of the texts."""
    found = [np.unique(features(text)).astype(np.int32) for text in texts]
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    bias_z = bias_n = 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def bias():
        return -bias_z / ((BETA + np.sqrt(bias_n)) / ALPHA)

    for _ in range(EPOCHS):
        for at, label in zip(found, labels):
            w = weights(z[at], n[at])
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + bias(), -35, 35))) - label
            square = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / ALPHA * w
            n[at] += square
            bias_z += gradient - (np.sqrt(bias_n + square) - np.sqrt(bias_n)) / ALPHA * bias()
            bias_n += square
    return weights(z, n), float(bias())


def fit(docs: DataFrame, labels: DataFrame, usable=None, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Fit on at most ``max_rows`` labelled documents; returns the weights that are not 0.

    ``labels`` has doc_id and toxic (0 or 1).  The bounded sample is fitted by one task.
    The intercept has index -1.  Without labelled rows there are no weights.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows, usable=usable)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column("id").to_pylist(), b.column("label").to_pylist(), raw(b, "text"))]
        if not rows:
            return
        order = np.argsort(mix(np.array([r[0] for r in rows], np.int64).view(np.uint64)), kind="stable")
        weights, bias = fit_ftrl([rows[i][2] for i in order], [rows[i][1] for i in order])
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(weights[at], bias), pa.float64())], ["feature", "weight"]
        )

    return sample.repartition(1).mapInArrow(train, "feature int, weight double")


def score(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text: columns ``id_col`` and score, from 0 to 1.

    Only the text is read.  A null or empty text scores as one without features; with an
    empty model every text scores 0.5.  Each input row gives one output row, repeated and
    null ids included.
    """
    # At most 2 ** HASH_BITS weights and the intercept.
    pairs = [(r.feature, r.weight) for r in model.collect()]
    bias = sum(w for i, w in pairs if i < 0)
    sparse = docs.sparkSession.sparkContext.broadcast([(i, w) for i, w in pairs if i >= 0])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << HASH_BITS)
        for i, w in sparse.value:
            weights[i] = w
        for block in blocks(batches, "text"):
            scores = []
            for text in raw(block, "text"):
                at = features(text)
                total = weights[np.unique(at[weights[at] != 0])].sum() + bias
                scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pa.RecordBatch.from_arrays([block.column("id").combine_chunks(), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(apply, f"{id_field(docs, id_col)}, score double").withColumnRenamed("id", id_col)
