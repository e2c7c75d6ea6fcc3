"""Document quality from the text and from its site, by hierarchical empirical Bayes.

A logistic classifier gives each document's own evidence.  Sites and the paths below them
get posterior means of that evidence: a path is shrunk toward its site and a site toward
the whole collection, the more so the fewer documents it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.samples import labelled_sample
from sparkfit.llm.text import blocks, id_field, raw
from sparkfit.session import ensure_checkpoint_dir

MAX_TRAINING_ROWS = 10_000
N_FEATURES = 9
# How much of a site's deviation from the whole collection counts in a document's score.
SITE_WEIGHT = 0.5


def features(text: bytes) -> list[float]:
    """Shares of characters and words that tell prose from junk."""
    words = text.split()
    n = max(1, len(words))
    size = max(1, len(text))

    def share(chars: bytes, of: int) -> float:
        return min(1.0, (len(text) - len(text.translate(None, chars))) / of)

    return [
        1.0,
        share(b"#*$%&|<>{}", n),
        share(b"!", n),
        3 * share(bytes(range(65, 91)), size),
        share(b"0123456789", size),
        2 * share(b".?", n),
        len(set(words)) / n,
        min(2.0, len(text) / n / 8),
        min(1.0, len(words) / 50),
    ]


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights from at most ``max_rows`` documents labelled by ``quality``; zeros without any."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            rows = [features(text) for text in raw(block, "text")]
            yield pa.RecordBatch.from_arrays(
                [block.column("label").combine_chunks(), pa.array(rows, pa.list_(pa.float64()))], ["label", "features"]
            )

    rows = labelled_sample(docs, labels, "quality", max_rows).mapInArrow(extract, "label int, features array<double>").collect()
    if not rows:
        return np.zeros(N_FEATURES)
    return fit_logistic(np.array([r.features for r in rows]), np.array([r.label for r in rows], np.float64))


def _strength(groups: DataFrame, prior: Column) -> float:
    """Documents that a group's prior is worth, from the spread of group means around it."""
    mean = F.col("good") / F.col("n")
    row = groups.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(F.col("n") * (mean - prior) ** 2).alias("between"),
        F.sum(F.col("squares") - F.col("n") * mean**2).alias("within"),
    ).first()
    if not row.n or row.n <= row.groups:
        return 1.0
    within = max(row.within / (row.n - row.groups), 1e-6)
    between = max((row.between - row.groups * within) / row.n, within / 1e4)
    return within / between


def assess(
    docs: DataFrame, weights: np.ndarray, site: Column, path: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score all documents: ``id_col``, evidence, site_prior, score and kept.

    ``site`` names a document's site and ``path`` its part of the site; a null is a group of
    its own.  ``evidence`` is the text's own probability of being good, ``site_prior`` the
    posterior mean of its path, ``score`` both combined; documents of 0.5 or more are kept.
    Null and empty texts are judged as texts without words.  Each input row gives one
    output row, repeated and null ids included.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            x = np.array([features(text) for text in raw(block, "text")]).reshape(-1, N_FEATURES)
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [*[block.column(c).combine_chunks() for c in ("id", "site", "path")], pa.array(p, pa.float64())],
                ["id", "site", "path", "evidence"],
            )

    def key(value: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))

    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), key(site).alias("site"), key(path).alias("path"), F.col(text_col).alias("text"))
    rows = rows.mapInArrow(judge, f"{id_field(docs, id_col)}, site string, path string, evidence double").checkpoint()

    paths = rows.groupBy("site", "path").agg(
        F.count("*").alias("n"), F.sum("evidence").alias("good"), F.sum(F.col("evidence") ** 2).alias("squares")
    )
    sites = paths.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")])
    overall = sites.agg((F.sum("good") / F.sum("n")).alias("mean")).first().mean
    overall = 0.5 if overall is None else min(max(overall, 1e-4), 1 - 1e-4)
    strength = _strength(sites, F.lit(overall))
    sites = sites.select("site", ((F.col("good") + strength * overall) / (F.col("n") + strength)).alias("site_mean"))
    paths = paths.join(sites, "site")
    strength = _strength(paths, F.col("site_mean"))
    posterior = (F.col("good") + strength * F.col("site_mean")) / (F.col("n") + strength)
    paths = paths.select("site", "path", posterior.alias("site_prior"))

    def logit(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(p / (1 - p))

    total = logit(F.col("evidence")) + SITE_WEIGHT * (logit(F.col("site_prior")) - float(np.log(overall / (1 - overall))))
    score = 1 / (1 + F.exp(-total))
    return rows.join(paths, ["site", "path"]).select(
        F.col("id").alias(id_col), "evidence", "site_prior", score.alias("score"), (score >= 0.5).alias("kept")
    )
