"""Bounded training samples of labelled documents, and a small calibration model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.texts import staged


def _known_labels(labels: DataFrame, label_column: str, id_column: str) -> DataFrame:
    return labels.filter(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("doc_id")).agg(F.max(label_column).alias("label"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, max_per_class: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return (doc_id, text, label) for about ``max_per_class`` documents of each class, 0 and 1.

    Documents are chosen by a hash of their id, among all labelled ones. Null
    labels are ignored; a document labelled twice counts as 1 if either says so.
    The sample is written once, since training reads it several times.
    """
    known = _known_labels(labels, label_column, id_column)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, min(1.0, max_per_class / n)).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # At most about two classes of max_per_class short rows are broadcast.
    return staged(rows.join(F.broadcast(chosen), "doc_id"), f"sample_{label_column}")


def sampling_shift(docs: DataFrame, labels: DataFrame, label_column: str, sample: DataFrame, id_column: str = "doc_id") -> float:
    """Log-odds of class 1 among all labelled ``docs``, less those in their sample, which holds both classes."""
    every = docs.select(F.col(id_column).alias("doc_id")).join(_known_labels(labels, label_column, id_column), "doc_id")
    total, drawn = ({r["label"]: r["count"] for r in rows.groupBy("label").count().collect()} for rows in (every, sample))
    return float(np.log(total[1] / total[0]) - np.log(drawn[1] / drawn[0]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - labels) / max(len(x), 1) + ridge @ weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x / max(len(x), 1) + ridge
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
