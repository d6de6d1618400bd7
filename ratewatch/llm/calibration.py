"""Labelled rows, and turning raw measurements into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_label(labels: DataFrame, column: str, usable: Column | None = None) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1), one row per document.

    Rows without an id or a 0/1 label are left out.  Where rows of one document disagree, 1 wins.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    if usable is not None:
        rows = rows.where(usable)
    return rows.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(column).cast("int").alias("label"))


def label_sample(labels: DataFrame, rows_per_class: int) -> DataFrame:
    """At most ``rows_per_class`` documents of each label, chosen by a hash of their ids."""
    order = F.xxhash64("doc_id")
    return labels.where("label = 0").orderBy(order, "doc_id").limit(rows_per_class).unionByName(
        labels.where("label = 1").orderBy(order, "doc_id").limit(rows_per_class)
    )


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the last one for a constant (Newton's method)."""
    x = np.column_stack([features, np.ones(len(features))])
    found = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - ridge * found
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(bend, slope)
        found += step
        if np.abs(step).max() < 1e-8:
            break
    return found


def probability(features: np.ndarray, found: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ found[:-1] + found[-1], -30, 30)))
