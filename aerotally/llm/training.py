"""Shared classifier training helpers: holdout split, label sampling and logistic regression."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.tables import valid_utf8_text
from aerotally.operators.skew import broadcast_if_small

_MAX_NEWTON_STEPS = 100


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout used only for evaluation; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label`` for at most ``max_rows`` documents, sampled by hash.

    Null ids, null labels and documents with conflicting labels are dropped.
    """
    labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    consistent_df = (
        labels_df.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
    )
    return (
        consistent_df.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def join_texts(sample: DataFrame, docs: DataFrame, max_rows: int) -> DataFrame:
    """Join ``text`` onto a sample of at most ``max_rows`` ids, dropping unmatched ids."""
    texts_df = docs.select(F.col("doc_id").cast("long"), valid_utf8_text())
    return texts_df.join(broadcast_if_small(sample, max_rows), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    iter_batches: Callable[[], Iterable[np.ndarray]], prior: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the weights that minimize the sum of ``log(1 + exp(-row @ weights))`` over all rows.

    ``iter_batches`` yields feature matrices, with each row multiplied by its label (+1 or -1).
    ``ridge`` is the strength of the L2 penalty toward ``prior``, which is the result if there are
    no rows. Uses Newton's method with step halving.
    """

    def compute_loss(weights: np.ndarray) -> float:
        penalty = ridge * np.sum((weights - prior) ** 2) / 2
        return penalty + sum(
            np.logaddexp(0, -rows @ weights).sum() for rows in iter_batches()
        )

    weights = prior.astype(float)
    best_loss = compute_loss(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = ridge * (weights - prior)
        hessian = ridge * np.eye(len(weights))
        for rows in iter_batches():
            error_prob = sigmoid(-rows @ weights)
            gradient -= error_prob @ rows
            hessian += (rows.T * (error_prob * (1 - error_prob))) @ rows
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= 1e-7 * (1 + best_loss):
            break
        while (new_loss := compute_loss(weights - step)) > best_loss:
            step /= 2
        weights, best_loss = weights - step, new_loss
    return weights
