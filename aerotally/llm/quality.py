"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

Under the model, one document is preferred to another with probability ``sigmoid(u - v)``, where
``u`` and ``v`` are their utilities (Bradley and Terry, Biometrika 1952). A utility is a sum of
piecewise linear functions of the text's signals, so it is fitted by minimizing logistic loss on
pairwise feature differences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.arrays import to_list_array, from_list_array
from aerotally.llm.quality_signals import SIGNAL_NAMES, compute_signals
from aerotally.llm.tables import settle
from aerotally.llm.tasks import map_text_column
from aerotally.llm.training import fit_logistic, sample_labels, sigmoid, join_texts

_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.98, 1)
_PAIR_BATCH_SIZE = 4096
# Utilities are bounded and rounded, so their exact histogram stays small for any corpus size.
_UTILITY_DECIMALS = 3


@dataclass(frozen=True)
class Ranker:
    """Piecewise linear utility model with ``knots`` per signal and one weight per segment."""

    knots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, signals: np.ndarray, winners: np.ndarray, losers: np.ndarray
    ) -> Ranker:
        """Fit on preference pairs, where ``winners`` and ``losers`` index rows of ``signals``."""
        knot_samples = signals if len(signals) else np.zeros((1, len(SIGNAL_NAMES)))
        knots = np.quantile(knot_samples, _KNOT_QUANTILES, axis=0).T
        features = _piecewise_linear_features(signals, knots)

        def iter_feature_diffs() -> Iterator[np.ndarray]:
            for start in range(0, len(winners), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                yield features[winners[batch]] - features[losers[batch]]

        return cls(
            knots,
            fit_logistic(iter_feature_diffs, np.zeros(features.shape[1]), ridge=1.0),
        )

    def utilities(self, signals: np.ndarray) -> np.ndarray:
        """Compute the utility of each row of ``signals``."""
        return np.round(
            _piecewise_linear_features(signals, self.knots) @ self.weights,
            _UTILITY_DECIMALS,
        )

    def utility(self, docs: DataFrame) -> Column:
        """Return a column with the utility of each row's ``text``."""
        return map_text_column(
            docs,
            lambda texts: pa.array(self.utilities(compute_signals(texts))),
            "double",
        )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated ranker: ``intercept + slope * utility`` is the log-odds of high quality."""

    ranker: Ranker
    intercept: float = 0.0
    slope: float = 1.0


def fit_preferences(
    docs: DataFrame, preferences: DataFrame, *, max_pairs: int = 50_000
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser`` document IDs.

    Pairs are not deduplicated. Pairs with a null or unknown ID are dropped.
    """
    pairs = preferences.select(
        *(F.col(name).cast("long") for name in ("winner", "loser"))
    ).dropna()
    pairs = pairs.orderBy(F.xxhash64("winner", "loser"), "winner", "loser").limit(
        max_pairs
    )
    referenced_ids = pairs.select(
        F.explode(F.array("winner", "loser")).alias("doc_id")
    ).distinct()
    sample, signals = _collect_signals(join_texts(referenced_ids, docs, 2 * max_pairs))
    doc_ids = sample["doc_id"].to_numpy()
    pair_ids = np.array([c.to_numpy() for c in pairs.toArrow().columns])
    return Ranker.fit(
        signals,
        *np.searchsorted(doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]),
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    pairs_per_row: int = 3,
) -> QualityModel:
    """Fit a model on at most ``max_rows`` documents with a 0 or 1 ``quality`` in ``labels``.

    Each positive example is paired with a few negatives, sampled with a fixed seed. If either class
    is missing, there are no pairs and all documents get the same utility.
    """
    labelled = join_texts(sample_labels(labels, "quality", max_rows), docs, max_rows)
    sample, signals = _collect_signals(labelled)
    is_positive = sample["label"].to_numpy() == 1
    rng = np.random.default_rng(0)
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    n_pairs = (
        pairs_per_row * len(is_positive) if len(positives) and len(negatives) else 0
    )
    ranker = Ranker.fit(
        signals,
        *(
            rng.permutation(np.resize(indices, n_pairs))
            for indices in (positives, negatives)
        ),
    )

    features = np.column_stack([np.ones(len(signals)), ranker.utilities(signals)])
    signed_features = np.where(is_positive[:, None], features, -features)
    return QualityModel(
        ranker,
        *fit_logistic(lambda: [signed_features], np.array([0.0, 1.0]), 0.01).tolist(),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    reject_share: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``utility``, a ``score`` from 0 to 1 and a ``kept`` flag for each row.

    The threshold is the ``reject_share`` quantile of all utilities. ``reject_share`` defaults to
    the fraction of rows the model expects to be low quality. The score is the probability of being
    preferred to a document at the threshold, with the odds scaled so that the threshold maps to
    ``pass_mark``.

    Every row is scored individually regardless of its ID, and null text is treated as empty. Rows
    with equal utility get the same result, and ties at the quantile are all kept.
    """
    if not 0 < pass_mark < 1 or not 0 <= (reject_share or 0) <= 1:
        raise ValueError("pass_mark and reject_share must lie between 0 and 1")
    scored = settle(docs.select("doc_id", model.ranker.utility(docs).alias("utility")))
    histogram = scored.groupBy("utility").count().toArrow().sort_by("utility")
    values, counts = (column.to_numpy() for column in histogram.columns)
    if reject_share is None:
        n_rejected = round(counts @ sigmoid(-model.intercept - model.slope * values))
    else:
        n_rejected = math.floor(reject_share * counts.sum())

    # Use midpoints between utilities so that rounding cannot move a row across the threshold.
    edges = np.concatenate(
        [values[:1] - 1, (values[1:] + values[:-1]) / 2, [0.0][len(values) :]]
    )
    threshold = edges[
        min(
            np.searchsorted(np.cumsum(counts), n_rejected, side="right"), len(edges) - 1
        )
    ]
    logit = F.col("utility") - float(threshold) + math.log(pass_mark / (1 - pass_mark))
    score = 1 / (1 + F.exp(-logit))
    return scored.withColumns({"score": score, "kept": score >= pass_mark})


def _piecewise_linear_features(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each signal as its position between each pair of adjacent knots, clipped to [0, 1]."""
    widths = np.maximum(np.diff(knots), 1e-9)
    features = np.clip((signals[:, :, None] - knots[:, :-1]) / widths, 0, 1)
    return features.reshape(len(signals), widths.size)


def _collect_signals(sample: DataFrame) -> tuple[pa.Table, np.ndarray]:
    """Collect a bounded sample, deduplicated and sorted by ID, along with its signal matrix."""

    def compute_signal_lists(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_signals(texts).ravel(),
            len(SIGNAL_NAMES) * np.arange(len(texts) + 1),
        )

    with_signals = sample.withColumn(
        "signals", map_text_column(sample, compute_signal_lists, "array<double>")
    )
    group_cols = [name for name in sample.columns if name != "text"]
    deduplicated = with_signals.groupBy(*group_cols).agg(
        F.max("signals").alias("signals")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    return table, from_list_array(table["signals"])[0].reshape(
        len(table), len(SIGNAL_NAMES)
    )
