"""Test quality ranking from pairwise preferences and filtering by a corpus-wide quantile."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerotally.llm.jobs import quality_scores
from aerotally.llm.quality import (
    QualityModel,
    fit_preferences,
    fit_quality,
    score_quality,
)
from aerotally.llm.quality_signals import SIGNAL_NAMES, compute_signals
from aerotally.llm.training import fit_logistic, sample_labels, sigmoid
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words


def test_batched_signals_match_per_text_signals():
    texts = ["Go go GO go!", None, "go! go!", "", "a b c d e a b c d e"]
    batched = compute_signals(pa.array(texts))
    per_text = [compute_signals(pa.array([text], pa.string()))[0] for text in texts]
    assert np.array_equal(batched, per_text) and not batched[1].any()
    first, last = (
        dict(zip(SIGNAL_NAMES, row, strict=True)) for row in batched[[0, -1]]
    )
    assert (first["upper_case"], first["stutters"], first["repeated_pairs"]) == (
        0.25,
        0.5,
        0.25,
    )
    assert (last["repeated_words"], last["repeated_phrases"]) == (0.5, 0.1)


def test_pairwise_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < sigmoid(differences @ true_weights)
    signed_differences = np.where(first_wins[:, None], differences, -differences)
    fitted_weights = fit_logistic(
        lambda: np.array_split(signed_differences, 4), np.zeros(3), ridge=1.0
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_learns_ranking_from_preferences_and_filters_by_quantile(spark):
    def make_noisy_text(noise_level):
        return " ".join(
            w + "###" * (n < noise_level)
            for n, w in enumerate(generate_words(noise_level, 200))
        )

    docs = documents(spark, ((n, make_noisy_text(n)) for n in range(200)))
    rng = random.Random(0)
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(3000)] + [
        (1, None),
        (1, 999),
    ]
    ranker = fit_preferences(
        docs, spark.createDataFrame(pairs, "winner long, loser long")
    )
    held_out_df = docs.where("doc_id % 2 = 1")
    scored_rows = collect_sorted_rows(
        score_quality(
            held_out_df, QualityModel(ranker), reject_share=0.25, pass_mark=0.3
        )
    )
    doc_ids, utilities, scores, keep_mask = map(
        np.array, zip(*scored_rows, strict=True)
    )
    assert np.corrcoef(doc_ids, utilities)[0, 1] < -0.97
    assert (
        keep_mask.sum() == 75
        and utilities[keep_mask].min() > utilities[~keep_mask].max()
    )
    assert np.array_equal(keep_mask, scores >= 0.3)


def test_label_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0), (5, 7)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    assert collect_sorted_rows(sample_labels(labels, "quality", 10)) == [(1, 1), (4, 0)]
    assert sample_labels(labels, "quality", 1).count() == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scored_df = score_quality(docs, fit_quality(docs, labels))
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    untrained_model = fit_quality(docs, labels.limit(0))
    assert score_quality(docs, untrained_model).where("kept").count() == len(
        EDGE_CASE_ROWS
    )
    assert score_quality(documents(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet")
    eval_df = quality_scores(spark, large).where("held_out").join(labels, "doc_id")
    keep_rate_by_label = dict(
        eval_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05
