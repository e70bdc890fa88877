"""Test histogram-based top-k selection against a full sort of all scores."""

import math
import random

import pytest

from aerotally.llm.jobs import nearest_vectors
from aerotally.llm.top_k import quantize, top_k
from tests.compare import assert_matches_reference_sql, collect_sorted_rows


def search(spark, rows, k, scale=1, **options):
    input_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = quantize(
        input_df.selectExpr("*", "'extra' AS vector", "'extra' AS score"), scale
    )
    return collect_sorted_rows(
        top_k(vectors.where("vec_id % 2 = 0"), vectors, k, **options)
    )


def find_top_k_brute_force(vectors, k):
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 2 == 0):
        scores = {
            vec_id: sum(map(math.prod, zip(vectors[query_id], v, strict=False)))
            for vec_id, v in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("largest", "k", "bins"), [(1, 7, 3), (40, 500, 16), (2**28, 5, 4096)]
)
def test_handles_ties_oversized_k_and_large_scores_across_tiles(
    spark, largest, k, bins
):
    rng = random.Random(largest)
    vectors = {
        n: [rng.randint(-largest, largest) for _ in range(4)] for n in range(-20, 70)
    }
    vectors |= dict.fromkeys(range(0, 70, 3), vectors[0])
    rows = [(vec_id, [float(x) for x in vector]) for vec_id, vector in vectors.items()]
    actual = search(spark, rows, k, bins=bins, query_block=10, candidate_block=3)
    assert actual == find_top_k_brute_force(vectors, k)


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (0, [-0.01, 0.5]),
        (0, [-0.01, 0.5]),
        (1, [0.1]),
        (1, [0.3]),
        (2, []),
        (None, [1.0]),
    ]
    rows += [(3, [0.5, 0.5, 0.5]), *enumerate(invalid_embeddings, start=4)]
    assert search(spark, rows, 2, scale=4) == find_top_k_brute_force(
        {0: [-1, 2], 1: [1], 2: [], 3: [2, 2, 2]}, 2
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 3) == []


def test_rejects_scores_that_overflow_64_bits(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        search(spark, [(0, [1e10]), (1, [1e10])], 1)


def test_sample_embeddings_match_reference_sql(spark, medium):
    assert_matches_reference_sql(
        nearest_vectors(spark, medium), "nearest_vectors", medium
    )
