"""Test the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aerotally.llm import jaccard_join as joining
from aerotally.llm.jaccard_join import drop_near_duplicates, jaccard_join
from aerotally.llm.jobs import near_duplicate_groups
from aerotally.llm.voronoi import ShingleSets, JaccardSpace
from tests.compare import assert_matches_reference_sql, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_words


def compare_pairs_brute_force(texts, width=5, percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}
    components, degrees = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return [
        (d, len(shingles[d]), min(components[d]), degrees[d]) for d in sorted(texts)
    ]


def make_near_duplicate_corpus():
    """Build a corpus of exact duplicates and near-duplicates.

    Includes a dense cluster, a sparse cluster, a chain of overlapping documents,
    and pairs at the similarity threshold.
    """
    rng, texts = random.Random(4), []
    texts += [generate_words(1, 80)] * 20 + [
        [*generate_words(1, 80), f"tail{n}"] for n in range(40)
    ]
    for n in range(60):
        edited = generate_words(1, 80)
        for position in rng.sample(range(80), rng.randint(1, 4)):
            edited[position] = f"edit{n % 7}"
        texts.append(edited)
    texts += [generate_words(2, 900)[start : start + 60] for start in range(0, 800, 7)]
    texts += [
        generate_words(3, 44),
        generate_words(3, 34),
        generate_words(4, 45),
        generate_words(4, 34),
        ["Few", "WORDS"],
        ["few", "words"],
    ]
    texts += [generate_words(5, 55) + generate_words(100 + n, n) for n in range(30)]
    rng.shuffle(texts)
    return {7 * i - 50: " ".join(words) for i, words in enumerate(texts)}


@pytest.mark.parametrize(
    ("options", "task_sets"), [({}, 1024), ({}, 12), ({"width": 2, "percent": 50}, 40)]
)
def test_links_and_components_match_brute_force_for_any_task_size(
    spark, options, task_sets
):
    texts = make_near_duplicate_corpus()
    result_df = jaccard_join(
        documents(spark, texts.items()), task_sets=task_sets, **options
    )
    assert collect_sorted_rows(result_df) == compare_pairs_brute_force(texts, **options)


def test_long_chain_is_joined_in_small_partitions(spark, monkeypatch):
    words = generate_words(0, 15_000)
    max_loads = []
    original_join_tiles = joining._join_tiles

    def spy_join_tiles(members_df, *args):
        max_loads.append(members_df.groupBy().max("load").head()[0])
        return original_join_tiles(members_df, *args)

    monkeypatch.setattr(joining, "_join_tiles", spy_join_tiles)
    rows = ((n, " ".join(words[7 * n : 7 * n + 60])) for n in range(2000))
    result_df = jaccard_join(documents(spark, rows), task_sets=100)
    assert collect_sorted_rows(result_df) == [
        (n, 56, 0, 1 if n in (0, 1999) else 2) for n in range(2000)
    ]
    assert max_loads[0] <= 200


@pytest.fixture(scope="module")
def stretches():
    """Return 700 overlapping ranges of shingle IDs, as Python sets and as `ShingleSets`."""
    rng = random.Random(0)
    ranges = [
        range(start, start + rng.randint(15, 25))
        for start in rng.choices(range(900), k=700)
    ]
    columns = {
        "passages": [list(s) for s in ranges],
        "weights": [[1] * len(s) for s in ranges],
    }
    return list(map(set, ranges)), ShingleSets(
        pa.table({"size": list(map(len, ranges)), **columns})
    )


@pytest.mark.parametrize("percent", [30, 60, 75, 90, 100])
def test_windowing_does_not_drop_or_duplicate_links(stretches, percent):
    python_sets, shingle_sets = stretches
    links = JaccardSpace(percent).links(shingle_sets, np.arange(700), np.arange(700))
    assert sorted(
        pair for left, right in links for pair in zip(left, right, strict=True)
    ) == [
        (a, b)
        for a, set_a in enumerate(python_sets)
        for b, set_b in enumerate(python_sets)
        if a != b and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]


def test_pivots_prune_most_comparisons_including_pivot_overhead(stretches, monkeypatch):
    comparison_counts = []
    original_intersections = ShingleSets.intersections

    def spy_intersections(shingle_sets, left, right):
        comparison_counts.append(len(left) * len(right))
        return original_intersections(shingle_sets, left, right)

    monkeypatch.setattr(ShingleSets, "intersections", spy_intersections)
    list(JaccardSpace(75).links(stretches[1], np.arange(700), np.arange(700)))
    assert sum(comparison_counts) < 700 * 700 / 4


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert collect_sorted_rows(jaccard_join(docs)) == compare_pairs_brute_force(
        EDGE_CASE_TEXTS
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted(
        r for r in EDGE_CASE_TEXTS.items() if r[0] != 6
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, medium):
    assert_matches_reference_sql(
        near_duplicate_groups(spark, medium), "near_duplicate_groups", medium
    )
