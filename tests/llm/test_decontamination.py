"""Test SimHash, the Hamming index and leak detection against reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from aerotally.llm.decontamination import (
    HammingIndex,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    window_simhashes,
)
from aerotally.llm.jobs import benchmark_leaks
from tests.compare import connect_duckdb, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words, generate_text


def benchmark(spark, rows):
    items = spark.createDataFrame(list(rows), "item_id long, text string")
    return items.selectExpr("*", "1 AS words", "2 AS wording")


def generate_fingerprints(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def find_leaks_brute_force(docs, items, threshold):
    """Yield the best window of each document-item pair whose score meets the threshold.

    Documents and items are given as lists of words.
    """

    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def cosine(item_counts, window_counts):
        def weighted_dot(left, right):
            return math.fsum(
                left[s] * right[s] / (item_freq[s] if s in item_counts else 1)
                for s in left
            )

        dot = weighted_dot(item_counts, window_counts)
        return dot and dot / math.sqrt(
            weighted_dot(item_counts, item_counts)
            * weighted_dot(window_counts, window_counts)
        )

    item_freq = Counter(shingle for item in items for shingle in count_shingles(item))
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            if (item_counts := count_shingles(item)).keys() & count_shingles(
                doc
            ).keys():
                ends = range(1, len(doc) + len(item))
                spans = [(max(end - len(item), 0), min(end, len(doc))) for end in ends]
                neg_score, start, end = min(
                    (-cosine(item_counts, count_shingles(doc[a:b])), a, b)
                    for a, b in spans
                )
                if -neg_score >= threshold:
                    yield doc_id, item_id, start, end - start, -neg_score


def run_find_leaks(spark, docs, items, **options):
    docs, items = (enumerate(map(" ".join, texts)) for texts in (docs, items))
    return find_leaks(documents(spark, docs), benchmark(spark, items), **options)


@pytest.mark.parametrize("sizes", [[1, 2, 13, 255], [40, 300, 9000]])
def test_simhash_bits_match_window_majority_vote(sizes):
    features = generate_fingerprints(0, 5000)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.vstack([np.zeros(64), bits]).cumsum(0)
    for size, simhashes in zip(sizes, window_simhashes(features, sizes), strict=True):
        majority = (
            2 * (prefix_sums[size:] - prefix_sums[: max(len(prefix_sums) - size, 0)])
            > size
        )
        assert simhashes.tobytes() == np.packbits(majority).tobytes()


@pytest.mark.parametrize("radius", [0, 3, 6, 11, 14])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    fingerprints = generate_fingerprints(1, 300)
    noise = (
        generate_fingerprints(2, 6000)
        & generate_fingerprints(3, 6000)
        & generate_fingerprints(4, 6000)
    )
    queries = np.concatenate([fingerprints, np.resize(fingerprints, 6000) ^ noise])
    matches = HammingIndex(fingerprints, radius).search(queries)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert {pair for a, b, _ in matches for pair in zip(a, b, strict=True)} == set(
        map(tuple, expected)
    )


@pytest.mark.parametrize("options", [{}, {"size_step": 1, "wave_bytes": 2500}])
def test_finds_verbatim_items_of_any_length_at_correct_offsets(spark, options):
    items = {
        length: generate_text(length, length)
        for length in (1, 2, 4, 5, 14, 37, 59, 400)
    }
    docs = [
        (n, f"{generate_text(998, 30)}\n“{text.upper().replace(' ', ', ')}”")
        for n, text in items.items()
    ]
    docs += [(1000 + n, f"{text} {generate_text(999, 9)}") for n, text in items.items()]
    leaks = find_leaks(
        documents(spark, docs), benchmark(spark, items.items()), **options
    )
    expected = [
        (n + base_id, n, start, n, 0, 1.0)
        for base_id, start in ((0, 30), (1000, 0))
        for n in items
    ]
    assert collect_sorted_rows(leaks) == expected


def test_finds_edited_items_but_not_fragments(spark):
    items = {n: generate_words(n, 30 + n // 2) for n in range(100)}
    docs = []
    for n, words in items.items():
        edited = [*words[:15], "changed", *words[16:]]
        variants = {
            0: edited,
            1000: words[3:],
            2000: words[: len(words) // 2],
            3000: sorted(words),
        }
        docs += [
            (
                base_id + n,
                " ".join(generate_words(500, 20) + v + generate_words(501, 20)),
            )
            for base_id, v in variants.items()
        ]
    items_df = benchmark(spark, ((n, " ".join(words)) for n, words in items.items()))
    leaks = collect_sorted_rows(find_leaks(documents(spark, docs), items_df))
    assert all(
        doc_id % 1000 == item_id and doc_id < 2000 for doc_id, item_id, *_ in leaks
    )
    assert len(leaks) >= 196
    assert leaks[0][-1] == pytest.approx(21 / 26)


def test_finds_all_passages_just_above_threshold(spark):
    # The items and their truncated or edited copies are synthetic test data.
    items = [generate_words(n, 31 + n) for n in range(30)]
    docs = []
    for words in items:
        copies = [
            words[: math.ceil(len(words) * fraction)] for fraction in (0.7, 0.8, 0.83)
        ]
        copies.append(words[:15] + generate_words(502, 5) + words[20:])
        docs += [
            generate_words(500, 30) + copy + generate_words(501, 30) for copy in copies
        ]
    expected = list(find_leaks_brute_force(docs, items, 0.75))
    assert len(expected) > 60 and all(0.75 <= row[-1] <= 0.85 for row in expected)
    leaks = run_find_leaks(spark, docs, items)
    assert collect_sorted_rows(leaks.drop("hamming")) == expected
    assert collect_sorted_rows(leaks) == collect_sorted_rows(
        run_find_leaks(spark, docs, items, radius=20)
    )


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_truncated_repetitive_and_shared_prompt_copies_match_brute_force(
    spark, threshold
):
    # All of these texts are synthetic test data.
    rng = np.random.default_rng(0)
    items = [generate_words(0, 30) + generate_words(n, 8 + n) for n in range(1, 7)] + [
        generate_words(7, 50),
        generate_words(8, 6) * 5,
    ]
    docs = [
        words[len(words) * tenths // 10 :] for words in items for tenths in (3, 6, 9)
    ]
    docs += [generate_words(500, 9) + words[: len(words) * 2 // 3] for words in items]
    items += [rng.choice(["yes", "no"], 10 + 5 * n).tolist() for n in range(5)]
    docs += [rng.choice(["yes", "no"], 7 * n).tolist() for n in range(12)]
    leaks = run_find_leaks(spark, docs, items, threshold=threshold)
    assert collect_sorted_rows(leaks.drop("hamming")) == list(
        find_leaks_brute_force(docs, items, threshold)
    )


def test_prompt_shared_by_many_items_is_not_a_leak(spark):
    prompt = generate_text(0, 50)
    items = benchmark(
        spark, ((n, f"{prompt} {generate_text(n, 8)}") for n in range(1, 30))
    )
    docs = [
        (1, f"{prompt} {generate_text(99, 8)}"),
        (2, f"{prompt} {generate_text(7, 8)}"),
    ]
    assert [
        row[:2]
        for row in collect_sorted_rows(find_leaks(documents(spark, docs), items))
    ] == [(2, 7)]


def test_handles_edge_case_rows(spark):
    long_doc_suffix = " ".join(generate_words(3, 120_000)[-20:])
    items = [
        (1, long_doc_suffix),
        (2, generate_text(1, 40)),
        (3, generate_text(1, 40)),
        (3, generate_text(1, 40)),
    ]
    items = benchmark(spark, [*items, (4, None), (5, "..."), (None, "one")])
    docs = documents(spark, EDGE_CASE_ROWS)
    flagged_df = flag_contaminated(docs, items)
    assert flagged_df.count() == len(EDGE_CASE_ROWS)
    actual = collect_sorted_rows(
        flagged_df.where("contaminated").select("doc_id", "n_items", "item_id")
    )
    assert actual == [(5, 2, 2), (5, 2, 2), (6, 2, 2), (2**62, 1, 1)]
    clean_df = drop_contaminated(docs, items)
    assert (clean_df.columns, clean_df.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS) - 5,
    )


def test_handles_empty_input(spark):
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, "an item")])
    ).isEmpty()
    assert find_leaks(documents(spark, [(1, "a text")]), benchmark(spark, [])).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, medium):
    reference_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    expected = sorted(connect_duckdb(medium).sql(reference_sql).fetchall())
    flagged_df = benchmark_leaks(spark, medium).where("contaminated")
    assert collect_sorted_rows(flagged_df.select("doc_id")) == expected
    assert expected
