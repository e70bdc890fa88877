"""Test that Huffman codes are optimal and decodable, and that token files round-trip."""

import heapq
import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm.huffman import HuffmanCode, compute_code_lengths
from aerotally.llm.jobs import coded_documents
from aerotally.llm.token_files import read_token_files, write_token_files
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, encode_text

examples = settings(deadline=None, database=None)


def build_expected_rows(texts):
    token_arrays = [
        np.array(encode_text(texts[doc_id], 2), "<u4") for doc_id in sorted(texts)
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for doc_id, offset, ids in zip(
            sorted(texts), offsets, token_arrays, strict=False
        )
    ]


@examples
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=8), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    codes = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    valid_codes = (code for code in codes if sum(0.5**bits for bits in code) <= 1)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert lengths @ counts == min(
        np.dot(code, sorted(counts)[::-1]) for code in valid_codes
    )


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(1).integers(1, 1000, 500)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(counts, 24) @ counts == cost


def test_huffman_code_is_canonical():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8))
    encoded, checkpoints = code.encode(np.array([0, 1, 3, 4]), block_tokens=2)
    assert (encoded, checkpoints.tolist()) == (
        bytes([0b10_0_110_11, 0b1_0000000]),
        [0, 3],
    )
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([2]), block_tokens=2)


@examples
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=300),
    st.integers(1, 20),
    st.integers(6, 20),
)
def test_blocks_decode_independently(ids, block_tokens, max_bits):
    counts = np.where(np.bincount(ids) > 0, 2 ** np.arange(max(ids) + 1), 0)
    code = HuffmanCode(compute_code_lengths(counts, max_bits))
    encoded, checkpoints = code.encode(np.array(ids), block_tokens)
    for block in {0, len(checkpoints) - 1}:
        expected = ids[block * block_tokens :]
        assert (
            code.decode(encoded, checkpoints[block:], block_tokens)[
                : len(expected)
            ].tolist()
            == expected
        )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    docs = documents(spark, EDGE_CASE_ROWS)
    write_token_files(
        docs, str(output_dir), end_id=2, block_tokens=16, shard_bytes=300_000
    )
    return output_dir


def test_edge_case_rows_round_trip_in_order(spark, folder):
    (folder / "shard-0000000-of-a-lost-task.huf").write_bytes(b"half written")
    assert collect_sorted_rows(
        read_token_files(spark, str(folder))
    ) == build_expected_rows(EDGE_CASE_TEXTS)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(folder), end_id=2)


def test_range_read_returns_documents_starting_in_token_range(spark, folder):
    expected = build_expected_rows(EDGE_CASE_TEXTS)[5:8]
    result_df = read_token_files(
        spark, str(folder), first=expected[0][1], end=expected[-1][1] + 1
    )
    assert collect_sorted_rows(result_df) == expected


def test_detects_corrupted_shard(spark, tmp_path):
    write_token_files(documents(spark, [(1, "some words")]), str(tmp_path), end_id=2)
    (shard,) = tmp_path.glob("*.huf")
    # Deliberately corrupt the last byte of the shard.
    shard.write_bytes(shard.read_bytes()[:-1] + b"\x07")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_compresses_below_eleven_bits_per_token(spark, medium, tmp_path):
    docs = pq.read_table(f"{medium}/documents.parquet").to_pydict()
    expected = build_expected_rows(dict(zip(docs["doc_id"], docs["text"], strict=True)))
    actual = collect_sorted_rows(coded_documents(spark, medium, folder=str(tmp_path)))
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]
    frame_bytes = sum(shard.stat().st_size - 50_257 for shard in tmp_path.glob("*.huf"))
    assert 8 * frame_bytes / sum(row[2] for row in actual) < 11
