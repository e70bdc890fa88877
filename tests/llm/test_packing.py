"""Test that sequence packing preserves all tokens, fills windows and balances load across ranks."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm.jobs import packed_pieces
from aerotally.llm.packing import (
    assemble_sequences,
    pack_documents,
    plan_steps,
    plan_windows,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, encode_text

TIERS = [4, 8, 16]


def count_window_tokens(window):
    return sum(piece.length for piece in window)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(1, 40)))
def test_packs_each_token_once_with_at_most_one_underfilled_window(lengths):
    plan = plan_windows(lengths, TIERS)
    pieces = [
        piece for windows in plan.values() for window in windows for piece in window
    ]
    packed_positions = sorted(
        (p.doc, p.start + n) for p in pieces for n in range(p.length)
    )
    assert packed_positions == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert all(piece.length for piece in pieces)
    underfilled = [
        (size, count_window_tokens(w))
        for size, windows in plan.items()
        for w in windows
        if count_window_tokens(w) != size
    ]
    assert underfilled in [[], *([(16, remainder)] for remainder in range(1, 4))]


def test_fills_long_windows_from_shorter_tiers_before_packing_remainder():
    plan = plan_windows([13, 3, 6, 2, 2, 2], TIERS)
    piece_lengths = {
        size: [[piece.length for piece in w] for w in windows]
        for size, windows in plan.items()
    }
    assert piece_lengths == {16: [[13, 3]], 8: [[6, 2]], 4: [[2, 2]]}


def test_balances_attention_cost_across_ranks_in_each_step():
    lengths = np.random.default_rng(0).integers(20, 1500, 3000).tolist()
    windows = plan_windows(lengths, [256, 1024])[1024]
    *full_steps, last_step = plan_steps(windows, ranks=8, per_rank=4)
    assert sum(
        len(batch) for step in (*full_steps, last_step) for batch in step
    ) == len(windows)
    for step in full_steps:
        costs = [
            sum(piece.length**2 for window in batch for piece in window)
            for batch in step
        ]
        assert [len(batch) for batch in step] == [4] * 8
        assert max(costs) < 1.02 * min(costs)


def assert_documents_complete(pieces, texts):
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    tokens_by_doc = {
        doc_id: np.array(encode_text(text, 0), "<u4") for doc_id, text in texts.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_offsets[piece.sequence_id]
            <= piece.window - piece.length
        )
        sequence_offsets[piece.sequence_id] += piece.length
    return list(sequence_offsets.values())


def test_edge_case_packing_is_complete_and_independent_of_order_and_partitioning(spark):
    pieces = pack_documents(
        documents(spark, EDGE_CASE_ROWS), end_id=0, pool_bytes=300_000
    )
    assert_documents_complete(
        pieces.selectExpr("*", "crc32(ids) AS ids_crc32").collect(), EDGE_CASE_TEXTS
    )
    reordered_df = documents(spark, EDGE_CASE_ROWS[::-1]).repartition(5)
    assert collect_sorted_rows(
        pack_documents(reordered_df, end_id=0, pool_bytes=300_000)
    ) == collect_sorted_rows(pieces)


def test_assembles_and_pads_sequences(spark):
    pieces = pack_documents(
        documents(spark, [(1, "one two"), (2, None)]), end_id=0, tiers=[8]
    )
    (sequence,) = assemble_sequences(pieces, pad_id=300).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        0,
        *encode_text("one two", 0),
        *[300] * 4,
    ]
    assert sequence.piece_lengths == [1, 3]


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), end_id=0).isEmpty()


def test_sample_corpus_needs_padding_in_at_most_one_sequence(spark, medium):
    docs = pq.read_table(f"{medium}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"], strict=True))
    lengths = assert_documents_complete(packed_pieces(spark, medium).collect(), texts)
    assert sum(length not in (128, 256, 512, 1024) for length in lengths) <= 1
    assert len(set(lengths)) > 2
