"""Property tests of word splitting, fingerprints and token ids against reference implementations."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm.tokens import CachingEncoder
from aerotally.llm.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    TokenizedTexts,
    shingle_sets,
)
from tests.llm.corpora import encode_text, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"aAbé.'!<1 ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x00",
    "\x1c",
    "'s",
    "𠃆",
    "long" * 3,
]
texts_strategy = st.lists(
    st.none()
    | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join)
)
examples = settings(max_examples=300, deadline=None, database=None)


@examples
@given(texts_strategy)
@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [
        (NON_WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
def test_fingerprints_match_iff_words_match(word_bytes, pattern, batch):
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in batch]
    tokenized = TokenizedTexts(pa.array(batch, pa.string()), word_bytes)
    words = tokenized.spelled().to_pylist()
    fingerprints = tokenized.fingerprints().tolist()
    assert words == sum(expected, [])
    assert np.diff(tokenized.bounds).tolist() == [len(matches) for matches in expected]
    assert (
        len(set(words))
        == len(set(fingerprints))
        == len(set(zip(words, fingerprints, strict=True)))
    )


@examples
@given(texts_strategy)
def test_shingle_set_sizes_match_reference(batch):
    def count_distinct_shingles(text):
        words = (text or "").encode().lower().split()
        return len(
            {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        )

    _, bounds = shingle_sets(pa.array(batch, pa.string()), 3)
    assert np.diff(bounds).tolist() == [count_distinct_shingles(text) for text in batch]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("aerotally.llm.tokens._REMEMBERED_PIECES", 50)
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))

    @settings(examples, max_examples=1500)
    @given(texts_strategy)
    def check_batch(batch):
        ids, bounds = encoder.encode(pa.array(batch, pa.string()), end_id=7)
        actual = [
            ids[start:end].tolist()
            for start, end in zip(bounds, bounds[1:], strict=False)
        ]
        assert actual == [encode_text(text, 7, name) for text in batch]

    check_batch()
