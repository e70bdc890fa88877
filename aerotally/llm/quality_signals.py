"""Text quality signals that measure writing style independently of language and topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from aerotally.llm.arrays import owners, segment_sums
from aerotally.llm.words import NON_WHITESPACE, TokenizedTexts, shingles

_BYTE_RATIO_CHARSETS = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": " \t",
    "line_breaks": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "separators": "|/\\-_=",
    "brackets": "()[]{}<>",
    "symbols": "#$%&*+@^`~",
}
_REPETITION_NGRAM_SIZES = {
    "repeated_words": 1,
    "repeated_pairs": 2,
    "repeated_phrases": 5,
}
_WORD_RATIO_SIGNALS = ("short_words", "long_words", "stutters", "words_ending_in_marks")

SIGNAL_NAMES = (
    "log_words",
    "log_word_length",
    *_BYTE_RATIO_CHARSETS,
    *_REPETITION_NGRAM_SIZES,
    *_WORD_RATIO_SIGNALS,
)

_CHARSET_MEMBERSHIP = np.array(
    [
        [chr(byte) in charset for charset in _BYTE_RATIO_CHARSETS.values()]
        for byte in range(256)
    ]
)
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row per full text in `SIGNAL_NAMES` order; null or empty texts give zeros."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    byte_ratios = np.zeros((len(encoded), len(_BYTE_RATIO_CHARSETS)))
    membership = _CHARSET_MEMBERSHIP.astype(float)
    for row, text in zip(byte_ratios, encoded, strict=True):
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        row[:] = counts @ membership / max(len(text), 1)

    words = TokenizedTexts(texts, NON_WHITESPACE)
    word_hashes = words.fingerprints()
    lengths = words.ends - words.starts
    text_indices = owners(words.bounds)
    n_words = np.diff(words.bounds)
    denominator = np.maximum(n_words, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / denominator

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        """Return the number of repeated word n-grams in each text, divided by its word count."""
        ngram_hashes = shingles(word_hashes, n)
        index_bits = np.uint64(len(encoded).bit_length())
        ngram_text_indices = text_indices[: len(ngram_hashes)]
        keys = (
            ngram_text_indices.view(np.uint64) << np.uint64(64) - index_bits
            | ngram_hashes >> index_bits
        )
        keys = np.sort(keys[ngram_text_indices == text_indices[n - 1 :]])
        duplicate_text_indices = (
            keys[1:][keys[1:] == keys[:-1]] >> np.uint64(64) - index_bits
        )
        return (
            np.bincount(duplicate_text_indices.view(np.int64), minlength=len(encoded))
            / denominator
        )

    repeats_previous = np.zeros(len(word_hashes), np.bool_)
    repeats_previous[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    ends_in_punctuation = _IS_PUNCTUATION[
        np.frombuffer(words.content, np.uint8)[words.ends - 1]
    ]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(mean_per_text(lengths)),
            byte_ratios,
            *map(duplicate_ngram_ratio, _REPETITION_NGRAM_SIZES.values()),
            *map(
                mean_per_text,
                (lengths <= 3, lengths >= 15, repeats_previous, ends_in_punctuation),
            ),
        ]
    )
