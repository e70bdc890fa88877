"""Vectorized tokenization and 64-bit word and shingle hashing for batches of texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerotally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)


def _byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Lookup tables marking which bytes are part of a word, one per tokenization mode. Both treat all
# non-ASCII characters as word characters.
NON_WHITESPACE = _byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_mask(rb"[0-9a-z\x80-\xFF]")

# Latin-1, general and CJK punctuation ranges, plus the full-width forms of common punctuation.
_TYPOGRAPHIC_CHARS_PATTERN = "[\u00a0-\u00a9\u00ab-\u00b1\u00bb\u00bf\u2000-\u206f\u3000-\u3003\u3008-\u3011！（），：；？]"
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased. Null texts have no words.

    Word ``i`` is ``content[starts[i]:ends[i]]``, and text ``t`` contains the words from
    ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: bytes) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Newlines separate the texts and pad the buffer so 8-byte reads from any word stay in bounds.
        self.content = b"\n".join([b"", *encoded, b"\n" * 8]).lower()
        self.text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64))
            + 1
        )
        self._in_word = np.frombuffer(self.content.translate(word_byte_mask), np.bool_)
        edges = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __getitem__(self, index: int) -> bytes:
        return self.content[self.starts[index] : self.ends[index]]

    def spelled(self) -> pa.LargeBinaryArray:
        """Return all words as an Arrow array."""
        word_bytes = np.frombuffer(self.content, np.uint8)[self._in_word]
        return to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def fingerprints(self) -> np.ndarray:
        """Return a hash of each full word that is stable across batches and machines."""
        uint64_view = np.ndarray(
            (len(self.content) - 7,), "<u8", self.content, strides=(1,)
        )

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        hashes += lengths.view(np.uint64) * _GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        offsets = np.repeat(self.starts[long_words], extra_chunks) + 8 * concat_ranges(
            1, extra_chunks
        )
        remaining = np.repeat(self.ends[long_words], extra_chunks) - offsets
        chunk_hashes = splitmix64(
            hash_chunks(offsets, remaining) + remaining.view(np.uint64) * _GOLDEN_GAMMA
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return splitmix64(hashes)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing and replace typographic whitespace and punctuation with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), _TYPOGRAPHIC_CHARS_PATTERN, " "
    )


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every window of ``width`` consecutive word hashes."""
    count = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:count].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += word_hashes[offset : offset + count]
    return splitmix64(combined)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Words are split on whitespace. A text with fewer than ``width`` words yields a single shingle,
    and a text with no words yields none.
    """
    words = TokenizedTexts(texts, NON_WHITESPACE)
    word_hashes = words.fingerprints()
    all_shingles = shingles(word_hashes, width)
    sets = []
    for start, end in zip(
        words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
    ):
        if end - start < width:
            sets.append(shingles(word_hashes[start:end], max(end - start, 1)))
        else:
            hashes = np.sort(all_shingles[start : end - width + 1])
            is_duplicate = hashes[1:] == hashes[:-1]
            sets.append(
                np.delete(hashes, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else hashes
            )
    return np.concatenate([word_hashes[:0], *sets]), lengths_to_offsets(
        np.array([len(s) for s in sets])
    )
