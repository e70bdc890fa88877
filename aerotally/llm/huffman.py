"""Canonical, length-limited Huffman codes for token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from aerotally.llm.arrays import lengths_to_offsets

MAX_CODE_BITS = 24
_WORD_BITS = np.uint64(64)


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``; unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, JACM 1990). Ties are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids with at most {max_bits} bits each"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths, with codewords ordered by length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._longest - lengths[self._in_order].astype(np.int64))
        # Codewords are stored left-aligned in 64-bit integers.
        self._words = np.zeros(len(lengths), np.uint64)
        span_starts = lengths_to_offsets(self._spans)[:-1].astype(np.uint64)
        self._words[self._in_order] = span_starts << np.uint64(64 - self._longest)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids, returning the bitstream and each block's bit offset."""
        ids = ids.astype(np.intp)
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = lengths_to_offsets(lengths).view(np.uint64)
        codewords = self._words[ids]
        shifts = offsets[:-1] & np.uint64(63)
        num_words = int(offsets[-2]) // 64 + 1
        first_indices = np.searchsorted(
            offsets, np.arange(num_words, dtype=np.uint64) * _WORD_BITS
        )
        packed = np.append(
            np.bitwise_or.reduceat(codewords >> shifts, first_indices), np.uint64(0)
        )
        # Only the last codeword starting in a 64-bit word can overflow into the next word.
        last_indices = np.append(first_indices[1:], len(ids)) - 1
        packed[1:] |= (
            codewords[last_indices]
            << np.uint64(1)
            << (np.uint64(63) - shifts[last_indices])
        )
        bitstream = packed.astype(">u8").tobytes()[: (int(offsets[-1]) + 7) // 8]
        return bitstream, offsets[:-1:block_tokens].astype(np.int64)

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode ``block_tokens`` ids from each bit offset; ids past the stream's end are undefined.

        Blocks are independent, so each step advances all of them with one vectorised table lookup.
        """
        padded = bitstream + bytes(block_tokens * self._longest // 8 + 8)
        windows = np.ndarray((len(padded) - 3,), ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        unused_bits = np.uint32(32 - self._longest)
        entries = np.empty((block_tokens, len(positions)), np.uint32)
        for step_entries in entries:
            next_bits = windows[positions >> 3] << (positions & 7).astype(np.uint32)
            step_entries[:] = self._table[next_bits >> unused_bits]
            positions += step_entries & np.uint32(31)
        return entries.T.ravel() >> np.uint32(5)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table mapping the next input bits to the leading codeword's id and length."""
        entries = (self._in_order << 5 | self.lengths[self._in_order]).astype(np.uint32)
        return np.resize(np.repeat(entries, self._spans), 1 << self._longest)
