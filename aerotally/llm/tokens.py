"""Batch text encoding that produces exactly the same token ids as the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aerotally.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_PIECES = 400_000
_PIECES_PER_CALL = 256


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# In UTF-8, every whitespace character starts with one of these bytes.
_MAYBE_WHITESPACE = _byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = _byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = _byte_mask(string.punctuation.encode())


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer file's contents, defaulting to the one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the encoder for a tokenizer JSON definition, cached per worker across tasks."""
    return CachingEncoder(definition)


class CachingEncoder:
    """Encodes batches of texts, calling the tokenizer only for words that are not cached.

    Byte-level BPE never merges across word boundaries, so texts can be split there and each
    distinct piece encoded once. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1

        config = json.loads(definition)
        self._by_piece = _is_plain_byte_level(config)
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._added = [
            added_token["content"].encode() for added_token in config["added_tokens"]
        ]
        for added_token, content in zip(
            config["added_tokens"], self._added, strict=True
        ):
            self._token_bytes[added_token["id"]] = len(content)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, with ``end_id`` appended to each text.

        Null texts are treated as empty.
        """
        texts = texts.fill_null("")
        ids, offsets = (
            self._in_pieces(texts) if self._by_piece else self._whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: list, **options: bool) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            encode([text], add_special_tokens=False, **options)[0].ids for text in texts
        ]
        lengths = np.array([len(ids) for ids in encoded], np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            lengths
        )

    def _in_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = _find_word_boundaries(content)
        for token in self._added:
            for match in re.finditer(re.escape(token), content):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        # Don't split before a trailing space: the byte after it belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(
            np.frombuffer(content, np.uint8), piece_offsets
        ).dictionary_encode()

        slots = self._slots_of(pieces.dictionary)
        starts = self._bounds[slots]
        ends = self._bounds[slots + 1]
        piece_indices = pieces.indices.to_numpy().astype(np.intp)
        lengths = (ends - starts)[piece_indices]
        ids = self._ids[concat_ranges(starts[piece_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _slots_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct piece, encoding and caching any misses."""
        if len(self._known) > _REMEMBERED_PIECES:
            self._forget()
        # Build the hash table on the batch and probe it with the larger cache to keep it small.
        batch_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        slots = np.full(len(pieces), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        slots[batch_indices[hits]] = hits
        misses = pieces.filter(slots < 0)
        slots[slots < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])

        # Encode pieces in chunks, then recover each piece's ids from the token byte lengths.
        words = misses.cast(pa.large_string()).to_pylist()
        chunks = [
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(misses), _PIECES_PER_CALL)
        ]
        ids, _ = self._whole(chunks, is_pretokenized=True)
        piece_ends = np.cumsum(pc.binary_length(misses).to_numpy())
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), piece_ends)
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        return slots

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def _find_word_boundaries(content: bytes) -> np.ndarray:
    """Return a mask of the offsets where the byte-level pre-tokenizer is guaranteed to split."""
    text = np.frombuffer(content, np.uint8)
    is_boundary = np.zeros(len(text) + 1, np.bool_)
    # Split before a space that is followed by a non-whitespace character.
    idx = np.flatnonzero(text[:-1] == ord(" "))
    is_boundary[idx] = ~_MAYBE_WHITESPACE[text[idx + 1]]
    # Split between a letter and a punctuation mark.
    idx = np.flatnonzero(
        np.frombuffer(content.translate(_IS_PUNCTUATION.tobytes()), np.bool_)[1:]
    )
    is_boundary[idx + 1] = _IS_LETTER[text[idx]]
    # Split after a single newline that is preceded by punctuation and followed by a letter.
    idx = np.flatnonzero(text[1:-1] == ord("\n"))
    is_boundary[idx + 2] |= _IS_PUNCTUATION[text[idx]] & _IS_LETTER[text[idx + 2]]
    return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    crosses_boundary = [
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in config["added_tokens"]
    ]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(crosses_boundary)
    )
