"""Detect license notices and texts using templates with optional and replaceable regions.

Templates use the SPDX license list markup. ``<<beginOptional>>`` and ``<<endOptional>>`` enclose
optional text. ``<<var;name="holder";match=".+">>`` is replaceable: it is a wildcard if ``match`` is
``.+``, ``.*`` or ``.{m,n}``, and otherwise matches one of the pipe-separated phrases. All other
text must match word for word, ignoring case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerotally.llm.tasks import map_text_column
from aerotally.llm.words import ALPHANUMERIC, TokenizedTexts, shingles

_PREFIX_WORDS = 3
_FILTER_BITS = np.uint64(20)
_TAG_PATTERN = re.compile(r'<<((?:"[^"]*"|[^">])*)>>')
_WILDCARD_PATTERN = re.compile(r"\.(?:[+*]|\{(\d+),(\d+)\})")
_MATCH_SCHEMA = (
    "struct<label string, template string, first_word long, n_words long, n_fixed long>"
)
_MATCH_ARROW_TYPE = pa.struct(
    dict.fromkeys(["label", "template"], pa.string())
    | dict.fromkeys(["first_word", "n_words", "n_fixed"], pa.int64())
)


@dataclass(frozen=True)
class Template:
    """A named pattern, in SPDX markup, that identifies the license ``label``."""

    label: str
    name: str
    markup: str


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template], *, free_words: int | None = None
) -> DataFrame:
    """Add a ``licenses`` column with the text's ``n_words`` and all ``matches``, sorted by position.

    Each match has the template's ``label`` and name, the zero-based ``first_word`` and ``n_words``
    of the shortest matching span from that position, and ``n_fixed``, the template's required word
    count. Words are runs of ASCII letters, digits and non-ASCII characters. ``.+`` and ``.*`` match
    any number of words, unless ``free_words`` sets a limit.

    Rows are scanned independently and never dropped, regardless of id. A null text has no words.
    An existing ``licenses`` column is overwritten.
    """
    scanner = LicenseScanner(templates, free_words)
    return_type = f"struct<n_words long, matches array<{_MATCH_SCHEMA}>>"
    return docs.withColumn("licenses", map_text_column(docs, scanner.scan, return_type))


class TemplateAutomaton:
    """A word-level nondeterministic finite automaton (NFA) that matches one template."""

    def __init__(self, markup: str, free_words: int | None) -> None:
        self._on_word: dict[int, dict[bytes | None, list[int]]] = defaultdict(dict)
        self._skips: dict[int, list[int]] = defaultdict(list)
        self.n_fixed = 0
        state_ids, state, optional_stack = count(1), 0, []

        def add_path(start_state: int, words: Iterable[bytes | None]) -> list[int]:
            """Chain transitions from ``start_state`` and return the states. None is a wildcard."""
            path = [start_state]
            for word in words:
                path.append(next(state_ids))
                self._on_word[path[-2]].setdefault(word, []).append(path[-1])
            return path

        def merge_states(states: Iterable[int]) -> int:
            merged = next(state_ids)
            for source in states:
                self._skips[source].append(merged)
            return merged

        for kind, value in _parse_markup(markup, free_words):
            if kind == "beginOptional":
                optional_stack.append(state)
            elif kind == "endOptional":
                if not optional_stack:
                    raise ValueError("an optional region ends that never began")
                state = merge_states([optional_stack.pop(), state])
            elif not self.n_fixed and (
                optional_stack or kind == "any" or not all(value)
            ):
                # Matches are unanchored, so skip everything before the first required word.
                continue
            elif kind == "any" and value[1] is None:
                # Give the self-loop its own state so that skipping a region never enters it.
                loop_state = merge_states(add_path(state, [None] * value[0])[-1:])
                self._on_word[loop_state][None] = [loop_state]
                state = merge_states([loop_state])
            elif kind == "any":
                state = merge_states(add_path(state, [None] * value[1])[value[0] :])
            else:
                state = merge_states([add_path(state, phrase)[-1] for phrase in value])
                self.n_fixed += 0 if optional_stack else min(map(len, value))
        if optional_stack or not self.n_fixed:
            raise ValueError(
                "a template needs mandatory words, and must end its optional regions"
            )
        self._final, self._initial = state, self._closure([0])

    def openings(self) -> set[tuple[bytes, ...]]:
        """Return a set of short prefixes such that every match starts with one of them."""
        prefixes, stack = set(), [((), self._initial)]
        while stack:
            prefix, states = stack.pop()
            next_words = {
                word for state in states for word in self._on_word.get(state, ())
            }
            if (
                len(prefix) == _PREFIX_WORDS
                or None in next_words
                or self._final in states
            ):
                prefixes.add(prefix)
            else:
                stack += [
                    ((*prefix, word), self._after(states, word)) for word in next_words
                ]
        return prefixes

    def shortest_matches(
        self, words: TokenizedTexts, starts: Iterable[int], end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, length)`` of the shortest match from each start, if any, before ``end``.

        Candidates that reach the same state set are merged, so each word is read only once.
        """
        pending, active, pos = sorted(set(starts), reverse=True), {}, 0
        while (pending or active) and pos < end:
            if pending and (not active or pending[-1] == pos):
                pos = pending.pop()
                active[self._initial] = [pos]
            word, prev_active, active = words[pos], active, {}
            pos += 1
            for prev_states, match_starts in prev_active.items():
                states = self._after(prev_states, word)
                if self._final in states:
                    yield from ((start, pos - start) for start in match_starts)
                elif states in active:
                    active[states] += match_starts
                elif states:
                    active[states] = match_starts

    def _after(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        transitions = [
            self._on_word[state] for state in states if state in self._on_word
        ]
        return self._closure(
            target
            for edges in transitions
            for key in (word, None)
            for target in edges.get(key, ())
        )

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._skips.get(state, ())
        return frozenset(visited)


class LicenseScanner:
    """Runs each template's automaton from every position where one of its prefixes occurs."""

    def __init__(
        self, templates: Sequence[Template], free_words: int | None = None
    ) -> None:
        self._by_opening: dict[int, dict[int, list]] = defaultdict(dict)
        for template in templates:
            automaton = TemplateAutomaton(template.markup, free_words)
            for prefix in automaton.openings():
                fingerprints = TokenizedTexts(
                    pa.array([b" ".join(prefix)]), ALPHANUMERIC
                ).fingerprints()
                key = int(shingles(fingerprints, len(prefix))[0])
                self._by_opening[len(prefix)].setdefault(key, []).append(
                    (template, automaton)
                )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and template matches for each text."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        matches = [set() for _ in range(len(texts))]
        candidates = defaultdict(list)
        for pos, template, automaton in self._starts(words.fingerprints()):
            text_idx = np.searchsorted(words.bounds, pos, side="right") - 1
            candidates[text_idx, template, automaton].append(pos)
        for (text_idx, template, automaton), positions in candidates.items():
            for pos, length in automaton.shortest_matches(
                words, positions, words.bounds[text_idx + 1]
            ):
                first_word = pos - int(words.bounds[text_idx])
                matches[text_idx].add(
                    (
                        template.label,
                        template.name,
                        first_word,
                        length,
                        automaton.n_fixed,
                    )
                )
        sorted_matches = [
            sorted(text_matches, key=lambda match: (match[2], match))
            for text_matches in matches
        ]
        columns = [
            pa.array(np.diff(words.bounds)),
            pa.array(sorted_matches, pa.list_(_MATCH_ARROW_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "matches"])

    def _starts(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, Template, TemplateAutomaton]]:
        shift = np.uint64(64) - _FILTER_BITS
        for length, templates_by_key in self._by_opening.items():
            keys = shingles(fingerprints, length)
            prefix_filter = np.zeros(1 << _FILTER_BITS, np.bool_)
            prefix_filter[np.array(list(templates_by_key), np.uint64) >> shift] = True
            positions = np.flatnonzero(prefix_filter[(keys >> shift).view(np.int64)])
            for pos, key in zip(
                positions.tolist(), keys[positions].tolist(), strict=True
            ):
                for template, automaton in templates_by_key.get(key, ()):
                    yield pos, template, automaton


def _parse_markup(markup: str, free_words: int | None) -> Iterator[tuple[str, object]]:
    """Parse markup into optional-region tags, ``any`` (with a word count range) and ``phrases``."""
    for i, part in enumerate(_TAG_PATTERN.split(markup)):
        tag = part.partition(";")[0].strip()
        if i % 2 == 0:
            yield "phrases", [_tokenize(part)]
        elif tag in ("beginOptional", "endOptional"):
            yield tag, None
        elif tag != "var":
            raise ValueError(f"unknown markup <<{part}>>")
        else:
            pattern = dict(re.findall(r'(\w+)="([^"]*)"', part)).get("match", ".+")
            if wildcard := _WILDCARD_PATTERN.fullmatch(pattern):
                requires_word = pattern == ".+" or int(wildcard[1] or 0) > 0
                # A word and its delimiter take at least two characters.
                yield "any", (
                    int(requires_word),
                    (int(wildcard[2]) + 1) // 2 if wildcard[2] else free_words,
                )
            elif re.search(r"[\\()\[\]{}*+?]", pattern):
                raise ValueError(
                    f"{pattern!r} is neither free text nor a list of phrases"
                )
            else:
                yield "phrases", [_tokenize(phrase) for phrase in pattern.split("|")]


def _tokenize(text: str) -> list[bytes]:
    return TokenizedTexts(pa.array([text]), ALPHANUMERIC).spelled().to_pylist()
