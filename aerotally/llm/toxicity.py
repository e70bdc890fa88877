"""Toxicity scoring based on the clauses matched by the abuse grammar.

The grammar is fixed. Labeled data extends its lexicon with insult words and stems in any language,
and calibrates the mapping from a document's clause scores to a probability.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.abuse_grammar import (
    CLAUSE_TERMINATORS,
    PUNCTUATION_BY_ROLE,
    WORDS,
    TokenRole,
    abuse_transducer,
)
from aerotally.llm.arrays import owners, segment_sums
from aerotally.llm.tables import deduplicate_by_key, settle
from aerotally.llm.tasks import (
    Batches,
    map_batches,
    map_text_column,
    slice_text_batches,
)
from aerotally.llm.training import fit_logistic, sample_labels, sigmoid, join_texts
from aerotally.llm.words import ALPHANUMERIC, TokenizedTexts, normalize_texts
from aerotally.sources.scratch import release

_STEM_LENGTHS = (4, 5, 6, 7)
_NUM_FOLDS = 5
# A term's posterior of being an insult combines the prior odds with the likelihood ratio of its
# documents' labels, assuming that nearly all documents containing an insult are toxic.
_P_TOXIC_GIVEN_INSULT = 0.97
_PRIOR_ODDS = 1 / 1000
_MIN_POSTERIOR = 0.2
# Cap the total weight that one toxic document contributes across candidate words, so that ordinary
# words in a document with many near-duplicates are not learned as insults.
_CANDIDATE_TERMS_PER_DOCUMENT = 12
# Without labels, one targeted insult or explicit threat is enough to make a short text toxic.
_DEFAULT_CALIBRATION = (-5.0, 2.0, 3.0, 0.25)

_CLAUSE_TYPE = pa.struct(
    {"first_word": pa.int64(), "n_words": pa.int64(), "score": pa.float64()}
)
_RESULT_SCHEMA = "struct<score double, clauses array<struct<first_word long, n_words long, score double>>>"
_ROLE_BY_WORD = {word: role for role, words in WORDS.items() for word in words.split()}
# Leetspeak digit substitutions, and a pattern for spellings obfuscated to evade a word list.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
_OBFUSCATION_PATTERN = "|".join(
    ["[a-z][0-9]", "[0-9][a-z]", *(3 * c for c in string.ascii_lowercase)]
)
_NO_ROLE = 255
_PUNCTUATION_ROLES = bytes(
    next(
        (role for role, chars in PUNCTUATION_BY_ROLE.items() if chr(byte) in chars),
        _NO_ROLE,
    )
    for byte in range(256)
)

Clause = tuple[int, int, float]


@dataclass(frozen=True)
class ToxicityModel:
    """A learned insult lexicon and the logistic calibration of clause scores.

    ``insults`` maps terms to weights up to 1; ``stem*`` matches any longer word with that prefix.
    ``calibration`` holds the intercept, then the coefficients for ``log1p`` of the total clause
    score, the maximum clause score, and the total score per 100 words.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` from 0 to 1 and its matched ``clauses``."""
        clauses, features = self.match(texts)
        scores = pa.array(sigmoid(features @ np.array(self.calibration)))
        columns = [scores, pa.array(clauses, pa.list_(_CLAUSE_TYPE))]
        return pa.StructArray.from_arrays(columns, ["score", "clauses"])

    def match(self, texts: pa.Array) -> tuple[list[list[Clause]], np.ndarray]:
        """Return each text's abusive clauses and its feature vector for calibration."""
        words, vocabulary, word_ids = _read(texts)
        roles, weights = (values[word_ids] for values in self._look_up(vocabulary))
        # Roles of punctuation and words in text order, each stored at the token's first byte.
        role_stream = np.frombuffer(
            words.content.translate(_PUNCTUATION_ROLES), np.uint8
        ).copy()
        role_stream[words.starts] = roles

        clauses = [[] for _ in range(len(texts))]
        is_trigger = (roles == TokenRole.INSULT) | (roles == TokenRole.HARM)
        for text_idx in np.flatnonzero(segment_sums(is_trigger, words.bounds)):
            symbols = role_stream[
                words.text_starts[text_idx] : words.text_starts[text_idx + 1]
            ]
            text_weights = weights[words.bounds[text_idx] :]
            clauses[text_idx] = list(
                _find_abusive_clauses(
                    symbols[symbols != _NO_ROLE].tolist(), text_weights
                )
            )

        total_scores = np.array(
            [sum(clause[2] for clause in matches) for matches in clauses]
        )
        max_scores = np.array(
            [max((clause[2] for clause in matches), default=0) for matches in clauses]
        )
        density = 100 * total_scores / np.maximum(np.diff(words.bounds), 1)
        return clauses, np.column_stack(
            [np.ones(len(texts)), *np.log1p([total_scores, max_scores, density])]
        )

    def _look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's role and weight. Grammar words override learned terms."""
        terms, posteriors = self._lexicon
        posterior = np.max(
            [
                posteriors[_index_in(form, terms)]
                for form in _iter_term_forms(vocabulary)
            ],
            axis=0,
        )
        grammar_idx = _index_in(_deobfuscate(vocabulary), pa.array(list(_ROLE_BY_WORD)))
        is_learned = (grammar_idx < 0) & (posterior > 0)
        roles = np.array([*_ROLE_BY_WORD.values(), TokenRole.WORD], np.uint8)[
            grammar_idx
        ]
        roles[is_learned] = TokenRole.INSULT
        return roles, np.where(is_learned, posterior, 1.0)

    @cached_property
    def _lexicon(self) -> tuple[pa.Array, np.ndarray]:
        return pa.array(list(self.insults), pa.string()), np.array(
            [*self.insults.values(), 0.0]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Candidate insults are the ``max_terms`` most frequent words and stems in the toxic documents
    that the fixed grammar does not explain. Calibration uses out-of-fold lexicons, so each document
    is scored as unseen data. Rows are deduplicated by id, keeping the greatest text, and then by
    text and label. Returns the default model unless both classes are present.
    """
    sample_df = join_texts(sample_labels(labels, "toxic", max_rows), docs, max_rows)
    sample_df = deduplicate_by_key(sample_df, "doc_id", "text")
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold")
    sample_df = settle(sample_df.select("text", "label").distinct().select("*", fold))
    n_toxic, n_clean = sample_df.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    if not n_toxic or not n_clean:
        release(sample_df)
        return ToxicityModel()

    # A toxic label that the grammar already explains is no evidence about the other words.
    grammar_clauses = map_text_column(sample_df, ToxicityModel().score, _RESULT_SCHEMA)[
        "clauses"
    ]
    is_explained = F.exists(grammar_clauses, lambda clause: clause["score"] >= 1)
    unexplained_df = settle(sample_df.where("label = 1").where(~is_explained))
    n_unexplained = unexplained_df.count()
    base_rate = (n_unexplained + 1) / (n_unexplained + n_clean + 2)
    *fold_lexicons, lexicon = _learn_lexicons(
        unexplained_df, sample_df.where("label = 0"), base_rate, max_terms
    )

    features_df = map_batches(
        sample_df, _out_of_fold_features, "row array<double>", lexicons=fold_lexicons
    )
    features = np.array(sorted(features_df.toArrow()["row"].to_pylist()))
    release(sample_df, unexplained_df)
    calibration = fit_logistic(
        lambda: [features], np.array(_DEFAULT_CALIBRATION), ridge=0.3
    )
    return ToxicityModel(lexicon, tuple(calibration.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column with a ``score`` from 0 to 1 and the abusive ``clauses``.

    Every row is scored independently and kept, regardless of its id. A null or empty text gets no
    clauses and the lowest score. An existing ``toxicity`` column is replaced.
    """
    return docs.withColumn(
        "toxicity", map_text_column(docs, model.score, _RESULT_SCHEMA)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(
        map_text_column(docs, model.score, _RESULT_SCHEMA)["score"] < threshold
    )


def _learn_lexicons(
    toxic_docs: DataFrame, clean_docs: DataFrame, base_rate: float, max_terms: int
) -> list[dict[str, float]]:
    """Return one insult lexicon per held-out fold, followed by one learned from all folds."""
    frequent_terms_df = (
        map_batches(toxic_docs, _extract_terms, "term string, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .where("n >= 3")
        .orderBy(F.desc("n"), "term")
        .limit(max_terms)
    )
    terms = frequent_terms_df.toArrow()["term"].combine_chunks()
    toxic_counts = _collect_document_frequencies(toxic_docs, terms)
    clean_counts = _collect_document_frequencies(clean_docs, terms)
    is_candidate = (
        _insult_posterior(toxic_counts, clean_counts, base_rate) >= _MIN_POSTERIOR
    ).any(axis=0)
    candidates = terms.filter(is_candidate)
    weighted_counts = _collect_document_frequencies(
        toxic_docs, candidates, _CANDIDATE_TERMS_PER_DOCUMENT
    )
    return [
        {
            term: p
            for term, p in zip(candidates.to_pylist(), posteriors, strict=True)
            if p >= _MIN_POSTERIOR
        }
        for posteriors in _insult_posterior(
            weighted_counts, clean_counts[:, is_candidate], base_rate
        ).tolist()
    ]


def _collect_document_frequencies(
    docs: DataFrame, terms: pa.Array, vouching: int | None = None
) -> np.ndarray:
    """Return each term's document frequency: one row excluding each fold, then one for all."""
    schema = "fold long, term long, n double"
    partial_counts_df = map_batches(
        docs, _count_documents_by_fold, schema, terms=terms, vouching=vouching
    )
    folds, term_ids, doc_counts = (
        partial_counts_df.groupBy("fold", "term")
        .agg(F.round(F.sum("n"), 6))
        .toArrow()
        .columns
    )
    counts = np.zeros((_NUM_FOLDS, len(terms)))
    counts[folds.to_numpy(), term_ids.to_numpy()] = doc_counts.to_numpy()
    return np.vstack([counts.sum(axis=0) - counts, counts.sum(axis=0)])


def _read(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Tokenize texts and return the words, the vocabulary and each word's vocabulary index."""
    ascii_quoted = pc.replace_substring_regex(texts, "[“”„«»]", '"')
    contracted = pc.replace_substring_regex(
        ascii_quoted, r"(?i)['’](t|s|m|re)\b", r"\1"
    )
    words = TokenizedTexts(
        normalize_texts(
            pc.replace_substring_regex(contracted, r"(?i)['’]ll\b", " will")
        ),
        ALPHANUMERIC,
    )
    encoded = words.spelled().dictionary_encode()
    return (
        words,
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy().astype(np.intp),
    )


def _deobfuscate(vocabulary: pa.Array) -> pa.Array:
    """Replace obfuscated abuse such as "id1ot" or "stuuupid" with the grammar's spelling."""

    def canonicalize(word: str) -> str:
        return re.sub(r"(.)\1+", r"\1", word.translate(_LEETSPEAK_TABLE))

    abuse_lookup = {
        canonicalize(word): word
        for word in f"{WORDS[TokenRole.INSULT]} {WORDS[TokenRole.HARM]}".split()
    }
    is_obfuscated = pc.match_substring_regex(vocabulary, _OBFUSCATION_PATTERN)
    replacements = [
        abuse_lookup.get(canonicalize(word), word)
        for word in vocabulary.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        vocabulary, is_obfuscated, pa.array(replacements, pa.string())
    )


def _iter_term_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words themselves, then their stems of each length (null if a word is too short)."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, stem_length), stems, None)


def _index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.intp)


def _find_abusive_clauses(
    symbols: list[int], word_weights: np.ndarray
) -> Iterator[Clause]:
    """Yield the first word index, word count and score of each clause the grammar flags."""
    abuse_role = int(TokenRole.ABUSE)
    punctuation_roles = frozenset(map(int, PUNCTUATION_BY_ROLE))
    clause_start = word_idx = 0
    score = 0.0
    for output_symbol, arc_weight in abuse_transducer().run(symbols):
        if output_symbol not in punctuation_roles:
            if output_symbol == abuse_role:
                score += arc_weight * word_weights[word_idx]
            word_idx += 1
        elif output_symbol in CLAUSE_TERMINATORS:
            if score:
                yield clause_start, word_idx - clause_start, score
            clause_start, score = word_idx, 0.0


def _insult_posterior(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the probability that a term is an insult given its toxic and clean document counts."""
    toxic_log_ratio = toxic_counts * math.log(max(_P_TOXIC_GIVEN_INSULT / base_rate, 1))
    clean_log_ratio = clean_counts * math.log(
        min((1 - _P_TOXIC_GIVEN_INSULT) / (1 - base_rate), 1)
    )
    return sigmoid(math.log(_PRIOR_ODDS) + toxic_log_ratio + clean_log_ratio)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate ``(left, right)`` index pairs, dropping those where ``right`` is -1."""
    pairs = np.sort((left << 32 | right)[right >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extract_terms(batches: Batches) -> Batches:
    for docs in slice_text_batches(batches):
        words, vocabulary, word_ids = _read(docs["text"])
        doc_idx, vocab_idx = _distinct_pairs(owners(words.bounds), word_ids)
        for form in _iter_term_forms(vocabulary):
            terms = form.drop_null().unique()
            _, term_idx = _distinct_pairs(doc_idx, _index_in(form, terms)[vocab_idx])
            yield pa.record_batch(
                {"term": terms, "n": np.bincount(term_idx, minlength=len(terms))}
            )


def _count_documents_by_fold(
    batches: Batches, terms: pa.Array, vouching: int | None
) -> Batches:
    """Count the documents containing each term, per fold.

    If ``vouching`` is set, documents with more distinct matching words than that are down-weighted.
    """
    counts = np.zeros((_NUM_FOLDS, len(terms)))
    for docs in slice_text_batches(batches):
        words, vocabulary, word_ids = _read(docs["text"])
        doc_idx, vocab_idx = _distinct_pairs(owners(words.bounds), word_ids)
        forms = list(_iter_term_forms(vocabulary))
        matches = _index_in(pa.concat_arrays(forms), terms).reshape(len(forms), -1)[
            :, vocab_idx
        ]
        doc_weights = np.ones(len(docs))
        if vouching:
            match_counts = np.bincount(
                doc_idx[(matches >= 0).any(axis=0)], minlength=len(docs)
            )
            doc_weights = vouching / np.maximum(match_counts, vouching)
        doc_idx, term_idx = _distinct_pairs(
            np.tile(doc_idx, len(forms)), matches.ravel()
        )
        np.add.at(
            counts, (docs["fold"].to_numpy()[doc_idx], term_idx), doc_weights[doc_idx]
        )
    fold, term_idx = np.nonzero(counts)
    yield pa.record_batch({"fold": fold, "term": term_idx, "n": counts[fold, term_idx]})


def _out_of_fold_features(
    batches: Batches, lexicons: list[dict[str, float]]
) -> Batches:
    models = [ToxicityModel(lexicon) for lexicon in lexicons]
    for docs in slice_text_batches(batches):
        for fold, model in enumerate(models):
            held_out = docs.filter(pc.equal(docs["fold"], fold))
            signs = 2 * held_out["label"].to_numpy() - 1
            features = model.match(held_out["text"])[1] * signs[:, None]
            yield pa.record_batch(
                {"row": pa.array(list(features), pa.list_(pa.float64()))}
            )
