"""Detect personally identifiable information (PII) using Spark's built-in string functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerotally.llm.names import FEMININE_SUFFIXES, NAMES, TITLES

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NUMBER_END_PATTERN = r"(?![0-9A-Za-z]|[.,-][0-9])"
# Matches the label before a secret. The label is preserved; only the value after it is replaced.
SECRET_LABEL_PATTERN = (
    r"(?=[PpSsTtAa])(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
    r"""["']? {0,3}(?:= {0,3}["']?|: {0,3}(?:["']|(?=[^\s"']{0,64}[0-9])))"""
)

# Java regexes, in priority order. All group repetitions are bounded, so long texts cannot cause a
# stack overflow.
PII_PATTERNS = {
    "email": r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}",
    "secret": SECRET_LABEL_PATTERN + r"""[^\s"']{5,}[^\s"'.,;)]""",
    "access_key": r"(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z]{20,}+)(?!\w)",
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?=(?: ?[A-Z]){0,4} ?[0-9]{3})"
        r"(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    # Match even if the check digit or issuer is invalid: it may be one typo from a real number.
    "card": (
        r"(?<![0-9][.,])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})"
        + _NUMBER_END_PATTERN
    ),
    "ssn": r"(?<![0-9]-)[0-9]{3}-[0-9]{2}-[0-9]{4}" + _NUMBER_END_PATTERN,
    "ip_address": rf"(?<![0-9]\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?![0-9A-Za-z]|\.[0-9])",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])"
        r"|\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
        r"|\+[2-9](?:[ .-]?\(?[0-9]\)?){6,12}[0-9](?![0-9])"
    ),
}

# Entity types whose separators are ignored when comparing values.
TYPES_WITH_SEPARATORS = ["phone", "card", "ssn", "iban"]

_WORD_START_PATTERN = r"(?<![\p{L}0-9])"
_NAME_WORD_PATTERN = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}(?![\p{L}0-9])"
)


def _regex_alternation(*word_lists: str) -> str:
    return (
        "(?:" + "|".join(word for words in word_lists for word in words.split()) + ")"
    )


def _given_names(entity_type: str) -> list[str]:
    return [
        name
        for (name_type, _), names in NAMES.items()
        if name_type == entity_type
        for name in names.split()
    ]


_TITLE_PATTERN = _regex_alternation(*TITLES.values()) + r"\.? "
_GIVEN_NAME_PATTERN = _regex_alternation(
    *_given_names("female_name"), *_given_names("male_name")
)
# The lookahead rejects most words before they are compared with the title and name lists.
_PERSON_PATTERN = (
    r"(?=[\p{Lu}гκ]\p{Ll}++\.? \p{Lu})"
    rf"(?:(?:{_TITLE_PATTERN}){{1,3}}{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?|(?:{_GIVEN_NAME_PATTERN} ){{1,3}}{_NAME_WORD_PATTERN})"
)
_STRUCTURED_PII_PATTERN = "|".join(PII_PATTERNS.values())


def contains_pii(text: Column) -> Column:
    """Return whether the text contains any PII, or false if it is null."""
    return F.coalesce(
        text.rlike(
            f"{_WORD_START_PATTERN}(?:{_STRUCTURED_PII_PATTERN}|{_PERSON_PATTERN})"
        ),
        F.lit(False),
    )


def extract_name_tokens(text: Column) -> Column:
    """Extract the distinct tokens of person names as structs of ``kind`` and ``value``.

    A person name is a title followed by one or two capitalised words, or known given names followed
    by a surname. A given name's gender is looked up in the name lists, falling back to the title.
    """

    def tokenize_name(full_name: Column) -> Column:
        tokens = F.split(
            F.regexp_replace(full_name, f"^(?:{_TITLE_PATTERN})+", ""), " "
        )

        def classify_token(token: Column, index: Column) -> Column:
            entity_type = F.when(index == F.size(tokens) - 1, "surname")
            for gender in ("female_name", "male_name"):
                entity_type = entity_type.when(token.isin(_given_names(gender)), gender)
            for gender in ("female_name", "male_name"):
                entity_type = entity_type.when(
                    full_name.rlike(rf"^{_regex_alternation(TITLES[gender])}\.? "),
                    gender,
                )
            return F.struct(
                entity_type.otherwise("given_name").alias("kind"), token.alias("value")
            )

        return F.transform(tokens, classify_token)

    full_names = F.regexp_extract_all(
        text, F.lit(_WORD_START_PATTERN + _PERSON_PATTERN), 0
    )
    return F.array_distinct(
        F.flatten(F.transform(F.array_distinct(full_names), tokenize_name))
    )


def build_mention_pattern(name_tokens: Column) -> Column:
    """Build a regex matching structured PII or any `extract_name_tokens` token, even on its own."""
    name_pattern = F.concat(
        F.lit("|(?:"),
        F.array_join(name_tokens["value"], "|"),
        F.lit(r")(?![\p{L}0-9])"),
    )
    name_branch = F.when(F.size(name_tokens) > 0, name_pattern).otherwise("")
    return F.concat(
        F.lit(f"{_WORD_START_PATTERN}(?:{_STRUCTURED_PII_PATTERN}"),
        name_branch,
        F.lit(")"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the first `PII_PATTERNS` type that matches the mention, or ``name`` if none does."""
    cases = (
        (mention.rlike(f"^(?:{pattern})$"), entity_type)
        for entity_type, pattern in PII_PATTERNS.items()
    )
    return reduce(lambda acc, case: acc.when(*case), cases, F).otherwise("name")


def extract_preserved_prefix(entity_type: Column, mention: Column) -> Column:
    """Extract the non-identifying prefix of a mention, which is left unchanged on replacement."""
    return (
        F.when(
            entity_type == "secret",
            F.regexp_extract(mention, f"^{SECRET_LABEL_PATTERN}", 0),
        )
        .when(entity_type == "phone", F.regexp_extract(mention, r"^\+1", 0))
        .otherwise("")
    )


def normalize_entity(entity_type: Column, raw_value: Column) -> Column:
    """Return the canonical form of an entity, so that formatting variants compare equal."""
    return (
        F.when(entity_type == "email", F.lower(raw_value))
        .when(
            entity_type.isin(TYPES_WITH_SEPARATORS),
            F.regexp_replace(raw_value, "[^0-9A-Z]", ""),
        )
        .otherwise(raw_value)
    )


def detect_script(word: Column) -> Column:
    """Return the script of the first letter: ``cyrillic``, ``greek`` or, by default, ``latin``."""
    cyrillic = F.when(word.rlike(r"^\p{IsCyrillic}"), "cyrillic")
    return cyrillic.when(word.rlike(r"^\p{IsGreek}"), "greek").otherwise("latin")


def is_feminine_surname(word: Column) -> Column:
    """Return whether a surname ends in a feminine suffix."""
    return word.rlike(_regex_alternation(FEMININE_SUFFIXES) + "$")
