"""String normalisation and validation for codes, names and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches 1+ characters, "@", 2+ characters, a dot, 2+ characters. Possessive quantifiers commit to
# the first eligible "@" and dot, which loses no matches and keeps matching linear on long values.
EMAIL_PATTERN = r"(?s)\A.[^@]*+@..[^.]*+\..."


def normal_code(text: Column | str) -> Column:
    """Normalise an airport, plane, job or unit code: uppercase it and trim trailing spaces."""
    return F.upper(F.rtrim(text))


def fold_text(text: Column | str) -> Column:
    """Normalise an email address or name for comparison: lowercase it and trim trailing spaces."""
    return F.lower(F.rtrim(text))


def is_longer_than(text: Column, max_length: Column | int) -> Column:
    """Check whether text exceeds ``max_length`` UTF-16 code units; an emoji counts as two."""
    utf16_length = F.length(text) + F.regexp_count(
        text, F.lit(r"[\x{10000}-\x{10FFFF}]")
    )
    # The UTF-16 length never exceeds the byte length, so the cheap check usually short-circuits.
    return (F.octet_length(text) > max_length) & (utf16_length > max_length)


def is_email(text: Column) -> Column:
    """Check a customer email address against a deliberately permissive pattern."""
    return text.rlike(EMAIL_PATTERN)
