"""Spark expressions that generate format-preserving synthetic values for personal data.

A surrogate is a deterministic function of its ``kind``, the ``value`` it replaces, a secret
``seed`` and ``extra_length``, the number of characters or syllables allowed beyond the original
format.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerotally.llm.entities import (
    TYPES_WITH_SEPARATORS,
    is_feminine_surname,
    detect_script,
)
from aerotally.llm.names import NAMES, SYLLABLES

# Order matters: a replacement comes from the alphabet of the first matching character class.
_ALPHABETS = {
    "[0-9]": string.digits,
    r"[\p{IsCyrillic}&&\p{Ll}]": "абвгдежзиклмнопрстуфхцчшэюя",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"[\p{IsGreek}&&\p{Ll}]": "αβγδεζηθικλμνξοπρτυφχψω",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΤΥΦΧΨΩ",
    r"\p{IsHan}": "山水天地日月星云风雨花草木林金石",
    r"\p{Lu}": string.ascii_uppercase,
    r"\p{L}": string.ascii_lowercase,
}
# These prefixes are preserved because they only identify a country, an issuer or a service.
_PRESERVED_PREFIX_PATTERNS = {
    "phone": "^(?:.(?=.{9}$)|..)",
    "card": "^(?:3.|.)",
    "iban": "^..",
    "access_key": "^(?:A.IA|gh._|sk-)",
}
# Reserved for examples by RFC 2606, so generated addresses never reach a real mailbox.
_EXAMPLE_DOMAINS = ["example.com", "example.net", "example.org"]


def surrogate(
    kind: Column, value: Column, seed: Column, extra_length: Column
) -> Column:
    """Generate a normalized surrogate of the same kind, gender, script and format as ``value``."""
    prefix = F.lit("")
    for prefix_kind, pattern in _PRESERVED_PREFIX_PATTERNS.items():
        prefix = F.when(
            kind == prefix_kind, F.regexp_extract(value, pattern, 0)
        ).otherwise(prefix)
    padded_suffix = F.concat(
        F.substring(value, F.length(prefix) + 1, F.length(value)),
        F.repeat(F.lit("0"), extra_length),
    )
    randomized = F.concat(
        prefix, _randomize_characters(padded_suffix, seed, value.rlike("^[0-9a-f]+$"))
    )

    def apply_check_digits(number: Column) -> Column:
        card_case = F.when(kind == "card", _with_luhn_check_digit(number))
        return card_case.when(
            kind == "iban", _with_iban_check_digits(number)
        ).otherwise(number)

    return (
        F.when(kind.endswith("name"), _generate_name(kind, value, seed, extra_length))
        .when(kind == "email", _generate_email(value, seed, extra_length))
        .when(kind == "ip_address", _generate_ip_address(value, seed, extra_length))
        .otherwise(F.transform(F.array(randomized), apply_check_digits)[0])
    )


def match_mention_format(kind: Column, replacement: Column, mention: Column) -> Column:
    """Format a surrogate with the separators or letter case of the original mention."""

    def append_character(acc: Column, character: Column) -> Column:
        n_consumed = F.length(F.regexp_replace(acc, "[^0-9A-Z]", ""))
        is_alphanumeric = character.rlike("[0-9A-Z]")
        return F.concat(
            acc,
            F.when(
                is_alphanumeric, F.substring(replacement, n_consumed + 1, 1)
            ).otherwise(character),
        )

    n_alphanumeric = F.length(F.regexp_replace(mention, "[^0-9A-Z]", ""))
    overflow = F.substring(replacement, n_alphanumeric + 1, F.length(replacement))
    with_separators = F.concat(
        F.aggregate(F.split(mention, ""), F.lit(""), append_character), overflow
    )
    is_uppercase_email = (kind == "email") & (mention == F.upper(mention))
    case_matched = F.when(is_uppercase_email, F.upper(replacement)).otherwise(
        replacement
    )
    return F.when(kind.isin(TYPES_WITH_SEPARATORS), with_separators).otherwise(
        case_matched
    )


def _seeded_randint(
    seed: Column, position: Column, upper_bound: Column | int
) -> Column:
    """Return a deterministic pseudorandom integer in ``[0, upper_bound)``."""
    return F.pmod(F.xxhash64(seed, position), F.lit(upper_bound)).cast("int")


def _randomize_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Randomize letters and digits, preserving script, case and all other characters."""

    def replace_character(character: Column, position: Column) -> Column:
        alphabet = F.when(character.rlike("[a-f]") & is_hex, "abcdef")
        for pattern, letters in _ALPHABETS.items():
            alphabet = alphabet.when(character.rlike(pattern), letters)
        alphabet = alphabet.otherwise(character)
        return F.substring(
            alphabet, 1 + _seeded_randint(seed, position, F.length(alphabet)), 1
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), replace_character),
        "",
    )


def _generate_name(
    kind: Column, value: Column, seed: Column, extra_length: Column
) -> Column:
    """Pick a name of the same kind and script, prepending syllables once the list is exhausted."""

    def lookup(mapping: Mapping[str, list[str]], key: Column) -> Column:
        return F.create_map(
            *(F.lit(part) for entry in mapping.items() for part in entry)
        )[key]

    def random_choice(choices: Column, position: Column) -> Column:
        return F.get(choices, _seeded_randint(seed, position, F.size(choices)))

    script = detect_script(value)
    gendered_kind = random_choice(F.lit(["female_name", "male_name"]), F.lit(-1))
    lookup_key = F.concat(
        F.when(kind == "given_name", gendered_kind).otherwise(kind), script
    )
    names = lookup(
        {"".join(key): names.split() for key, names in NAMES.items()}, lookup_key
    )
    syllables = lookup(
        {key: entries.split() for key, entries in SYLLABLES.items()}, script
    )
    prefix = F.transform(
        F.array_repeat(F.lit(0), extra_length), lambda _, i: random_choice(syllables, i)
    )
    suffix = F.when((kind == "surname") & is_feminine_surname(value), "а")
    return F.initcap(F.concat_ws("", prefix, random_choice(names, F.lit(-2)), suffix))


def _generate_email(value: Column, seed: Column, extra_length: Column) -> Column:
    """Generate an address with the same local part and subdomain format under a reserved domain."""
    template = F.concat(
        F.repeat(F.lit("a"), extra_length),
        F.regexp_replace(value, r"[^.@]+\.[^.@]+$", ""),
    )
    domain = F.get(
        F.lit(_EXAMPLE_DOMAINS), _seeded_randint(seed, F.lit(-1), len(_EXAMPLE_DOMAINS))
    )
    return F.concat(_randomize_characters(template, seed, F.lit(False)), domain)


def _generate_ip_address(value: Column, seed: Column, extra_length: Column) -> Column:
    """Generate valid octets with the same digit counts, or any octets once those are exhausted."""

    def generate_octet(original: Column, position: Column) -> Column:
        n_digits = F.when(extra_length == 0, F.length(original)).otherwise(0)
        low, high = (
            F.get(F.lit(bounds), n_digits)
            for bounds in ([0, 1, 10, 100], [256, 10, 100, 224])
        )
        return (low + _seeded_randint(seed, position, high - low)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _with_luhn_check_digit(number: Column) -> Column:
    """Replace the last digit of a card number with its Luhn check digit."""

    def luhn_value(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = F.substring(number, 1, F.length(number) - 1)
    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(number: Column) -> Column:
    """Replace the third and fourth characters of an IBAN with its ISO 7064 check digits."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    country = F.substring(number, 1, 2)
    account = F.substring(number, 5, F.length(number))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
