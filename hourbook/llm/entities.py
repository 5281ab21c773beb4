"""PII entity kinds, with the detection pattern, normalization and surrogate generator for each."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from hourbook.llm.person_names import NAME_WORD, draw, generate_name

# After this many collisions, assume the format is nearly exhausted and allow surrogates longer than the original.
STRICT_ATTEMPTS = 6

_CYRILLIC = "абвгдежзиклмнопрстуфхцчшыэюяйщъьё"
_GREEK = "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώς"
_ALPHABETS = (
    string.digits,
    string.ascii_uppercase,
    _CYRILLIC,
    _CYRILLIC.upper(),
    _GREEK,
    _GREEK.upper(),
)
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_STREET_TYPE = "(?:Avenue|Boulevard|Drive|Lane|Road|Square|Street)"
_SECRET_NAME = r"""(?i:api_?key|passw(?:or)?d|secret|token)["']? ?[=:] ?["']?"""


class SurrogateContext(NamedTuple):
    """Inputs to surrogate generation: a keyed `seed` per entity and `attempt`, and the `key` for seeding shared parts.

    `gender` is the majority gender across the mentions of a first name, and null for other entities.
    """

    seed: Column
    attempt: Column
    key: Column
    gender: Column


def _identity(mention: Column) -> Column:
    return mention


def _render_verbatim(_: Column, surrogate: Column) -> Column:
    return surrogate


class EntityKind(NamedTuple):
    """A kind of PII whose mentions match `pattern` and start with a character in the regex class `first`.

    `identify` normalizes a mention to its canonical value, or null for a false positive. `invent` generates a surrogate
    canonical value, and `render` formats that surrogate like the original mention.
    """

    name: str
    first: str
    pattern: str
    invent: Callable[[Column, SurrogateContext], Column]
    identify: Callable[[Column], Column] = _identity
    render: Callable[[Column, Column], Column] = _render_verbatim


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate alternating elements of `segments` and `replacements` until both arrays are exhausted."""
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _scramble(
    value: Column, seed: Column, alphabets: Sequence[str] = _ALPHABETS
) -> Column:
    """Replace each digit and letter with a pseudorandom one from the same alphabet, falling back to a-z."""

    def replace_char(char: Column, index: Column) -> Column:
        branches = (
            when(contains(lit(alphabet), char), draw(alphabet, seed, index))
            for alphabet in alphabets
        )
        fallback = when(
            char.rlike(r"[\p{L}\p{N}]"), draw(string.ascii_lowercase, seed, index)
        )
        return coalesce(*branches, fallback, char)

    return array_join(transform(array_remove(split(value, ""), ""), replace_char), "")


def _generate_same_format(value: Column, dice: SurrogateContext) -> Column:
    value = concat(value, repeat(lit("0"), dice.attempt - STRICT_ATTEMPTS + 1))
    is_hex = value.rlike(r"^[\p{XDigit}:]{8,}$")
    return when(is_hex, _scramble(value, dice.seed, _HEX_ALPHABETS)).otherwise(
        _scramble(value, dice.seed)
    )


def _strip_formatting(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9A-Z]", "")


def _apply_formatting(mention: Column, characters: Column) -> Column:
    """Replace the digits and uppercase letters of `mention` with `characters`, preserving spaces and punctuation."""
    return interleave(split(mention, "[0-9A-Z]"), split(characters, ""))


def _generate_email(address: Column, dice: SurrogateContext) -> Column:
    """Generate a surrogate email address, mapping each host consistently and preserving the top-level domain."""
    user, host, tld = (
        regexp_extract(address, r"^(.+)@(.+)(\.[^.]+)$", group) for group in (1, 2, 3)
    )
    return concat(
        _generate_same_format(user, dice),
        lit("@"),
        _scramble(host, sha2(concat(dice.key, host), 256)),
        tld,
    )


def _render_email(mention: Column, address: Column) -> Column:
    return when(mention == upper(mention), upper(address)).otherwise(address)


def _extract_phone_part(mention: Column, group: int) -> Column:
    """Extract the preserved dialling prefix (group 1) or the up to nine final digits common to all formats (group 2)."""
    return regexp_extract(_strip_formatting(mention), r"^(\d+?)(\d{1,9})$", group)


def _luhn_remainder(digits: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(digits), ""), compute_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10


def _normalize_card(mention: Column) -> Column:
    return when(
        _luhn_remainder(_strip_formatting(mention)) == 0, _strip_formatting(mention)
    )


def _generate_card(number: Column, dice: SurrogateContext) -> Column:
    """Generate a surrogate card number with the same first digit (the card network) and a valid Luhn check digit."""
    body = concat(
        left(number, lit(1)),
        _generate_same_format(substr(number, lit(2), length(number) - 2), dice),
    )
    return concat(
        body, pmod(-_luhn_remainder(concat(body, lit("0"))), lit(10)).cast("string")
    )


def _iban_remainder(account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _normalize_iban(mention: Column) -> Column:
    return when(
        _iban_remainder(_strip_formatting(mention)) == 1, _strip_formatting(mention)
    )


def _generate_iban(account: Column, dice: SurrogateContext) -> Column:
    """Generate a surrogate IBAN with the same country code and valid check digits."""
    country = left(account, lit(2))
    bban = _scramble(substr(account, lit(5)), dice.seed, _ALPHABETS[:2])
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), bban))
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)


def _generate_ipv4(address: Column, dice: SurrogateContext) -> Column:
    def generate_octet(digits: Column, index: Column) -> Column:
        width = when(dice.attempt < STRICT_ATTEMPTS, length(digits)).otherwise(0)
        min_value = lit([1, 1, 10, 100])[width]
        range_size = lit([254, 9, 90, 155])[width]
        return (min_value + pmod(xxhash64(dice.seed, index), range_size)).cast("string")

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _generate_street_address(address: Column, dice: SurrogateContext) -> Column:
    """Generate a surrogate address with the same street type. Street names map consistently during strict attempts."""
    number, street, street_type = (
        regexp_extract(address, r"^(\d+)(.+)( \S+)$", group) for group in (1, 2, 3)
    )
    is_strict = dice.attempt < STRICT_ATTEMPTS
    seed = when(is_strict, sha2(concat(dice.key, street), 256)).otherwise(dice.seed)
    trailing_digits = _scramble(substr(number, lit(2)), dice.seed, [string.digits])
    return concat(
        draw(string.digits[1:], dice.seed),
        trailing_digits,
        _scramble(street, seed),
        street_type,
    )


# If two kinds match at the same position, the one listed first takes precedence.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"\p{L}\p{N}_",
        r"[\w.%+\-\p{L}]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _generate_email,
        identify=lower,
        render=_render_email,
    ),
    EntityKind(
        "ipv4", r"\d", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _generate_ipv4
    ),
    EntityKind(
        "ipv6",
        r"\p{XDigit}",
        f"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{5}}{_HEXTET}|(?:{_HEXTET}:){{0,4}}(?::{_HEXTET}){{1,5}})",
        _generate_same_format,
        identify=lower,
    ),
    EntityKind(
        "card",
        r"\d",
        r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _generate_card,
        identify=_normalize_card,
        render=_apply_formatting,
    ),
    EntityKind(
        "social_security_number",
        r"\d",
        r"\d{3}-\d\d-\d{4}",
        _generate_same_format,
        identify=_strip_formatting,
        render=_apply_formatting,
    ),
    EntityKind(
        "phone",
        r"\d+(",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\d){8,13}"
        r"|0[1-9](?:[ .]\d\d){4}|0[1-9]\d{1,3}[ /-]\d{3,4} ?\d{3,4}",
        _generate_same_format,
        identify=lambda mention: _extract_phone_part(mention, 2),
        render=lambda mention, digits: _apply_formatting(
            mention, concat(_extract_phone_part(mention, 1), digits)
        ),
    ),
    EntityKind(
        "street_address",
        "1-9",
        rf"\d{{1,5}}+(?: \p{{Lu}}\p{{Ll}}{{1,20}}+){{1,3}} {_STREET_TYPE}",
        _generate_street_address,
    ),
    EntityKind(
        "iban",
        "A-Z",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        _generate_iban,
        identify=_normalize_iban,
        render=_apply_formatting,
    ),
    EntityKind(
        "access_key",
        "Ag",
        r"(?:AKIA|ASIA)[A-Z\d]{16}|gh[oprsu]_[A-Za-z\d]{36}",
        lambda key, dice: concat(
            left(key, lit(4)), _generate_same_format(substr(key, lit(5)), dice)
        ),
    ),
    EntityKind(
        "secret",
        "APSTapst",
        rf"""{_SECRET_NAME}(?=[^\s"',;\d]{{0,64}}+\d)[^\s"',;]{{6,}}+""",
        _generate_same_format,
        identify=lambda mention: regexp_replace(mention, f"^{_SECRET_NAME}", ""),
        render=lambda mention, secret: concat(
            regexp_extract(mention, f"^{_SECRET_NAME}", 0), secret
        ),
    ),
)

# Names are detected from the words known to be names in each document, not by searching for this pattern.
NAME_KIND = EntityKind(
    "name",
    r"\p{Lu}",
    NAME_WORD,
    lambda name, dice: generate_name(name, dice.gender, dice.seed, dice.attempt),
)
