"""PII recognizers: the regex, validator and context words for each kind of personal data.

Patterns use possessive quantifiers to prevent backtracking and lookbehinds to avoid restarting inside a run that has
already failed to match. They match the same text as their naive forms, but in linear time and without recursion on
pathological input such as a million digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    get,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    when,
)


@dataclass(frozen=True)
class Recognizer:
    """``pattern`` finds candidate spans, ``is_valid`` validates them, and context words adjust their ``score``.

    ``cue`` is a cheap prefilter regex that every match contains; texts without it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()
    cue: str = "[0-9]"


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    return _validate_digits(
        match, 13, 19, _digit_sum(reverse(_extract_digits(match)), luhn_term) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """Check for 15 to 34 characters that equal 1 mod 97 after moving the first four to the end (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = replace(concat(substr(match, lit(5)), substring(match, 1, 4)), lit(" "))
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_routing_number(match: Column) -> Column:
    """Check the ABA routing number checksum: the digits, with repeating weights 3, 7, 1, sum to a multiple of 10."""
    return (
        _digit_sum(match, lambda digit, i: digit * get(lit([3, 7, 1]), i % 3)) % 10 == 0
    )


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return _validate_digits(match, 9, 15, lit(True))


def is_social_security_number(match: Column) -> Column:
    """Reject SSNs whose area, group or serial number is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _validate_digits(
    match: Column, min_digits: int, max_digits: int, condition: Column
) -> Column:
    return when(
        length(_extract_digits(match)).between(min_digits, max_digits), condition
    ).otherwise(False)


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(split(digits, ""), lambda digit, i: term_fn(digit.cast("int"), i))
    return aggregate(terms, lit(0), lambda total, value: total + value)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_CONTEXT_WORDS = ("account", "bank", "transfer", "konto", "compte", "cuenta")
_ORDER_CONTEXT_WORDS = ("order", "invoice", "serial", "tracking", "isbn")

EMAIL = Recognizer(
    "email",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    isnotnull,
    0.85,
    ("email", "mail", "contact", "courriel", "correo"),
    cue="@",
)
IP_ADDRESS = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    is_ip_address,
    0.7,
    ("ip", "address", "host", "server", "client", "adresse"),
    ("version", "release", "section"),
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    is_card_number,
    0.8,
    ("card", "credit", "debit", "visa", "mastercard", "karte", "carte", "tarjeta"),
    _ORDER_CONTEXT_WORDS,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    is_phone_number,
    0.7,
    _PHONE_CONTEXT_WORDS,
    _ORDER_CONTEXT_WORDS,
)
IBAN = Recognizer(
    "iban",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    is_iban,
    0.85,
    ("iban", *_BANK_CONTEXT_WORDS),
)

# The next three are prone to false positives, so they need a supporting context word to reach the default threshold.
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    is_phone_number,
    0.3,
    _PHONE_CONTEXT_WORDS,
    _ORDER_CONTEXT_WORDS,
)
SOCIAL_SECURITY = Recognizer(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    is_social_security_number,
    0.3,
    ("ssn", "social security", "taxpayer"),
    _ORDER_CONTEXT_WORDS,
)
ROUTING_NUMBER = Recognizer(
    "routing",
    r"(?<![A-Za-z0-9])[0-9]{9}(?![A-Za-z0-9])",
    is_routing_number,
    0.3,
    ("routing", "aba", *_BANK_CONTEXT_WORDS),
    _ORDER_CONTEXT_WORDS,
)

HIGH_CONFIDENCE_RECOGNIZERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    IBAN,
    LOCAL_PHONE,
    SOCIAL_SECURITY,
    ROUTING_NUMBER,
)
