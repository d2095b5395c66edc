"""Patterns and expressions for machine-shaped personal data.

Emails, phone numbers, payment card numbers and social security numbers are found with one
combined Java regular expression, so a single ``regexp_extract_all`` pass per text yields the
leftmost, non-overlapping matches of every kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A digit-shaped value must not touch a letter or digit on either side.
_NOT_AFTER = r"(?<![\p{L}\p{N}])"
_NOT_BEFORE = r"(?![\p{L}\p{N}])"

EMAIL = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
# The same, with a possessive local part: '@' is not a local-part character, so giving
# characters back can never help, and the scan does not retry each shorter prefix.
_EMAIL_SCAN = r"[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
CARD = r"(?:\d{16}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4})"
SSN = r"\d{3}-\d{2}-\d{4}"
PHONE = r"(?:\+1 )?(?:\(\d{3}\) |\d{3}[-.])?\d{3}[-.]\d{4}"

# Alternatives are ordered so that, at one start position, the longer kind is tried first.
STRUCTURED_PII = (f"{_EMAIL_SCAN}|{_NOT_AFTER}{CARD}{_NOT_BEFORE}|{_NOT_AFTER}{SSN}{_NOT_BEFORE}"
                  f"|{_NOT_AFTER}{PHONE}{_NOT_BEFORE}")

KINDS = ["email", "phone", "card", "ssn"]


def structured_matches(text: Column) -> Column:
    """All leftmost non-overlapping matches in ``text``, in text order (empty for null)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(STRUCTURED_PII), 0),
                      F.array().cast("array<string>"))


def kind_of(value: Column) -> Column:
    return (F.when(value.contains("@"), "email")
             .when(value.rlike(f"^{CARD}$"), "card")
             .when(value.rlike(f"^{SSN}$"), "ssn")
             .otherwise("phone"))


def luhn_valid(value: Column) -> Column:
    """Luhn check over the digits of a 16-digit card number."""
    digits = F.regexp_replace(value, r"[^0-9]", "")

    def add(acc, i):
        d = F.substring(digits, i + 1, 1).cast("int")
        doubled = F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)
        return acc + F.when((F.length(digits) - 1 - i) % 2 == 1, doubled).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return F.when(F.length(digits) == 16, total % 10 == 0)


def mask_value(value: Column) -> Column:
    """Keep the first character and turn every other one into '*'."""
    return F.concat(F.substring(value, 1, 1), F.repeat(F.lit("*"), F.length(value) - 1))


def _longest_first(values: Column) -> Column:
    def compare(a, b):
        return (F.when(F.length(a) > F.length(b), -1).when(F.length(a) < F.length(b), 1)
                 .when(a < b, -1).when(a > b, 1).otherwise(0))
    return F.array_sort(F.array_distinct(values), compare)


def mask_values(text: Column, values: Column) -> Column:
    """Replace every occurrence of each value by its mask, longest values first.

    A masked value keeps only its first character, so a shorter value cannot be found again
    inside text that is already masked. Lengths in characters never change.
    """
    ordered = _longest_first(F.filter(values, lambda v: F.length(v) > 0))
    return F.aggregate(ordered, text, lambda acc, v: F.replace(acc, v, mask_value(v)))
