"""Normalization and comparison of manually entered codes and contact details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    translate,
    trim,
    when,
)

MIN_PHONE_DIGITS = 7


def normalize_text(text: Column | str) -> Column:
    """Lowercase and right-trim text to match the operational database's collation."""
    return lower(rtrim(text))


def matches_code(text: Column | str, code: str) -> Column:
    """Return whether the text equals ``code``, ignoring case and trailing spaces."""
    return normalize_text(text) == normalize_text(lit(code))


def normalize_email(email_col: str) -> Column:
    """Trim an email address and lowercase its ASCII letters; return null if it has no '@'."""
    normalized = translate(trim(email_col), ascii_uppercase, ascii_lowercase)
    return when(col(email_col).contains("@"), normalized)


def normalize_phone(phone_col: str) -> Column:
    """Return the digits of a phone number, or null if there are too few to identify a person."""
    digits = regexp_replace(phone_col, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
