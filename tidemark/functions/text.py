"""Parsing of raw text rows and formatting of report lines, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole token of ASCII digits (a node id or an unsigned integer field).
DIGITS = r"^[0-9]+\z"
# An integer field: optional minus sign, then digits.
INTEGER = r"^-?[0-9]+\z"
# A decimal number: optional minus sign, digits, optional fraction.
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def split_keep_empty(text: Column, sep: str) -> Column:
    """Split at every ``sep`` (a literal), keeping empty and trailing tokens."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(text, pattern, -1)


def is_integer(text: Column) -> Column:
    return text.rlike(INTEGER)


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL)


def to_cents(text: Column) -> Column:
    """A decimal string rounded half up to cents, as decimal(18,2).

    Null when the text is not a decimal number or does not fit.
    """
    wide = F.when(is_decimal(text), text).try_cast("decimal(38,18)")
    return F.round(wide, 2).try_cast("decimal(18,2)")


def money_text(amount: Column) -> Column:
    """Exactly two decimals, leading minus when negative, no separators."""
    return amount.cast("decimal(38,2)").cast("string")


def or_null_word(value: Column) -> Column:
    """A value as text, or the word 'null' when it is missing."""
    return F.coalesce(value.cast("string"), F.lit("null"))
