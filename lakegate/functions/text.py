"""Text parsing helpers for dirty, all-string landed data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer with optional sign and optional surrounding spaces (not tabs).
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
# A plain decimal number: optional sign, digits with an optional fraction, no exponent, no
# thousands separators, optional surrounding spaces.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"


def parse_integer_text(text: Column, as_type: str = "bigint") -> Column:
    """Integer value of ``text``; null when it is not a plain in-range integer."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(as_type))


def parse_decimal_text(text: Column, as_type: str = "decimal(18,2)") -> Column:
    """Numeric value of ``text``; null for NaN, words, thousands separators or overflow."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(as_type))


def text_length(text: Column) -> Column:
    """Length in Unicode characters, with null counted as 0."""
    return F.coalesce(F.char_length(text), F.lit(0))


def decode_object_key(key: Column) -> Column:
    """Decode an object-store event key: ``+`` becomes a space, then ``%XX`` escapes as UTF-8.

    A malformed escape gives null.
    """
    return F.try_url_decode(key)
