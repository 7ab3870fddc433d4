"""Column expressions shared by the operators: strict parsing of raw text."""

from ledgerloom.functions.dates import parse_date, parse_iso_date, parse_compact_date
from ledgerloom.functions.numbers import (
    DECIMAL_TEXT,
    MONEY_TEXT,
    SIGNED_INTEGER,
    SIGNED_NUMBER,
    integer_value,
    is_decimal_text,
    is_signed_integer,
    is_signed_number,
    parse_decimal,
    parse_money,
)
from ledgerloom.functions.text import (
    WORD_SEPARATORS,
    byte_length,
    field,
    split_fields,
    strip_quotes,
    strip_trailing_cr,
    words,
)

__all__ = [
    "DECIMAL_TEXT", "MONEY_TEXT", "SIGNED_INTEGER", "SIGNED_NUMBER", "WORD_SEPARATORS",
    "byte_length", "field", "integer_value", "is_decimal_text", "is_signed_integer",
    "is_signed_number", "parse_compact_date", "parse_date", "parse_decimal",
    "parse_iso_date", "parse_money", "split_fields", "strip_quotes", "strip_trailing_cr",
    "words",
]
