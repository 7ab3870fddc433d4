"""Strict number parsing: a text is a number only if it has the exact shape.

Spark's casts are looser than the data rules (``'NaN'`` and ``'1e3'`` cast to
doubles, ``' 7'`` to integers), so every parser first checks the shape with a
pattern and only then casts with ``try_cast``.  Surrounding spaces are ignored:
``F.trim`` removes spaces only, not tabs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text as written in measurement exports: optional sign, digits with an
# optional fraction; a trailing dot ('3504.') and a leading dot ('.5') are allowed.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# A number in person records: optional minus, digits, optional dot and digits.
SIGNED_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
# A whole number: optional minus and ASCII digits only.
SIGNED_INTEGER = r"\A-?[0-9]+\z"
# Money: optional minus, digits, optional dot and one or two digits.
MONEY_TEXT = r"\A-?[0-9]+(?:\.[0-9]{1,2})?\z"


def _trimmed(c) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def is_decimal_text(c) -> Column:
    return F.coalesce(_trimmed(c).rlike(DECIMAL_TEXT), F.lit(False))


def is_signed_number(c) -> Column:
    return F.coalesce(_trimmed(c).rlike(SIGNED_NUMBER), F.lit(False))


def is_signed_integer(c) -> Column:
    return F.coalesce(_trimmed(c).rlike(SIGNED_INTEGER), F.lit(False))


def parse_decimal(c) -> Column:
    """DOUBLE of a decimal text, NULL for anything else ('NaN', junk, empty)."""
    t = _trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_money(c) -> Column:
    """DECIMAL(18,2) of a money text, NULL for '12,50', '1.2e3', 'NaN', empty."""
    t = _trimmed(c)
    return F.when(t.rlike(MONEY_TEXT), t.try_cast("decimal(18,2)"))


def integer_value(c) -> Column:
    """DECIMAL(38,0) of a whole-number text, NULL when the text is not one.

    Texts too long for 38 digits keep their order: they map to +-10^37 so that
    comparisons against small bounds still classify them correctly.
    """
    t = _trimmed(c)
    value = t.try_cast("decimal(38,0)")
    big = F.lit(str(10**37)).cast("decimal(38,0)")
    huge = F.when(t.startswith("-"), -big).otherwise(big)
    return F.when(t.rlike(SIGNED_INTEGER), F.coalesce(value, huge))
