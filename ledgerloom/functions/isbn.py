"""International standard book numbers: check digits, and one form for all spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _weighted(text: Column, weights: list[int]) -> Column:
    """Sum of the leading digits times ``weights``; NULL if one of them is no digit."""
    parts = [F.substring(text, i + 1, 1).try_cast("int") * w for i, w in enumerate(weights)]
    return sum(parts[1:], parts[0])


def isbn13(c: str | Column) -> Column:
    """The 13-digit form of a valid ISBN text, else NULL.

    Spaces, hyphens and double quotes are ignored.  Ten characters are valid if their sum,
    weighted 10 down to 1 with a final X worth 10, is a multiple of 11; 13 digits if they
    begin with 978 or 979 and their sum, weighted 1, 3, 1, 3 and so on, is a multiple of 10.
    """
    text = F.translate(F.col(c) if isinstance(c, str) else c, 'x -"', "X")
    alternating = [1, 3] * 6
    last = F.when(F.substring(text, 10, 1) == "X", 10).otherwise(F.substring(text, 10, 1).try_cast("int"))
    short = text.rlike(r"\A[0-9]{9}[0-9X]\z") & ((_weighted(text, list(range(10, 1, -1))) + last) % 11 == 0)
    long = text.rlike(r"\A97[89][0-9]{10}\z") & (_weighted(text, [*alternating, 1]) % 10 == 0)
    stem = F.concat(F.lit("978"), F.substring(text, 1, 9))
    digit = F.pmod(-_weighted(stem, alternating), F.lit(10)).cast("string")
    return F.when(short, F.concat(stem, digit)).when(long, text)
