"""Text expressions: quotes, line endings, field splitting and words.

All patterns are Java regular expressions evaluated inside the JVM, so they stay
in whole-stage code generation.  ``\\z`` is used instead of ``$`` because ``$``
also matches before a final line feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = r"[ \t\n\r\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c) -> Column:
    """Remove every double-quote character (``"0027287599"`` -> ``0027287599``)."""
    return F.translate(_col(c), '"', "")


def strip_trailing_cr(c) -> Column:
    """Drop one carriage return at the end of a line (files written with CRLF)."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_fields(c, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty fields.

    ``'a;b;;'`` gives ``[a, b]`` while ``'a;;b'`` keeps its inner empty field,
    which is how line-oriented jobs count fields.
    """
    quoted = r"\Q" + sep + r"\E"
    return F.split(F.regexp_replace(_col(c), "(?:" + quoted + ")+\\z", ""), quoted)


def field(fields: Column, position: int) -> Column:
    """1-based field of a split line, NULL past the end (never an error)."""
    return F.get(fields, position - 1)


def byte_length(c) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(_col(c))


def words(c) -> Column:
    """Array of the non-empty pieces of a line split at runs of separators."""
    return F.filter(F.split(_col(c), WORD_SEPARATORS), lambda w: w != F.lit(""))
