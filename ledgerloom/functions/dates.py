"""Strict date parsing: the text must have the exact layout and be a real day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE_TEXT = r"\A[0-9]{8}\z"


def parse_date(c, fmt: str, shape: str) -> Column:
    """DATE when the text matches ``shape`` and is a real calendar date, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(shape), F.try_to_date(col, fmt))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd``; '2015-02-30', '2015-2-28' and '20150105' give NULL."""
    return parse_date(c, "yyyy-MM-dd", ISO_DATE_TEXT)


def parse_compact_date(c) -> Column:
    """``yyyyMMdd`` as used by fixed-width station reports."""
    return parse_date(c, "yyyyMMdd", COMPACT_DATE_TEXT)


_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000
_MINUTE_MICROS = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ wall-clock, whatever the session zone.

    Built from the wall-clock fields (date, hour, minute, second), which do
    not depend on the session time zone; casts and differences of TIMESTAMP_NTZ
    can pass through it and shift by an hour across daylight-saving changes.
    """
    col = _col(c)
    return (
        F.unix_date(F.to_date(col)).cast("long") * _DAY_MICROS
        + F.hour(col).cast("long") * _HOUR_MICROS
        + F.minute(col).cast("long") * _MINUTE_MICROS
        + (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("long")
    )


def ntz_from_micros(m) -> Column:
    """TIMESTAMP_NTZ wall-clock for microseconds from 1970-01-01 00:00 (inverse of ``ntz_micros``)."""
    micros = _col(m)
    days = F.floor(micros / _DAY_MICROS)
    day = F.date_from_unix_date(days.cast("int"))
    rest = micros - days * _DAY_MICROS
    seconds = (rest % _MINUTE_MICROS).cast("decimal(20,0)") / 1_000_000
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / _HOUR_MICROS).cast("int"), (F.floor(rest / _MINUTE_MICROS) % 60).cast("int"),
        seconds.cast("decimal(16,6)"),
    )


def ntz_as_instant(c) -> Column:
    """A TIMESTAMP_NTZ wall-clock read as a UTC instant (TIMESTAMP), whatever the session zone.

    Event-time watermarks need TIMESTAMP; this conversion is exact and keeps
    hour boundaries where the wall-clock has them.
    """
    return F.timestamp_micros(ntz_micros(c))


def instant_as_ntz(c) -> Column:
    """Inverse of ``ntz_as_instant``: the UTC wall-clock of an instant as TIMESTAMP_NTZ."""
    return ntz_from_micros(F.unix_micros(_col(c)))


def ntz_hour_start(c) -> Column:
    """The wall-clock hour a TIMESTAMP_NTZ falls in (minutes and seconds zeroed)."""
    col = _col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))
