"""Row-level operators: projections, filters, bands, labels and derived columns.

None of these shuffles; each compiles into the same whole-stage code generated
stage as the scan that feeds it, and filters on plain columns reach the Parquet
reader as pushed filters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.numbers import integer_value, is_signed_number
from ledgerloom.functions.text import byte_length

_OPS: Mapping[str, Callable[[Column, object], Column]] = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, fields: Mapping[str, str | int | Column]) -> DataFrame:
    """Pick and rename columns: ``{'new': 'old'}``, ``{'new': 0}`` (by position) or a Column."""
    cols = []
    for new, src in fields.items():
        if isinstance(src, int):
            src = df.columns[src]
        cols.append(_col(src).alias(new))
    return df.select(*cols)


def filter_by_length(df: DataFrame, col: str, longer_than: int = 15) -> DataFrame:
    """Keep rows whose text is longer than ``longer_than`` bytes of UTF-8."""
    return df.where(byte_length(col) > longer_than)


def filter_threshold(df: DataFrame, col, op: str, value) -> DataFrame:
    """Keep whole rows where ``col op value`` holds (NULL never passes)."""
    return df.where(_OPS[op](_col(col), value))


def filter_in(df: DataFrame, col, values: Sequence, ignore_case: bool = False) -> DataFrame:
    """Keep rows whose value is one of ``values`` (optionally ignoring case)."""
    c = _col(col)
    if ignore_case:
        return df.where(F.lower(c).isin([str(v).lower() for v in values]))
    return df.where(c.isin(list(values)))


def filter_pattern(df: DataFrame, col, regex: str) -> DataFrame:
    """Keep rows whose text matches a Java regex (anchor it with ``\\A``/``\\z``)."""
    return df.where(F.coalesce(_col(col).rlike(regex), F.lit(False)))


def filter_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed field is a number (``-12``, ``3.5``; not ``NaN``)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_signed_number(c)
    return df.where(cond)


def parity_route(col) -> Column:
    """'even', 'odd' or 'other' for a whole-number text (sign and spaces allowed).

    Parity is read from the last digit, so arbitrarily long numbers work.
    """
    value = integer_value(col)
    last_digit = F.substring(F.trim(_col(col)), -1, 1).cast("int")
    return (
        F.when(value.isNull(), F.lit("other"))
        .when(last_digit % 2 == 0, F.lit("even"))
        .otherwise(F.lit("odd"))
    )


def split_by_parity(df: DataFrame, col: str, out: str = "route") -> DataFrame:
    """Add a route column so one write (partitioned by it) fills all three sets."""
    return df.withColumn(out, parity_route(col))


def band(value: Column, upper_bounds: Sequence[tuple[object, str]], above: str) -> Column:
    """Label of the first band whose inclusive upper bound holds; NULL stays NULL."""
    expr = None
    for bound, label in upper_bounds:
        expr = (F.when if expr is None else expr.when)(value <= bound, F.lit(label))
    expr = expr.when(value.isNotNull(), F.lit(above))
    return expr


def assign_band(
    df: DataFrame, col, upper_bounds: Sequence[tuple[object, str]], above: str, out: str = "band"
) -> DataFrame:
    """Add a band label column from inclusive upper bounds, e.g. ``<=20, <=50, above``."""
    return df.withColumn(out, band(_col(col), upper_bounds, above))


def classify_extremes(
    df: DataFrame, max_col: str, min_col: str, hot: float = 42.0, cold: float = 8.0,
    label: str = "label", reading: str = "reading",
) -> DataFrame:
    """Label a row 'hot' (max above ``hot``) or else 'cold' (min below ``cold``).

    ``reading`` is the deciding value; a row that is neither gets NULL for both.
    A row that is both is hot.
    """
    mx, mn = F.col(max_col), F.col(min_col)
    is_hot, is_cold = mx > hot, mn < cold
    return df.withColumn(
        label, F.when(is_hot, F.lit("hot")).when(is_cold, F.lit("cold"))
    ).withColumn(reading, F.when(is_hot, mx).when(is_cold, mn))


def concat_fields(df: DataFrame, parts: Sequence, out: str, sep: str = "") -> DataFrame:
    """Join fields and literals with ``sep``; NULL parts are skipped with their separator."""
    cols = [_col(p) for p in parts]
    return df.withColumn(out, F.concat_ws(sep, *cols) if cols else F.lit(""))


def normalise_choice(col, choices: Sequence[str]) -> Column:
    """Canonical spelling of a value matched ignoring case and surrounding spaces."""
    key = F.lower(F.trim(_col(col)))
    expr = None
    for choice in choices:
        expr = (F.when if expr is None else expr.when)(key == choice.lower(), F.lit(choice))
    return expr


def apply_function(
    df: DataFrame, name: str, fn, return_type: T.DataType | str, args: Sequence[str], out: str
) -> DataFrame:
    """Register user code under ``name`` and apply it by that name.

    ``fn`` is a vectorised function of pandas Series (it runs as an Arrow-batched
    pandas UDF in the Python workers).  Registration makes it callable from SQL
    as well as through ``F.call_function``.
    """
    spark = df.sparkSession
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return df.withColumn(out, F.call_function(name, *[_col(a) for a in args]))
