"""Line-oriented ingest: plain, delimited, quoted and fixed-width text.

A *line table* has the columns ``file_name, line_no, value``: one row per raw
line, the position kept so that output can be put back into file order and
rejected lines can be traced.  ``read_lines`` builds one from text files; the
other functions take a line table, so the same parsing runs on files and on
lines already landed as a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.text import field, split_fields, strip_trailing_cr
from ledgerloom.sources.sinks import quoted_options


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as a line table ``file_name, line_no, value``.

    Blank lines are records too.  Line numbers are exact per file even when a
    file is read in many splits, without gathering a file into one task: the
    scan tags each line with its split and a position that is contiguous
    inside the split; a small table of line counts per split (one row per
    split) gives each split its offset within the file.  That table is written
    first, so that Spark knows its size and broadcasts it only if it is small.
    """
    from ledgerloom.session import fresh_dir, stage

    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    splits = raw.groupBy("file_name", "_split").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    offsets = stage(offsets, fresh_dir(spark, "line_offsets"))
    numbered = raw.join(offsets, ["file_name", "_split"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long").alias("line_no"),
        "value",
    )


def split_lines(lines: DataFrame, sep: str, strip_cr: bool = True) -> DataFrame:
    """Add ``fields``: the line split on ``sep`` with trailing empty fields dropped."""
    value = strip_trailing_cr("value") if strip_cr else F.col("value")
    return lines.withColumn("value", value).withColumn("fields", split_fields(F.col("value"), sep))


def read_delimited(
    lines: DataFrame,
    sep: str,
    layout: Sequence[tuple[str, int, T.DataType | str]],
    required: Sequence[str] = (),
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Parse delimited lines by position; drop rows whose required fields fail.

    ``layout`` lists ``(name, 1-based position, type)``.  Text fields are kept as
    written; typed fields must have the exact shape (``strict_value``), so junk,
    'NaN' and fractions in whole-number fields become NULL.  A
    row is dropped when any ``required`` field is NULL after parsing, which also
    removes header lines and short lines.
    """
    parsed = split_lines(lines, sep)
    cols = [F.col(k) for k in keep]
    for name, pos, dtype in layout:
        cols.append(strict_value(field(F.col("fields"), pos), dtype).alias(name))
    out = parsed.select(*cols)
    for name in required:
        out = out.where(F.col(name).isNotNull())
    return out


def strict_value(raw, dtype: T.DataType | str):
    """A text field parsed by exact shape: whole numbers for integer types, plain
    decimal text for fractional types, ``yyyy-MM-dd`` for dates; NULL otherwise."""
    from ledgerloom.functions.dates import parse_iso_date
    from ledgerloom.functions.numbers import DECIMAL_TEXT, SIGNED_INTEGER

    dtype = T._parse_datatype_string(dtype) if isinstance(dtype, str) else dtype
    text = F.trim(raw)
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DateType):
        return parse_iso_date(raw)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(text.rlike(SIGNED_INTEGER), text.try_cast(dtype))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def lenient_value(raw, dtype: T.DataType | str):
    """Read a text field as a declared warehouse column would: NULL when it does not parse.

    Whole-number columns read decimal text truncated toward zero ('36748.74'
    in an INT column is 36748); dates must be ``yyyy-MM-dd`` real days; doubles
    and decimals must be plain decimal text (no 'NaN', no exponent).
    """
    from ledgerloom.functions.dates import parse_iso_date
    from ledgerloom.functions.numbers import DECIMAL_TEXT

    dtype = T._parse_datatype_string(dtype) if isinstance(dtype, str) else dtype
    text = F.trim(raw)
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DateType):
        return parse_iso_date(raw)
    number = F.when(text.rlike(DECIMAL_TEXT), text)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return number.try_cast("decimal(38,10)").try_cast(dtype)
    return number.try_cast(dtype)


def read_lenient(
    lines: DataFrame, sep: str, layout: Sequence[tuple[str, int, T.DataType | str]],
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Typed read that keeps every line; a field that does not parse becomes NULL."""
    parsed = split_lines(lines, sep)
    cols = [F.col(k) for k in keep]
    for name, pos, dtype in layout:
        cols.append(lenient_value(field(F.col("fields"), pos), dtype).alias(name))
    return parsed.select(*cols)


def read_quoted(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, sep: str = ";",
    header: bool = True, line_breaks: bool = True,
) -> DataFrame:
    """Read quoted delimited exports; separators, line breaks and backslashes inside quotes stay in the field.

    An empty field without quotes is NULL, and ``""`` is the empty string.  A value may hold line
    breaks, so one task reads one file from end to end; ``line_breaks=False`` lets Spark split
    large files of exports that have none.
    """
    options = quoted_options(sep, header) | {"multiLine": str(line_breaks).lower()}
    return spark.read.schema(schema).options(**options).csv(paths if isinstance(paths, str) else list(paths))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, value`` of every line in a folder written by ``write_text_files``."""
    schema = "file_name string, value string"
    if "file_name" not in spark.read.text(path).columns:  # a folder without files
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("lineSep", "\n").text(path).select("file_name", "value")


def fixed_width_fields(value, fields: Sequence[tuple[str, int, int]]) -> list:
    """Columns cut from fixed character ranges: ``(name, first 1-based char, width)``."""
    v = F.col(value) if isinstance(value, str) else value
    return [F.substring(v, start, width).alias(name) for name, start, width in fields]


def read_fixed_width(
    lines: DataFrame, fields: Sequence[tuple[str, int, int]], min_length: int,
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Cut fixed-width fields from lines at least ``min_length`` characters long.

    Fields are returned as raw text; callers type them with the strict parsers
    of ``ledgerloom.functions`` so that a bad field marks the line unusable.
    """
    return lines.where(F.length("value") >= min_length).select(
        *[F.col(k) for k in keep], *fixed_width_fields("value", fields)
    )
