"""Text-folder writers that keep values exactly as they are.

Spark's CSV writer trims leading and trailing white space by default; that is
switched off here.  NULL is written as ``\\N`` (the usual marker of delimited
warehouse tables) and the empty string as ``""``.  Inside text a backslash is
written as ``\\\\``, a line feed as ``\\n`` and a carriage return as ``\\r``:
every record stays on one line, so large files can still be split, and the text
``\\N`` differs from NULL.  ``read_delimited_folder`` gives back the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
# NULL in quoted text, where ``\\N`` is text like any other: a control character that stands alone in no real field.
QUOTED_NULL = "\x02"

_TEXT_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}


def text_options(sep: str) -> dict:
    return {**_TEXT_OPTIONS, "sep": sep}


def quoted_options(sep: str, header: bool = False) -> dict:
    """Options to write and read text whose line breaks and backslashes stay as they are, inside quotes."""
    return {**text_options(sep), "header": str(header).lower(), "nullValue": QUOTED_NULL, "multiLine": "true"}


def _escaped(text: Column) -> Column:
    for raw, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    # Between escaped backslashes, a backslash can only start a line feed or a carriage return.
    parts = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def _each_text(df: DataFrame, change) -> DataFrame:
    return df.select([change(df[f.name]).alias(f.name) if isinstance(f.dataType, T.StringType) else df[f.name]
                      for f in df.schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write headerless delimited part files (one per task; never forced to one)."""
    _each_text(df, _escaped).write.mode(mode).options(**text_options(sep)).csv(path)


def read_delimited_folder(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t"
) -> DataFrame:
    """Read a folder written by ``write_delimited`` with its declared schema."""
    return _each_text(spark.read.schema(schema).options(**text_options(sep)).csv(path), _unescaped)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet", mode: str = "errorifexists"
) -> None:
    """Write one folder per value of ``by`` (``by=value/part-*``) in a single pass."""
    df.write.mode(mode).partitionBy(*by).format(fmt).save(path)


def write_quoted(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists") -> None:
    """Write quoted delimited files, each with a header line; quotes inside a value are doubled.

    ``read_quoted`` gives back the same rows: line breaks are kept inside the quotes, and NULL
    differs from every text that a field can sensibly hold.
    """
    df.write.mode(mode).options(**quoted_options(sep, header=True), quoteAll="true").csv(path)


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write a line table as plain text: one file for each ``file_name``, lines by ``line_no``.

    A file lies in a folder of its own that carries its name (``file_name=...``).
    """
    (lines.select("file_name", "line_no", "value").repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value").write.partitionBy("file_name").option("maxRecordsPerFile", 0).text(path))
