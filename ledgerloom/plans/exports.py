"""Text exports: the catalogue as a quoted export, and exports landed as input tables.

A job reads ``<table>.parquet`` below its input folder.  These functions fill such a
folder from the files that an export delivers; the text of every field stays as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import fresh_dir, input_path, read_input
from ledgerloom.sources.files import read_lines, read_quoted
from ledgerloom.sources.schemas import BOOKS, INPUT_SCHEMAS
from ledgerloom.sources.sinks import write_quoted


def land_quoted(spark: SparkSession, paths: str | Sequence[str], input_dir: str, table: str, sep: str = ";") -> None:
    """Land quoted delimited files with a header; a separator inside quotes stays in its field."""
    read_quoted(spark, paths, INPUT_SCHEMAS[table], sep).write.parquet(input_path(input_dir, table))


def land_lines(spark: SparkSession, paths: str | Sequence[str], input_dir: str, table: str) -> None:
    """Land plain text files line by line, with the file and number of each line."""
    read_lines(spark, paths).write.parquet(input_path(input_dir, table))


def books_text_export_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """The catalogue written as a quoted, semicolon-separated export with headers, and loaded from it unchanged."""
    files = fresh_dir(spark, "books_text_export")
    write_quoted(read_input(spark, input_dir, "books"), files)
    return read_quoted(spark, files, BOOKS)


BOOKS_TEXT_EXPORT_LOAD_SQL = "SELECT * FROM books"
