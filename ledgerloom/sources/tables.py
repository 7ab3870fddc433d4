"""Catalog tables: managed and external, loaded, overwritten and scanned.

These are the Spark SQL forms of warehouse tables: ``saveAsTable`` for managed
tables, ``CREATE TABLE ... USING csv LOCATION`` for external delimited tables
whose files survive ``DROP TABLE``, and ``insertInto`` (which binds columns by
position) for loads and overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.sources.sinks import quoted_options


def quote_name(name: str) -> str:
    """``db.table`` as a quoted SQL identifier."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_table_database(spark: SparkSession, name: str) -> None:
    """Create the database part of a qualified table name when it is missing."""
    if "." in name:
        from ledgerloom.session import ensure_database

        ensure_database(spark, name.split(".")[0])


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def load_table(df: DataFrame, name: str, mode: str = "append", fmt: str = "parquet") -> None:
    """Create the managed table if needed and add ``df`` to it (``mode='overwrite'`` replaces)."""
    ensure_table_database(df.sparkSession, name)
    df.write.mode(mode).format(fmt).saveAsTable(name)


def create_external_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str, sep: str = "\t",
    comment: str | None = None,
) -> None:
    """Declare a delimited external table at ``location``; dropping it keeps the files.

    Every text comes back as it went in, with its line breaks; ``read_quoted`` without a header
    reads the files once the table is gone.
    """
    ensure_table_database(spark, name)
    options = ", ".join(f"{_sql_string(k)} {_sql_string(v)}" for k, v in quoted_options(sep).items())
    comment_sql = f" COMMENT {_sql_string(comment)}" if comment else ""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({_ddl_columns(schema)}) USING csv "
        f"OPTIONS ({options}) LOCATION {_sql_string(location)}{comment_sql}"
    )


def load_external_table(
    spark: SparkSession, df: DataFrame, name: str, location: str, sep: str = "\t",
    comment: str | None = None,
) -> None:
    """Declare an external delimited table and load ``df`` into it unchanged."""
    create_external_table(spark, name, df.schema, location, sep, comment)
    df.write.insertInto(name)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace the contents of an existing table (columns bound by position)."""
    df.write.insertInto(name, overwrite=True)
