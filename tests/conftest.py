"""Shared fixtures: one local Spark session, the input folders, and DuckDB views.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` inputs (and the
``odd`` copy with NULLs, repeats and repeated keys) comes from the environment
variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def input_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ledgerloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch(spark):
    """A new folder below the session's work folder."""
    from ledgerloom.session import fresh_dir

    return fresh_dir(spark, "tests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every input table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


def normalise(rows):
    """Rows as sortable tuples: floats and decimals rounded, dates as text, NULL first."""
    import decimal
    import math

    def cell(v):
        if v is None:
            return (0, "")
        if isinstance(v, (float, decimal.Decimal)):
            v = float(v)
            return (1, "nan") if math.isnan(v) else (1, round(v, 6))
        if hasattr(v, "isoformat"):
            return (2, v.isoformat())
        return (3, v)

    return sorted(tuple(cell(x) for x in r) for r in rows)
