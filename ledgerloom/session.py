"""Session helpers: where jobs keep their outputs, and how inputs are read."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.schemas import INPUT_SCHEMAS


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staged tables, checkpoints, streaming progress and job outputs all live
    below it, so every executor (and a restarted driver) sees the same files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder for one run of a job."""
    stamp = f"{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:10]}"
    return f"{work_dir(spark)}/ledgerloom/{name}/{stamp}"


def input_path(input_dir: str, table: str) -> str:
    return f"{input_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    schema = INPUT_SCHEMAS.get(table)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(input_path(input_dir, table))


CATALOG_DATABASE = "ledgerloom"


def ensure_database(spark: SparkSession, name: str = CATALOG_DATABASE) -> str:
    """Make sure the database holding the published tables exists; return its name.

    With a persistent metastore the database is found and its tables are
    replaced in place by reruns.  With a session-local catalog it is created
    at a new folder below the work folder, so a new session never collides
    with table folders left by an earlier one.
    """
    if not spark.catalog.databaseExists(name):
        location = fresh_dir(spark, f"warehouse_{name}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


ROWS_PER_TASK = 250_000


def spread(df: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns``, about ``ROWS_PER_TASK`` of its ``n_rows`` to a task.

    Used before grouping and sorting by these columns: a task's memory then stays the
    same however many rows there are.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return df.repartition(max(least, -(-n_rows // ROWS_PER_TASK)), *columns)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used before work that reads its input many times (model fitting): the
    lineage is cut, so each pass reads the staged columns instead of parsing
    the raw input again, and a lost executor re-reads files instead of
    recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
