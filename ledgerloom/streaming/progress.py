"""Versioned folders with completion markers, for restartable incremental jobs.

A job writes each new version to ``root/v=N`` and then a marker file
``root/v=N/_COMMITTED``.  On restart it resumes from the largest committed
version; a version that was being written when the job stopped has no marker
and is simply written again.

A version is either a *base* (the whole state, marked ``_BASE`` as well) or a
*delta* (only what one batch changed).  The current state is the latest base
plus the deltas after it; every few batches a job folds them into a new base,
so a batch writes what it changed rather than the whole table.  Files go
through the Hadoop file system API, so the root may be on any shared storage
Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerloom.session import input_path

MARKER = "_COMMITTED"
BASE = "_BASE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_complete_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def mark_complete(spark: SparkSession, path: str, base: bool = False) -> None:
    """Commit a version folder; ``base=True`` marks it as holding the whole state."""
    fs, p, jvm = _fs(spark, path)
    if base:
        fs.create(jvm.org.apache.hadoop.fs.Path(p, BASE), True).close()
    fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), True).close()


def base_and_deltas(spark: SparkSession, root: str, below: int | None = None) -> tuple[int | None, list[int]]:
    """The latest committed base (or None) and the committed deltas after it.

    Only versions below ``below`` count, so a replayed batch sees exactly the
    state it saw the first time.
    """
    versions = [v for v in list_complete_versions(spark, root) if below is None or v < below]
    fs, _, jvm = _fs(spark, root)
    base = None
    for v in reversed(versions):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/v={v}/{BASE}")):
            base = v
            break
    return base, [v for v in versions if base is None or v > base]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def table_feed(spark: SparkSession, input_dir: str, table: str) -> tuple[str, str]:
    """The folder to watch for a table's files, and which files in it belong to the table.

    A table can be one Parquet file or a folder of part files; a stream reads folders only.
    """
    path = input_path(input_dir, table)
    fs, p, _ = _fs(spark, path)
    return (path, "*.parquet") if fs.getFileStatus(p).isDirectory() else (input_dir, f"{table}.parquet")
