"""Structured Streaming jobs over the rating feed.

The feed is a folder of Parquet files that grows as ratings arrive.  Each job
reads it with ``readStream``, keeps its progress in a checkpoint folder on
shared storage, and writes through ``foreachBatch`` in a way that makes a
replayed batch harmless: a new version folder per batch id, rewritten if the
batch runs again, or an append of only the rows not yet written.  Stopping a
job at any point and starting it again with the same folders neither loses nor
repeats a row, and no job relies on the rows arriving in order.

``run_until_caught_up`` drives a job with ``Trigger.AvailableNow``: it processes
everything present at start (in ``max_files_per_trigger`` slices when given)
and stops; scheduled runs of the same job continue where the last one ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import ntz_hour_start
from ledgerloom.functions.text import strip_quotes
from ledgerloom.session import fresh_dir
from ledgerloom.sources.schemas import RATINGS
from ledgerloom.streaming.progress import (
    base_and_deltas,
    list_complete_versions,
    mark_complete,
    path_exists,
    read_text,
    table_feed,
    write_text,
)

HOURS_SCHEMA = "window_start timestamp_ntz, n_ratings long, n_explicit long, n_null long"
RATING_COLUMNS = ["user_id", "isbn", "rating", "rated_at", "ingested_at"]
# Ratings arrive at most this long after they were given.
LATE_BOUND = dt.timedelta(days=31)
# A backlog is worked off in batches of about this size.
BATCH_BYTES = 64 << 30


def bounded_feed(
    spark: SparkSession, schema: T.StructType, folder: str, file_glob: str, max_files: int | None
) -> DataFrame:
    """A stream of Parquet files in batches of ``max_files``, or else of ``BATCH_BYTES``."""
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option(*limit).parquet(folder)


def rating_feed(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The rating feed as a stream: Parquet files of ``folder`` matching ``file_glob``."""
    return bounded_feed(spark, RATINGS, folder, file_glob, max_files_per_trigger)


def run_until_caught_up(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --------------------------------------------------------------------------- hourly counts


def _batch_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy(ntz_hour_start("rated_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_if(F.col("rating").between(1, 10)).alias("n_explicit"),
        F.count_if(F.col("rating").isNull()).alias("n_null"),
    )


def _summed_hours(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """Hourly totals: the latest base plus the deltas after it, summed per hour."""
    base, deltas = base_and_deltas(spark, root, below)
    versions = ([base] if base is not None else []) + deltas
    if not versions:
        return None
    rows = spark.read.parquet(*[f"{root}/v={v}/counts" for v in versions])
    return rows.groupBy("window_start").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_ratings", "n_explicit", "n_null")]
    )


def _arrival_clock(spark: SparkSession, root: str, below: int | None = None) -> dt.datetime | None:
    """Latest arrival time seen by the committed versions below ``below``."""
    base, deltas = base_and_deltas(spark, root, below)
    versions = ([base] if base is not None else []) + deltas
    if not versions:
        return None
    text = read_text(spark, f"{root}/v={versions[-1]}/clock")
    return dt.datetime.fromisoformat(text) if text else None


def commit_hour_counts(
    spark: SparkSession, batch: DataFrame, batch_id: int, root: str, compact_every: int = 16
) -> None:
    """Commit one micro-batch of the hourly job (see ``ratings_hourly_job``).

    Reads only versions older than ``batch_id`` and rewrites version
    ``batch_id``, so running it again for the same batch changes nothing.
    """
    state = f"{root}/state"
    _, deltas = base_and_deltas(spark, state, batch_id)
    before = _arrival_clock(spark, state, batch_id)
    latest = batch.agg(F.max("ingested_at").alias("m")).first()["m"]
    clock = max([c for c in (before, latest) if c is not None], default=None)
    counts = _batch_hourly(batch)
    fold = len(deltas) >= compact_every
    if fold:
        counts = _summed_hours(spark, state, batch_id).unionByName(counts).groupBy("window_start").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("n_ratings", "n_explicit", "n_null")]
        )
    path = f"{state}/v={batch_id}"
    counts.write.mode("overwrite").parquet(f"{path}/counts")
    if clock is not None:
        write_text(spark, f"{path}/clock", clock.isoformat())
    mark_complete(spark, path, base=fold)
    if clock is None:
        return
    start = F.col("window_start")
    totals = _summed_hours(spark, state).where(start < _due_before(clock))
    if before is not None:
        # Hours emitted earlier are emitted again only if the batch has rows for them.
        touched = _batch_hourly(batch).select("window_start", F.lit(True).alias("touched"))
        totals = totals.join(touched, "window_start", "left").where(F.col("touched") | (start >= _due_before(before))).drop("touched")
    _emit_hours(spark, totals, root, 2 * batch_id)


def _due_before(clock: dt.datetime) -> Column:
    """Hours that start earlier ended more than the late bound before the clock."""
    return F.lit((clock - LATE_BOUND - dt.timedelta(hours=1)).isoformat(sep=" ")).cast("timestamp_ntz")


def _emit_hours(spark: SparkSession, hours: DataFrame, root: str, version: int) -> None:
    hours.write.mode("overwrite").parquet(f"{root}/hours/v={version}")
    mark_complete(spark, f"{root}/hours/v={version}")


def ratings_hourly_job(
    spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None, compact_every: int = 16,
) -> DataFrame:
    """Count ratings per hour of rating time from the feed; return every hour seen.

    Each micro-batch's hourly counts are committed as a delta (folded into a
    base every ``compact_every`` batches) and added to the totals, so no row is
    ever dropped, whatever order the rows arrive in.  The arrival clock is the
    latest ``ingested_at`` seen.  An hour is due once its end lies more than 31
    days before the clock: each batch emits the hours that became due with it to
    ``root/hours`` (one folder per batch, rewritten if the batch is replayed), and
    again those due hours that it still had rows for.  When the feed is worked
    off, the hours that aren't due yet follow.  ``final_hours`` reads them all.
    """
    feed = rating_feed(spark, folder, file_glob, max_files_per_trigger)
    state = f"{root}/state"

    def add(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (arrival clock, hourly counts): keep it for both.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            commit_hour_counts(spark, batch, batch_id, root, compact_every)
        finally:
            batch.unpersist()

    writer = feed.writeStream.foreachBatch(add)
    run_until_caught_up(writer, f"{root}/checkpoint")
    totals = _summed_hours(spark, state)
    if totals is None:
        return spark.createDataFrame([], HOURS_SCHEMA)
    clock = _arrival_clock(spark, state)
    if clock is not None:
        rest = totals.where(F.col("window_start") >= _due_before(clock))
        _emit_hours(spark, rest, root, 2 * list_complete_versions(spark, state)[-1] + 1)
    return totals


def final_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours that the hourly job has emitted, each with its latest counts (committed batches only)."""
    versions = list_complete_versions(spark, f"{root}/hours")
    if not versions:
        return spark.createDataFrame([], HOURS_SCHEMA)
    rows = spark.read.option("basePath", f"{root}/hours").parquet(*[f"{root}/hours/v={v}" for v in versions])
    latest = rows.groupBy("window_start").agg(F.max(F.struct("v", "n_ratings", "n_explicit", "n_null")).alias("r"))
    return latest.select("window_start", "r.n_ratings", "r.n_explicit", "r.n_null")


def ratings_stream_hourly_counts(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Ratings per hour of rating time from the rating feed, late arrivals included."""
    root = root or fresh_dir(spark, "ratings_stream_hourly_counts")  # a folder of an earlier run continues it
    folder, files = table_feed(spark, input_dir, "ratings")
    return ratings_hourly_job(spark, folder, root, file_glob=files)


RATINGS_STREAM_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', rated_at) AS window_start, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_explicit,
       count(*) FILTER (WHERE rating IS NULL) AS n_null
FROM ratings GROUP BY 1
"""


# --------------------------------------------------------------------------- dedup


_ROWS_SCHEMA = T.StructType(RATINGS.fields + [T.StructField("ingest_month", T.DateType())])


def append_distinct_rows(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Append the rows of ``batch`` that ``table`` does not hold yet, each once.

    Rows are compared on all five columns, NULL equal to NULL.  The table is
    partitioned by arrival month, and only the months present in the batch (a
    short list) are read.  Appending the same batch again adds nothing.
    """
    month = F.trunc(F.to_date("ingested_at"), "month")
    rows = batch.dropDuplicates().withColumn("ingest_month", month)
    if path_exists(spark, table):
        old = spark.read.schema(_ROWS_SCHEMA).parquet(table)
        months = [r["m"] for r in batch.select(month.alias("m")).distinct().collect()]
        old = old.where(F.col("ingest_month").isin([m for m in months if m]) | (F.col("ingest_month").isNull() & F.lit(None in months)))
        same = [rows[c].eqNullSafe(old[c]) for c in RATING_COLUMNS]
        rows = rows.join(old, same, "left_anti")
    rows.sortWithinPartitions("ingest_month").write.mode("append").partitionBy("ingest_month").parquet(table)


def read_distinct_rows(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], RATINGS)
    return spark.read.schema(_ROWS_SCHEMA).parquet(table).select(*RATING_COLUMNS)


def ratings_dedup_job(
    spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each distinct rating row once to ``root/rows``; return the table.

    Repeats are equal in all five columns (NULL equal to NULL).  Each batch is
    de-duplicated and anti-joined with the rows already written, then appended;
    the table is partitioned by arrival month, and the anti-join reads only the
    months present in the batch.  No streaming state is kept and no row is dropped for
    arriving out of order; a replayed batch finds its rows already written and
    appends nothing.
    """
    table = f"{root}/rows"

    def append_new(batch: DataFrame, batch_id: int) -> None:
        append_distinct_rows(spark, batch, table)

    feed = rating_feed(spark, folder, file_glob, max_files_per_trigger)
    run_until_caught_up(feed.writeStream.foreachBatch(append_new), f"{root}/checkpoint")
    return read_distinct_rows(spark, table)


def ratings_stream_dedup(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Each distinct rating row of the feed exactly once."""
    root = root or fresh_dir(spark, "ratings_stream_dedup")  # a folder of an earlier run continues it
    folder, files = table_feed(spark, input_dir, "ratings")
    return ratings_dedup_job(spark, folder, root, file_glob=files)


RATINGS_STREAM_DEDUP_SQL = "SELECT DISTINCT user_id, isbn, rating, rated_at, ingested_at FROM ratings"


# --------------------------------------------------------------------------- book stats


def _latest_per_book(spark: SparkSession, table_root: str, below: int | None = None) -> DataFrame | None:
    """The keyed table: per book, its row from the newest committed version holding it."""
    base, deltas = base_and_deltas(spark, table_root, below)
    versions = ([base] if base is not None else []) + deltas
    if not versions:
        return None
    frames = [spark.read.parquet(f"{table_root}/v={v}").withColumn("_v", F.lit(v)) for v in versions]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    latest = rows.groupBy("isbn").agg(F.max(F.struct("_v", "n_ratings", "sum_rating")).alias("_r"))
    return latest.select("isbn", "_r.n_ratings", "_r.sum_rating")


def book_stats_job(
    spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None, compact_every: int = 16,
) -> DataFrame:
    """Keep running count and sum of ratings per book in a keyed result table.

    The stream aggregates per book (Spark keeps the running totals in its
    state store) in update mode, so each batch emits only the books it
    changed, with their new totals.  Those rows are committed as version
    ``root/table/v=<batch id>``; every ``compact_every`` batches the versions
    are folded into a new base.  The table is, per book, the row of the newest
    version holding it.
    """
    feed = rating_feed(spark, folder, file_glob, max_files_per_trigger)
    totals = feed.where(F.col("rating").isNotNull()).groupBy(strip_quotes("isbn").alias("isbn")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )
    table_root = f"{root}/table"

    def merge(changed: DataFrame, batch_id: int) -> None:
        _, deltas = base_and_deltas(spark, table_root, batch_id)
        target = f"{table_root}/v={batch_id}"
        fold = len(deltas) >= compact_every
        if fold:
            older = _latest_per_book(spark, table_root, batch_id)
            changed = older.join(changed.select("isbn"), "isbn", "left_anti").unionByName(changed)
        changed.write.mode("overwrite").parquet(target)
        mark_complete(spark, target, base=fold)

    writer = totals.writeStream.outputMode("update").foreachBatch(merge)
    run_until_caught_up(writer, f"{root}/checkpoint")
    table = _latest_per_book(spark, table_root)
    if table is None:
        return spark.createDataFrame([], "isbn string, n_ratings long, sum_rating long, mean_rating double")
    return table.select(
        "isbn", "n_ratings", "sum_rating", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating")
    )


def ratings_stream_book_stats(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Running rating count, sum and mean per book from the rating feed."""
    root = root or fresh_dir(spark, "ratings_stream_book_stats")  # a folder of an earlier run continues it
    folder, files = table_feed(spark, input_dir, "ratings")
    return book_stats_job(spark, folder, root, file_glob=files)


RATINGS_STREAM_BOOK_STATS_SQL = """
SELECT replace(isbn, '"', '') AS isbn, count(*) AS n_ratings, sum(rating) AS sum_rating,
       sum(rating) / count(*) AS mean_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY 1
"""
