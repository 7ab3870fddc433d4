"""Reading sessions kept current from the rating feed.

Ratings of one reader on one day are always in one session, so a batch shrinks to a row per
reader and day, and these rows merge in any order.  After each batch the sessions of the readers
in it are made anew from their days: a late rating that closes a gap joins what lay around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import ntz_micros
from ledgerloom.session import fresh_dir, spread
from ledgerloom.streaming.progress import base_and_deltas, list_complete_versions, mark_complete, table_feed
from ledgerloom.streaming.ratings import rating_feed, run_until_caught_up

SESSION_GAP = 24 * 3_600_000_000
SESSION_COLUMNS = ["user_id", "session_start", "session_end", "n_ratings", "n_explicit"]


def reader_days(ratings: DataFrame) -> DataFrame:
    """One row per reader and day of rating: first and last time, and counts."""
    dated = ratings.select("user_id", F.to_date("rated_at").alias("day"), "rated_at", "rating")
    return spread(dated, ratings.count(), "user_id", "day").groupBy("user_id", "day").agg(
        F.min("rated_at").alias("first"), F.max("rated_at").alias("last"), F.count(F.lit(1)).alias("n_ratings"),
        F.count_if(F.col("rating").between(1, 10)).alias("n_explicit"))


def merged_days(days: DataFrame) -> DataFrame:
    return days.groupBy("user_id", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_ratings").alias("n_ratings"), F.sum("n_explicit").alias("n_explicit"))


def sessions(days: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessions of readers from their merged days; a gap of ``gap`` microseconds begins a new one.

    The windows hold a reader's days, which the calendar bounds, and not their ratings.
    """
    order = Window.partitionBy("user_id").orderBy("day")
    begins = F.coalesce(ntz_micros("first") - F.lag(ntz_micros("last")).over(order) >= gap, F.lit(True))
    return (days.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(order))
            .groupBy("user_id", "_session").agg(
                F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                F.sum("n_ratings").alias("n_ratings"), F.sum("n_explicit").alias("n_explicit")).select(SESSION_COLUMNS))


def _days(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    base, deltas = base_and_deltas(spark, root, below)
    versions = ([base] if base is not None else []) + deltas
    return spark.read.parquet(*[f"{root}/v={v}" for v in versions]) if versions else None


def commit_sessions(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, compact_every: int = 16) -> None:
    """Add one batch to the days, and write the current sessions of its readers.

    Running it again for the same batch rewrites the same folders.
    """
    state, path = f"{root}/days", f"{root}/days/v={batch_id}"
    days, older = reader_days(batch), _days(spark, state, batch_id)
    fold = older is not None and len(base_and_deltas(spark, state, batch_id)[1]) >= compact_every
    if fold:
        days = merged_days(spread(older.unionByName(days), older.count() + batch.count(), "user_id", "day"))
    days.write.mode("overwrite").parquet(path)
    mark_complete(spark, path, base=fold)
    known = _days(spark, state, batch_id + 1)
    # Hashed, the readers are what a task keeps in memory, not the days to be sorted.
    touched = known.join(batch.select("user_id").distinct().hint("shuffle_hash"), "user_id", "left_semi")
    out = f"{root}/sessions/v={batch_id}"
    sessions(merged_days(spread(touched, known.count(), "user_id"))).write.mode("overwrite").parquet(out)
    mark_complete(spark, out)


def sessions_job(spark: SparkSession, folder: str, root: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None, compact_every: int = 16) -> DataFrame:
    """Work off the feed; return every reader's current sessions.

    A reader's sessions are those of the newest batch that had ratings of theirs.
    """
    feed = rating_feed(spark, folder, file_glob, max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(lambda batch, batch_id: commit_sessions(spark, batch, batch_id, root, compact_every))
    run_until_caught_up(writer, f"{root}/checkpoint")
    versions = list_complete_versions(spark, f"{root}/sessions")
    if not versions:
        return spark.createDataFrame([], "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, n_ratings long, n_explicit long")
    rows = spark.read.option("basePath", f"{root}/sessions").parquet(*[f"{root}/sessions/v={v}" for v in versions])
    newest = rows.groupBy("user_id").agg(F.max("v").alias("v")).hint("shuffle_hash")
    return rows.join(newest, ["user_id", "v"], "left_semi").select(SESSION_COLUMNS)


def ratings_stream_sessions(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Each reader's ratings in sessions without a gap of 24 hours, from the rating feed."""
    root = root or fresh_dir(spark, "ratings_stream_sessions")  # a folder of an earlier run continues it
    folder, files = table_feed(spark, input_dir, "ratings")
    return sessions_job(spark, folder, root, file_glob=files)


RATINGS_STREAM_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(date_diff('microsecond', lag(rated_at) OVER w, rated_at) >= 86400000000, TRUE) AS begins
  FROM ratings WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
), numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY rated_at ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_explicit
FROM numbered GROUP BY user_id, session
"""
