"""The 2002 rating histogram kept current as daily rating batches arrive.

Ratings arrive in batches by calendar day of ``ingested_at``.  One distributed job
reduces the waiting days to a sum and a count for each book and day, and from the
running totals of each book finds the days on which it changed its bucket.  These
moves, a few numbers a day, turn each day's histogram into the next one's, so
every day is published on its own, in order, however many are waiting.

Progress lives below ``root``.  ``published_day`` names the last published day; it is
written after the histogram, so a stop in between only repeats that publication.
A version ``v=N`` holds the totals of all books up to its last day and is committed
once its days are published; a restart computes the days after it again and publishes
those that are missing.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_quotes
from ledgerloom.operators.aggregates import floor_div
from ledgerloom.plans.books import BOOKS_RATING_HISTOGRAM_SQL, HISTOGRAM_SCHEMA, book_keys
from ledgerloom.session import fresh_dir, read_input, stage
from ledgerloom.sources.sinks import read_delimited_folder
from ledgerloom.streaming.progress import list_complete_versions, mark_complete, read_text, write_text


def _read_day(spark: SparkSession, path: str) -> dt.date | None:
    text = read_text(spark, path)
    return dt.date.fromisoformat(text.strip()) if text else None


def last_processed_day(spark: SparkSession, root: str) -> dt.date | None:
    """The last day whose histogram was published."""
    return _read_day(spark, f"{root}/published_day")


def bucket_moves(daily: DataFrame, items: DataFrame) -> DataFrame:
    """How many items each bucket gains or loses on each day: ``day``, ``bucket``, ``change``.

    ``daily`` has one row per ``isbn`` and ``day`` with a sum ``s`` and a count ``n``.  An
    item's bucket is the whole part of its mean so far, 0 before its first value.
    """
    order = Window.partitionBy("isbn").orderBy("day")
    so_far = daily.join(items, "isbn", "left_semi").select(
        "isbn", "day", F.sum("s").over(order).alias("s"), F.sum("n").over(order).alias("n"))
    mean = F.when(F.col("n") > 0, floor_div(F.col("s"), F.col("n")).cast("int")).otherwise(F.lit(0))
    steps = so_far.select("isbn", "day", mean.alias("to")).withColumn("from", F.lag("to", 1, 0).over(order))
    moved = steps.where(F.col("from") != F.col("to")).select("day", F.explode(F.array(
        F.struct(F.col("to").alias("bucket"), F.lit(1).alias("change")),
        F.struct(F.col("from").alias("bucket"), F.lit(-1).alias("change")))).alias("move"))
    return moved.groupBy("day", "move.bucket").agg(F.sum("move.change").alias("change"))


def update_histogram(
    spark: SparkSession, books: DataFrame, ratings: DataFrame, root: str, published: str,
    year_text: str = "2002", max_days: int | None = None,
) -> DataFrame:
    """Process the days after the last published one, and publish the histogram after each.

    ``published`` is a tab-separated folder that always holds the latest histogram, which is
    also returned.  ``max_days`` ends the run after so many days.  The catalogue counts as it
    is now.  Ratings without an arrival time count from the first run on, if they were there.
    """
    versions = list_complete_versions(spark, root)
    version, before = 0, None
    if versions:
        version, last = versions[-1] + 1, f"{root}/v={versions[-1]}"
        next_day = _read_day(spark, f"{last}/last_day") + dt.timedelta(days=1)
        ratings = ratings.where(F.col("ingested_at") >= F.lit(next_day.isoformat()).cast("timestamp_ntz"))
        before = spark.read.parquet(f"{last}/totals").withColumn("day", F.lit(None).cast("date"))
    path = f"{root}/v={version}"
    daily = stage(
        ratings.groupBy(strip_quotes("isbn").alias("isbn"), F.to_date("ingested_at").alias("day")).agg(
            F.coalesce(F.sum("rating"), F.lit(0)).cast("long").alias("s"), F.count("rating").alias("n")),
        f"{path}/daily")
    days = [r["day"] for r in daily.where("day IS NOT NULL").select("day").distinct().orderBy("day").collect()]
    if before is not None:
        daily = daily.unionByName(before)  # totals so far come before all days

    items = stage(book_keys(books.where(F.col("year_text") == year_text)), f"{path}/items")
    moves = defaultdict(dict)
    for row in bucket_moves(daily, items).collect():  # one row at most per day and whole mean
        moves[row["day"]][row["bucket"]] = row["change"]
    histogram = Counter({0: items.count()})
    histogram.update(moves[None])

    def publish() -> None:
        rows = "".join(f"{bucket}\t{n}\n" for bucket, n in sorted(histogram.items()) if n)
        write_text(spark, f"{published}/histogram.tsv", rows)

    done, n_published = last_processed_day(spark, root), 0
    for day in days:
        histogram.update(moves[day])
        if done is None or day > done:
            if n_published == max_days:
                return read_delimited_folder(spark, published, HISTOGRAM_SCHEMA)
            publish()
            write_text(spark, f"{root}/published_day", day.isoformat())
            n_published += 1
    if not n_published:
        publish()  # the catalogue may have changed, or a run may have stopped half-way
    if days:
        daily.groupBy("isbn").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{path}/totals")
        write_text(spark, f"{path}/last_day", days[-1].isoformat())
        mark_complete(spark, path)
    return read_delimited_folder(spark, published, HISTOGRAM_SCHEMA)


def rating_histogram_incremental(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Catch up on the rating feed day by day and return the current 2002 histogram."""
    root = root or fresh_dir(spark, "rating_histogram_incremental")  # a folder of an earlier run continues it
    books = read_input(spark, input_dir, "books")
    ratings = read_input(spark, input_dir, "ratings")
    return update_histogram(spark, books, ratings, f"{root}/state", f"{root}/published")


# After the last day the published histogram equals the batch histogram.
RATING_HISTOGRAM_INCREMENTAL_SQL = BOOKS_RATING_HISTOGRAM_SQL
