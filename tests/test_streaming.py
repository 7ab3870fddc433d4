"""Streaming and incremental jobs: stop, restart, and end where the batch answer is.

The feeds are built from the input tables, cut in stored (arrival) order into
several files; the first run sees only part of them, the restarted run the
rest, with at most one file per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import duck, input_dir, normalise
from ledgerloom.functions.dates import ntz_hour_start
from ledgerloom.operators.cells import CellState
from ledgerloom.plans.books import rating_histogram
from ledgerloom.streaming import cells as cell_stream
from ledgerloom.streaming import histogram
from ledgerloom.streaming import ratings as rstream
from ledgerloom.streaming.histogram import last_processed_day, update_histogram
from ledgerloom.streaming.progress import write_text
from ledgerloom.streaming.sessions import RATINGS_STREAM_SESSIONS_SQL, sessions_job

SMALL = "sf0.001"


def _split_feed(table_path: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(table_path)
    os.makedirs(folder, exist_ok=True)
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _staged_feed(scratch, table):
    src = os.path.join(input_dir(SMALL), f"{table}.parquet")
    stage = _local(scratch) + "/all"
    paths = _split_feed(src, stage, 4)
    feed = _local(scratch) + "/feed"
    os.makedirs(feed, exist_ok=True)
    return paths, feed


def _arrive(paths, feed, idx):
    for i in idx:
        os.link(paths[i], os.path.join(feed, os.path.basename(paths[i])))


def test_rating_streams_survive_restart(spark, scratch):
    paths, feed = _staged_feed(scratch, "ratings")
    root = scratch + "/jobs"
    _arrive(paths, feed, [0, 1])
    rstream.ratings_hourly_job(spark, feed, root + "/h", max_files_per_trigger=1)
    rstream.ratings_dedup_job(spark, feed, root + "/d", max_files_per_trigger=1)
    rstream.book_stats_job(spark, feed, root + "/b", max_files_per_trigger=1, compact_every=1)
    _arrive(paths, feed, [2, 3])
    hourly = rstream.ratings_hourly_job(spark, feed, root + "/h", max_files_per_trigger=1)
    dedup = rstream.ratings_dedup_job(spark, feed, root + "/d", max_files_per_trigger=1)
    stats = rstream.book_stats_job(spark, feed, root + "/b", max_files_per_trigger=1, compact_every=1)

    allr = spark.read.parquet(os.path.join(input_dir(SMALL), "ratings.parquet"))
    want_hourly = allr.groupBy(ntz_hour_start("rated_at").alias("window_start")).agg(
        F.count(F.lit(1)), F.count_if(F.col("rating").between(1, 10)), F.count_if(F.col("rating").isNull())
    )
    assert normalise(hourly.collect()) == normalise(want_hourly.collect())
    # Hours written by the stream are final: each once, with its complete counts.
    emitted = normalise(rstream.final_hours(spark, root + "/h").collect())
    assert len({r[0] for r in emitted}) == len(emitted) > 0
    assert emitted == normalise(want_hourly.collect())
    assert normalise(dedup.collect()) == normalise(allr.distinct().collect())
    want_stats = allr.where("rating IS NOT NULL").groupBy(F.translate("isbn", '"', "").alias("isbn")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    ).withColumn("m", F.col("s") / F.col("n"))
    assert normalise(stats.collect()) == normalise(want_stats.collect())


def test_cell_stream_survives_restart(spark, scratch):
    paths, feed = _staged_feed(scratch, "cell_changes")
    root = scratch + "/cells"
    _arrive(paths, feed, [0])
    cell_stream.cells_stream_job(spark, feed, root, max_files_per_trigger=1, compact_every=2)
    _arrive(paths, feed, [1, 2, 3])
    live = cell_stream.cells_stream_job(spark, feed, root, max_files_per_trigger=1, compact_every=2)
    from ledgerloom.streaming.progress import base_and_deltas

    assert base_and_deltas(spark, root + "/state")[0] == 2
    changes = spark.read.parquet(os.path.join(input_dir(SMALL), "cell_changes.parquet"))
    want = CellState.from_changes(changes, cell_stream.DECLARED_FAMILIES).live()
    assert normalise(live.collect()) == normalise(want.collect())
    # Replaying the last batch again rebuilds the same state.
    from ledgerloom.streaming.progress import list_complete_versions

    last = list_complete_versions(spark, root + "/state")[-1]
    tail = spark.read.parquet(paths[3])
    cell_stream.merge_batch(spark, tail, root + "/state", last, compact_every=2)
    again = cell_stream.current_state(spark, root + "/state").live()
    assert normalise(again.collect()) == normalise(want.collect())


def test_histogram_resumes_day_by_day(spark, scratch):
    path = input_dir(SMALL)
    books = spark.read.parquet(f"{path}/books.parquet")
    ratings = spark.read.parquet(f"{path}/ratings.parquet")
    root, published = scratch + "/state", scratch + "/published"
    for _ in range(2):
        got = update_histogram(spark, books, ratings, root, published, max_days=2)
        day = last_processed_day(spark, root)
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        upto = ratings.where(F.col("ingested_at") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
        want = rating_histogram(books, upto)
        assert normalise(got.collect()) == normalise(want.collect()) != []
    half = F.lit("2003-01-01").cast("timestamp_ntz")
    for feed in (ratings.where(F.col("ingested_at") < half), ratings):
        final = update_histogram(spark, books, feed, root, published)
        assert normalise(final.collect()) == normalise(rating_histogram(books, feed).collect())
    # A stop between processing and publishing leaves an old histogram; the next run repairs it.
    write_text(spark, f"{published}/histogram.tsv", "0\t1\n")
    repaired = update_histogram(spark, books, ratings, root, published)
    assert normalise(repaired.collect()) == normalise(rating_histogram(books, ratings).collect())


def test_every_day_of_the_histogram(spark, scratch, monkeypatch):
    # Made-up ratings: a mean that rises and falls, a NULL rating, a book of another year.
    books = spark.createDataFrame([("a", "2002"), ("b", "2002"), ("c", "1999")], "isbn string, year_text string")
    ratings = spark.sql("""SELECT isbn, rating, CAST(at AS timestamp_ntz) AS ingested_at FROM VALUES
        ('a', 8, '2004-01-01 10:00:00'), ('"a"', 3, '2004-01-02 00:00:00'), ('b', NULL, '2004-01-04 09:00:00'),
        ('c', 9, '2004-01-04 10:00:00'), ('a', 10, '2004-01-05 23:59:59'), ('b', 7, '2004-01-05 01:00:00')
        AS t(isbn, rating, at)""")
    texts = []

    def record(session, path, text):
        texts.append(text)
        write_text(session, path, text)

    monkeypatch.setattr(histogram, "write_text", record)
    update_histogram(spark, books, ratings, f"{scratch}/state", f"{scratch}/published")
    assert [t for t in texts if "\t" in t] == ["0\t1\n8\t1\n", "0\t1\n5\t1\n", "0\t1\n5\t1\n", "7\t2\n"]


def test_rating_streams_take_rows_in_any_order(spark, scratch):
    # The odd copy keeps repeats and is not stored in arrival order.
    src = os.path.join(input_dir("odd"), "ratings.parquet")
    feed = _local(scratch) + "/feed"
    _split_feed(src, feed, 3)
    root = scratch + "/jobs"
    hourly = rstream.ratings_hourly_job(spark, feed, root + "/h", max_files_per_trigger=1, compact_every=1)
    dedup = rstream.ratings_dedup_job(spark, feed, root + "/d", max_files_per_trigger=1)
    allr = spark.read.parquet(src)
    want_hourly = allr.groupBy(ntz_hour_start("rated_at").alias("window_start")).agg(
        F.count(F.lit(1)), F.count_if(F.col("rating").between(1, 10)), F.count_if(F.col("rating").isNull())
    )
    assert normalise(hourly.collect()) == normalise(want_hourly.collect())
    # Hours emitted before their last rows came are emitted again.
    assert normalise(rstream.final_hours(spark, root + "/h").collect()) == normalise(want_hourly.collect())
    assert normalise(dedup.collect()) == normalise(allr.distinct().collect())


def test_replayed_rating_batches_change_nothing(spark, scratch):
    # A batch that runs again after a stop (same batch id, same rows) must not count twice.
    src = os.path.join(input_dir("odd"), "ratings.parquet")
    parts = _split_feed(src, _local(scratch) + "/parts", 2)
    batches = [spark.read.parquet(p) for p in parts]
    root, table = scratch + "/h", scratch + "/rows"
    for i, b in enumerate(batches):
        rstream.commit_hour_counts(spark, b, i, root, compact_every=1)
        rstream.append_distinct_rows(spark, b, table)
    rstream.commit_hour_counts(spark, batches[1], 1, root, compact_every=1)
    rstream.append_distinct_rows(spark, batches[1], table)
    allr = spark.read.parquet(src)
    totals = rstream._summed_hours(spark, root + "/state")
    assert totals.agg(F.sum("n_ratings")).first()[0] == allr.count()
    final = normalise(rstream.final_hours(spark, root).collect())
    assert len({r[0] for r in final}) == len(final)
    rows = rstream.read_distinct_rows(spark, table)
    assert normalise(rows.collect()) == normalise(allr.distinct().collect())


@pytest.mark.parametrize("job,table", [
    (rstream.ratings_stream_hourly_counts, "ratings"), (rstream.ratings_stream_book_stats, "ratings"),
    (rstream.ratings_stream_dedup, "ratings"), (cell_stream.cells_stream_apply, "cell_changes")])
def test_tables_stored_as_folders(spark, scratch, job, table):
    source = input_dir("sf0.001")
    for name in {table, "books"}:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    from_folder = job(spark, scratch, f"{scratch}/run")
    assert normalise(from_folder.collect()) == normalise(job(spark, source).collect()) != []
    assert normalise(job(spark, scratch, f"{scratch}/run").collect()) == normalise(from_folder.collect())


def test_sessions_join_when_a_late_rating_closes_the_gap(spark, scratch):
    # Made-up ratings: two sessions in the first batch, joined by one row of the second.
    feed = _local(scratch) + "/feed"
    rows = [(1, "a", 5, "2005-01-01 10:00:00"), (1, "b", 0, "2005-01-03 09:00:00"), (1, "b", 3, "2005-01-04 09:00:00"),
            (1, "c", None, "2005-01-02 09:59:59.999999"), (2, "c", 1, "2005-01-02 00:00:00")]
    for rows in (rows[:3], rows[3:]):
        table = spark.createDataFrame(rows, "user_id long, isbn string, rating int, at string")
        table.selectExpr("user_id", "isbn", "rating", "cast(at AS timestamp_ntz) AS rated_at", "cast(at AS timestamp_ntz) AS ingested_at").coalesce(
            1).write.mode("append").parquet(feed)
        found = [tuple(map(str, r)) for r in sessions_job(spark, feed, f"{scratch}/run", compact_every=1).orderBy("user_id", "session_start").collect()]
        if len(rows) == 3:
            assert [r[3] for r in found] == ["1", "1", "1"]
    assert found == [("1", "2005-01-01 10:00:00", "2005-01-03 09:00:00", "3", "1"), ("1", "2005-01-04 09:00:00", "2005-01-04 09:00:00", "1", "1"),
                     ("2", "2005-01-02 00:00:00", "2005-01-02 00:00:00", "1", "1")]


def test_sessions_in_any_order(spark, scratch):
    src = os.path.join(input_dir("odd"), "ratings.parquet")
    feed = _local(scratch) + "/feed"
    _split_feed(src, feed, 3)
    found = sessions_job(spark, feed, f"{scratch}/run", max_files_per_trigger=1, compact_every=1)
    want = duck(input_dir("odd")).execute(RATINGS_STREAM_SESSIONS_SQL).fetchall()
    assert normalise(found.collect()) == normalise(want)
