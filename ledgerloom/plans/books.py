"""Book catalogue and rating jobs.

Inputs: ``books`` (catalogue export, text columns as exported) and ``ratings``
(``user_id, isbn, rating, rated_at, ingested_at``; 0 is an implicit rating, 1 to
10 explicit, NULL unreadable).  Book keys are ISBN texts with double quotes
removed and nothing else changed: case, spaces and hyphens matter.

Scale notes.  ``ratings`` is the large table and is skewed (one book holds about
a tenth of all rows).  Every job aggregates ratings per key *before* joining to
the catalogue, so the join sees one row per book on each side and the hot book
is combined on the mappers.  Filters on raw columns (``year_text = '2002'``,
``rating IS NOT NULL``) are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import ntz_micros
from ledgerloom.functions.text import strip_quotes
from ledgerloom.operators.aggregates import average_histogram, histogram_quantile
from ledgerloom.operators.quarantine import first_failure
from ledgerloom.operators.ranking import best_per_group, top_n
from ledgerloom.operators.sketches import approx_distinct_per_key, heavy_hitters
from ledgerloom.session import fresh_dir, read_input, spread, stage
from ledgerloom.sources.sinks import read_delimited_folder, write_delimited
from ledgerloom.sources.tables import load_table

# A publication year is exactly four ASCII digits; no range check.
YEAR_TEXT = r"\A[0-9]{4}\z"

HISTOGRAM_SCHEMA = T.StructType(
    [T.StructField("bucket", T.IntegerType()), T.StructField("n_books", T.LongType())]
)


# --------------------------------------------------------------------------- shared


def book_keys(books: DataFrame) -> DataFrame:
    """Distinct catalogue keys (ISBN without double quotes)."""
    return books.select(strip_quotes("isbn").alias("isbn")).distinct()


def book_years(books: DataFrame) -> DataFrame:
    """Distinct ``(isbn, year)`` for rows whose year text is a valid four-digit year."""
    return (
        books.where(F.col("year_text").rlike(YEAR_TEXT))
        .select(strip_quotes("isbn").alias("isbn"), F.col("year_text").cast("int").alias("year"))
        .distinct()
    )


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per quote-free ISBN over non-NULL ratings: count, explicit count, sum and mean."""
    r = ratings.where(F.col("rating").isNotNull())
    return r.groupBy(strip_quotes("isbn").alias("isbn")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_if(F.col("rating").between(1, 10)).alias("n_explicit"),
        F.sum("rating").alias("sum_rating"),
        F.avg("rating").alias("mean_rating"),
    )


def _books(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "books")


def _ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "ratings")


# --------------------------------------------------------------------------- histogram


def rating_histogram(books: DataFrame, ratings: DataFrame, year_text: str = "2002") -> DataFrame:
    """Books of one publication year counted per floor of their mean rating.

    A book belongs to the year when any of its rows has exactly that year
    text.  Its mean is over all its non-NULL ratings, zeros included; a book
    without ratings lands in bucket 0.
    """
    year_books = book_keys(books.where(F.col("year_text") == year_text))
    stats = rating_stats(ratings).select("isbn", "sum_rating", "n_ratings")
    return average_histogram(
        year_books, stats, "isbn", sum_col="sum_rating", count_col="n_ratings",
        bucket="bucket", out="n_books",
    )


def books_rating_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """The catalogue's rating histogram for 2002, written as a tab-separated folder.

    Reads both exports with their declared schemas, computes the histogram and
    publishes it as headerless TSV; the published folder is what is returned.
    """
    hist = rating_histogram(_books(spark, input_dir), _ratings(spark, input_dir))
    out = fresh_dir(spark, "books_rating_histogram")
    write_delimited(hist, out, sep="\t")
    return read_delimited_folder(spark, out, HISTOGRAM_SCHEMA, sep="\t")


BOOKS_RATING_HISTOGRAM_SQL = """
WITH year_books AS (
  SELECT DISTINCT replace(isbn, '"', '') AS isbn FROM books WHERE year_text = '2002'
), stats AS (
  SELECT replace(isbn, '"', '') AS isbn, sum(rating) AS s, count(*) AS n
  FROM ratings WHERE rating IS NOT NULL GROUP BY 1
)
SELECT CAST(CASE WHEN stats.n > 0 THEN floor(stats.s / stats.n) ELSE 0 END AS INTEGER) AS bucket,
       count(*) AS n_books
FROM year_books LEFT JOIN stats USING (isbn)
GROUP BY 1
"""


# --------------------------------------------------------------------------- years


def year_text_counts(books: DataFrame) -> DataFrame:
    """Rows per raw ``year_text`` with a validity flag (one pass; few distinct texts)."""
    return books.groupBy("year_text").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "valid", F.coalesce(F.col("year_text").rlike(YEAR_TEXT), F.lit(False))
    )


def books_per_year_from_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.where("valid")
        .groupBy(F.col("year_text").cast("int").alias("year"))
        .agg(F.sum("n_rows").cast("long").alias("n_books"))
    )


def books_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalogue rows per valid four-digit year, with a report of rejected year texts.

    The export is aggregated once per raw year text (a small table: valid years
    plus the distinct junk values); both the result and the rejected-value
    report (``rejected/``: year_text, n_rows) come from that staged table.
    """
    out = fresh_dir(spark, "books_per_year")
    year_text_counts(_books(spark, input_dir)).write.parquet(f"{out}/year_text_counts")
    counts = spark.read.parquet(f"{out}/year_text_counts")
    counts.where(~F.col("valid")).drop("valid").write.parquet(f"{out}/rejected")
    return books_per_year_from_counts(counts)


BOOKS_PER_YEAR_SQL = """
SELECT CAST(year_text AS INTEGER) AS year, count(*) AS n_books
FROM books WHERE regexp_full_match(year_text, '[0-9]{4}')
GROUP BY 1
"""


def busiest_publication_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """The year with the most catalogue rows; ties to the smallest year; none if no valid year."""
    per_year = books_per_year_from_counts(year_text_counts(_books(spark, input_dir)))
    return per_year.orderBy(F.col("n_books").desc(), F.col("year").asc()).limit(1)


BUSIEST_PUBLICATION_YEAR_SQL = """
SELECT CAST(year_text AS INTEGER) AS year, count(*) AS n_books
FROM books WHERE regexp_full_match(year_text, '[0-9]{4}')
GROUP BY 1 ORDER BY n_books DESC, year ASC LIMIT 1
"""


# --------------------------------------------------------------------------- summaries


def book_rating_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every catalogue book with its rating count, explicit count and mean rating."""
    stats = rating_stats(_ratings(spark, input_dir)).drop("sum_rating")
    joined = book_keys(_books(spark, input_dir)).join(stats, "isbn", "left")
    return joined.select(
        "isbn",
        F.coalesce("n_ratings", F.lit(0).cast("long")).alias("n_ratings"),
        F.coalesce("n_explicit", F.lit(0).cast("long")).alias("n_explicit"),
        "mean_rating",
    )


BOOK_RATING_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT replace(isbn, '"', '') AS isbn FROM books),
r AS (
  SELECT replace(isbn, '"', '') AS isbn, count(*) AS n,
         count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS e, avg(rating) AS m
  FROM ratings WHERE rating IS NOT NULL GROUP BY 1
)
SELECT b.isbn, coalesce(r.n, 0) AS n_ratings, coalesce(r.e, 0) AS n_explicit, r.m AS mean_rating
FROM b LEFT JOIN r USING (isbn)
"""


def reader_rating_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per reader: rating counts, max and min rating, mean explicit rating, distinct books.

    Two aggregation levels: first per (reader, book) - which also makes the
    distinct-book count a plain count - then per reader.  A reader holding a
    large share of all ratings is spread over the first shuffle by book.
    """
    r = _ratings(spark, input_dir).where(F.col("rating").isNotNull())
    explicit = F.col("rating").between(1, 10)
    per_book = r.groupBy("user_id", "isbn").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(explicit).alias("e"),
        F.sum(F.when(explicit, F.col("rating"))).alias("es"),
        F.max("rating").alias("mx"),
        F.min("rating").alias("mn"),
    )
    per_user = per_book.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("n_ratings"),
        F.sum("e").cast("long").alias("n_explicit"),
        F.max("mx").alias("max_rating"),
        F.min("mn").alias("min_rating"),
        F.sum("es").alias("_es"),
        F.count(F.lit(1)).alias("n_books"),
    )
    return per_user.select(
        "user_id", "n_ratings", "n_explicit", "max_rating", "min_rating",
        F.when(F.col("n_explicit") > 0, F.col("_es") / F.col("n_explicit")).alias("mean_explicit"),
        "n_books",
    )


READER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_explicit,
       max(rating) AS max_rating, min(rating) AS min_rating,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS mean_explicit,
       count(DISTINCT isbn) AS n_books
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def latest_rating_per_reader_book(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each reader's current rating of each book and how many versions it had.

    The latest version is the maximum of ``(rated_at, ingested_at, rating)``
    taken as one struct, an aggregate that combines on the mappers.
    """
    r = _ratings(spark, input_dir).where(F.col("rating").isNotNull())
    latest = r.groupBy("user_id", "isbn").agg(
        F.max(F.struct("rated_at", "ingested_at", "rating")).alias("_v"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return latest.select(
        "user_id", "isbn", F.col("_v.rating").alias("rating"), F.col("_v.rated_at").alias("rated_at"),
        "n_versions",
    )


LATEST_RATING_PER_READER_BOOK_SQL = """
SELECT user_id, isbn, rating, rated_at, n_versions FROM (
  SELECT user_id, isbn, rating, rated_at,
         row_number() OVER (PARTITION BY user_id, isbn
                            ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, isbn) AS n_versions
  FROM ratings WHERE rating IS NOT NULL
) WHERE rn = 1
"""


def best_rated_book_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per valid year, the rated book with the highest mean (ties: more ratings, smaller isbn)."""
    stats = rating_stats(_ratings(spark, input_dir)).select("isbn", "n_ratings", "mean_rating")
    rated = book_years(_books(spark, input_dir)).join(stats, "isbn", "inner")
    best = best_per_group(
        rated, ["year"], [("mean_rating", "desc"), ("n_ratings", "desc"), ("isbn", "asc")], []
    )
    return best.select("year", "isbn", "mean_rating", "n_ratings")


BEST_RATED_BOOK_PER_YEAR_SQL = """
WITH by_year AS (
  SELECT DISTINCT replace(isbn, '"', '') AS isbn, CAST(year_text AS INTEGER) AS year
  FROM books WHERE regexp_full_match(year_text, '[0-9]{4}')
), r AS (
  SELECT replace(isbn, '"', '') AS isbn, avg(rating) AS mean_rating, count(*) AS n_ratings
  FROM ratings WHERE rating IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT year, isbn, mean_rating, n_ratings,
         row_number() OVER (PARTITION BY year ORDER BY mean_rating DESC, n_ratings DESC, isbn ASC) AS rn
  FROM by_year JOIN r USING (isbn)
)
SELECT year, isbn, mean_rating, n_ratings FROM ranked WHERE rn = 1
"""


def most_rated_books(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty most-rated ISBNs (every row counts), ranked; ties by ISBN."""
    counts = _ratings(spark, input_dir).groupBy(strip_quotes("isbn").alias("isbn")).agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    ranked = top_n(counts, 20, [F.col("n_ratings").desc(), F.col("isbn").asc()])
    return ranked.select("rank", "isbn", "n_ratings")


MOST_RATED_BOOKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, isbn ASC) AS INTEGER) AS rank, isbn, n_ratings
FROM (SELECT replace(isbn, '"', '') AS isbn, count(*) AS n_ratings FROM ratings GROUP BY 1)
ORDER BY n_ratings DESC, isbn ASC LIMIT 20
"""


def late_ratings_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per day of rating: rows, rows arriving over an hour late, and the largest lag in seconds."""
    r = _ratings(spark, input_dir)
    lag = ntz_micros("ingested_at") - ntz_micros("rated_at")
    per_day = r.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_if(lag > 3_600_000_000).alias("n_late"),
        F.max(lag).alias("_max_lag"),
    )
    # Whole seconds, truncated toward zero.
    seconds = F.when(
        F.col("_max_lag") >= 0, F.floor(F.col("_max_lag") / 1_000_000)
    ).otherwise(F.ceil(F.col("_max_lag") / 1_000_000))
    return per_day.select("day", "n_ratings", "n_late", seconds.cast("long").alias("max_lag_seconds"))


LATE_RATINGS_REPORT_SQL = """
SELECT CAST(rated_at AS DATE) AS day, count(*) AS n_ratings,
       count(*) FILTER (WHERE date_diff('microsecond', rated_at, ingested_at) > 3600000000) AS n_late,
       CAST(trunc(max(date_diff('microsecond', rated_at, ingested_at)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM ratings GROUP BY 1
"""


# --------------------------------------------------------------------------- loads


def book_catalogue_load(spark: SparkSession, input_dir: str, table: str = "ledgerloom.books_catalogue") -> DataFrame:
    """Publish the catalogue as a managed table: exact repeats once, typed ``pub_year``.

    Rows sharing an ISBN but differing anywhere else all stay.  Rerunning
    replaces the table.
    """
    books = _books(spark, input_dir).dropDuplicates()
    typed = books.withColumn(
        "pub_year", F.when(F.col("year_text").rlike(YEAR_TEXT), F.col("year_text").cast("int"))
    )
    load_table(typed, table, mode="overwrite")
    return spark.table(table)


BOOK_CATALOGUE_LOAD_SQL = """
SELECT DISTINCT isbn, title, author, year_text, publisher, image_url_s, image_url_m, image_url_l,
       CASE WHEN regexp_full_match(year_text, '[0-9]{4}') THEN CAST(year_text AS INTEGER) END AS pub_year
FROM books
"""


def tag_ratings(ratings: DataFrame, known: DataFrame) -> DataFrame:
    """Ratings with quote-free ISBN, ``raw_isbn`` as delivered, and ``reason`` (NULL when the row is valid).

    ``known`` holds every catalogue ISBN once.  It should be a written table, not an
    aggregate: only then are the ratings of a popular book split over several tasks.
    A task holds its part of the catalogue in memory and none of the ratings.
    """
    keys = known.select(F.col("isbn").alias("_known")).hint("shuffle_hash")
    cleaned = ratings.withColumn("raw_isbn", F.col("isbn")).withColumn("isbn", strip_quotes("isbn"))
    joined = cleaned.join(keys, cleaned["isbn"] == keys["_known"], "left")
    reason = first_failure([
        ("null_rating", F.col("rating").isNotNull()),
        ("rating_out_of_range", F.col("rating").between(0, 10)),
        ("unknown_isbn", F.col("_known").isNotNull()),
    ])
    return joined.withColumn("reason", reason).drop("_known")


def ratings_clean_load(
    spark: SparkSession, input_dir: str, table: str = "ledgerloom.ratings_clean",
    quarantine_table: str = "ledgerloom.ratings_quarantine",
    report_table: str = "ledgerloom.ratings_load_report",
) -> DataFrame:
    """Load valid ratings (known book, rating 0..10) once each; quarantine the rest.

    One pass tags every row; the tagged rows are staged once, then the valid
    rows are de-duplicated into ``table`` and the rejected rows, with their
    reason, go to ``quarantine_table``.  Counts of read, valid, repeated and
    rejected rows go to a one-row ``report_table``.
    """
    from ledgerloom.operators.quarantine import publish_split

    out = fresh_dir(spark, "ratings_clean_load")
    known = stage(_books(spark, input_dir).select("isbn").distinct(), f"{out}/known")
    tagged = tag_ratings(_ratings(spark, input_dir), known)
    valid, rejected, counts = publish_split(spark, tagged, "reason", f"{out}/staged")
    written = Observation("ratings_written")
    valid = valid.drop("raw_isbn")
    once = spread(valid, counts["accepted"], *valid.columns).dropDuplicates()
    load_table(once.observe(written, F.count(F.lit(1)).alias("n")), table, mode="overwrite")
    load_table(rejected, quarantine_table, mode="overwrite")
    published = spark.table(table)
    n_valid = written.get["n"]
    report = spark.createDataFrame(
        [(counts["read"], n_valid, counts["accepted"] - n_valid, counts["rejected"])],
        "n_read long, n_valid long, n_repeated long, n_rejected long",
    )
    load_table(report, report_table, mode="overwrite")
    return published


RATINGS_CLEAN_LOAD_SQL = """
SELECT DISTINCT user_id, replace(isbn, '"', '') AS isbn, rating, rated_at, ingested_at
FROM ratings
WHERE rating BETWEEN 0 AND 10 AND replace(isbn, '"', '') IN (SELECT isbn FROM books)
"""


# --------------------------------------------------------------------------- approximate


def approx_distinct_readers_per_book(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per ISBN: exact rating rows and an HLL estimate of distinct readers."""
    r = _ratings(spark, input_dir).withColumn("isbn", strip_quotes("isbn"))
    return approx_distinct_per_key(r, ["isbn"], "user_id", "approx_readers", "n_ratings")


def approx_heavy_books(spark: SparkSession, input_dir: str) -> DataFrame:
    """ISBNs receiving more than 1% of all rating rows, with their counts."""
    r = _ratings(spark, input_dir).select(strip_quotes("isbn").alias("isbn"))
    return heavy_hitters(r, "isbn", 0.01, "approx_n")


def approx_rating_median_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median explicit rating per publication year.

    Ratings take only ten values, so the answer is computed exactly from a
    histogram: ratings are reduced to ``(isbn, rating, count)`` (at most ten rows
    per book), joined to the book's distinct valid years, summed to
    ``(year, rating, count)`` and the median read off the cumulative counts.
    """
    r = _ratings(spark, input_dir).where(F.col("rating").between(1, 10))
    per_book = r.groupBy(strip_quotes("isbn").alias("isbn"), "rating").agg(F.count(F.lit(1)).alias("w"))
    per_year = (
        book_years(_books(spark, input_dir))
        .join(per_book, "isbn", "inner")
        .groupBy("year", "rating")
        .agg(F.sum("w").alias("w"))
    )
    med = histogram_quantile(per_year, ["year"], "rating", "w", 0.5, "p50_rating")
    return med.select("year", F.col("_n").cast("long").alias("n_explicit"), "p50_rating")


APPROX_RATING_MEDIAN_PER_YEAR_SQL = """
WITH by_year AS (
  SELECT DISTINCT replace(isbn, '"', '') AS isbn, CAST(year_text AS INTEGER) AS year
  FROM books WHERE regexp_full_match(year_text, '[0-9]{4}')
), hist AS (
  SELECT year, rating, count(*) AS w
  FROM by_year JOIN (SELECT replace(isbn, '"', '') AS isbn, rating FROM ratings
                     WHERE rating BETWEEN 1 AND 10) r USING (isbn)
  GROUP BY year, rating
), cum AS (
  SELECT year, rating,
         sum(w) OVER (PARTITION BY year ORDER BY rating ROWS UNBOUNDED PRECEDING) AS c,
         sum(w) OVER (PARTITION BY year) AS n
  FROM hist
)
SELECT year, CAST(max(n) AS BIGINT) AS n_explicit, min(rating) AS p50_rating
FROM cum WHERE c >= ceil(0.5 * n) GROUP BY year
"""
