"""The catalogue under one key: every spelling of an ISBN stands for one 13-digit number.

Inputs: ``books`` and ``ratings`` (see ``ledgerloom.plans.books``).  Ratings are counted per ISBN
text before they meet the catalogue, so a book's join is one row for each way it is spelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.isbn import isbn13
from ledgerloom.plans.books import YEAR_TEXT
from ledgerloom.session import fresh_dir, read_input, stage
from ledgerloom.sources.tables import load_table


def isbn_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every ISBN text found in the ratings, and how it reaches the catalogue.

    A text matches as written (``exact``) or through its 13-digit form (``repaired``); the others
    are ``invalid`` or belong to no catalogue book (``unknown``).
    """
    spelled = read_input(spark, input_dir, "ratings").groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"))
    books = stage(read_input(spark, input_dir, "books").select("isbn").distinct().withColumn("isbn13", isbn13("isbn")),
                  f"{fresh_dir(spark, 'isbn_crosswalk')}/books")
    exact = books.select("isbn", F.lit(True).alias("exact"))
    numbers = books.select("isbn13").dropna().distinct().withColumn("listed", F.lit(True))
    status = F.when(F.col("exact"), "exact").when(F.col("isbn13").isNull(), "invalid").when(F.col("listed"), "repaired").otherwise("unknown")
    return (spelled.withColumn("isbn13", isbn13("isbn")).join(exact, "isbn", "left").join(numbers, "isbn13", "left")
            .select("isbn", "n_ratings", "isbn13", status.alias("status")))


_ISBN13 = """CASE
    WHEN regexp_full_match({0}, '[0-9]{{9}}[0-9X]') AND (list_sum(list_transform(range(1, 10), lambda i: (11 - i) * TRY_CAST({0}[i] AS INTEGER)))
         + CASE WHEN {0}[10] = 'X' THEN 10 ELSE TRY_CAST({0}[10] AS INTEGER) END) % 11 = 0
    THEN '978' || {0}[1:9] || CAST((10 - (38 + list_sum(list_transform(range(1, 10), lambda i: (CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END)
         * TRY_CAST({0}[i] AS INTEGER)))) % 10) % 10 AS INTEGER)
    WHEN regexp_full_match({0}, '97[89][0-9]{{10}}')
         AND list_sum(list_transform(range(1, 14), lambda i: (CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END) * TRY_CAST({0}[i] AS INTEGER))) % 10 = 0
    THEN {0} END"""
_PLAIN = """translate(isbn, 'x -"', 'X')"""

ISBN_CROSSWALK_SQL = f"""
WITH spelled AS (
  SELECT isbn, n_ratings, {_ISBN13.format("plain")} AS isbn13
  FROM (SELECT isbn, {_PLAIN} AS plain, count(*) AS n_ratings FROM ratings GROUP BY isbn)
), known AS (SELECT isbn, {_ISBN13.format("plain")} AS isbn13 FROM (SELECT isbn, {_PLAIN} AS plain FROM books))
SELECT isbn, n_ratings, isbn13, CASE WHEN isbn IN (SELECT isbn FROM known) THEN 'exact' WHEN isbn13 IS NULL THEN 'invalid'
       WHEN isbn13 IN (SELECT isbn13 FROM known WHERE isbn13 IS NOT NULL) THEN 'repaired' ELSE 'unknown' END AS status
FROM spelled
"""


TEXT_FIELDS = ("title", "author", "publisher")


def book_master_records(
    spark: SparkSession, input_dir: str, table: str = "ledgerloom.book_master",
    books_quarantine: str = "ledgerloom.book_master_books_quarantine", ratings_quarantine: str = "ledgerloom.book_master_ratings_quarantine",
) -> DataFrame:
    """One record per book under its 13-digit number, published as a table.

    Repeated exports of a book vote on each field.  A reader's latest rating counts, whatever the
    spelling.  Books without a valid number, and ratings that reach no record, go to quarantine.
    """
    out = fresh_dir(spark, "book_master_records")
    books = stage(read_input(spark, input_dir, "books").withColumn("isbn13", isbn13("isbn")), f"{out}/books")
    year = F.when(F.col("year_text").rlike(YEAR_TEXT), F.col("year_text"))
    fields = [F.struct(F.lit(c).alias("field"), (year if c == "pub_year" else F.when(F.trim(c) != "", F.col(c))).alias("value"))
              for c in (*TEXT_FIELDS, "pub_year")]
    votes = (books.where("isbn13 IS NOT NULL").select("isbn13", F.explode(F.array(*fields)).alias("f")).groupBy("isbn13", "f.field", "f.value")
             .agg(F.count(F.lit(1)).alias("n")))
    # Four digits are in the same order as text and as numbers.
    chosen = [F.max(F.when((F.col("field") == c) & F.col("value").isNotNull(), F.struct("n", "value")))["value"].alias(c) for c in (*TEXT_FIELDS, "pub_year")]
    records = stage(votes.groupBy("isbn13").agg(*chosen, F.sum(F.when(F.col("field") == "title", F.col("n"))).alias("n_records")), f"{out}/records")

    ratings = stage(read_input(spark, input_dir, "ratings").withColumn("isbn13", isbn13("isbn"))
                    .join(records.select("isbn13", F.lit(True).alias("known")), "isbn13", "left"), f"{out}/ratings")
    current = (ratings.where("known AND rating IS NOT NULL").groupBy("isbn13", "user_id")
               .agg(F.max(F.struct("rated_at", "ingested_at", "rating"))["rating"].alias("rating")))
    readers = current.groupBy("isbn13").agg(F.count(F.lit(1)).alias("n_readers"),
                                            F.avg(F.when(F.col("rating").between(1, 10), F.col("rating"))).alias("mean_explicit"))
    load_table(records.join(readers, "isbn13", "left").select(
        "isbn13", *TEXT_FIELDS, F.col("pub_year").cast("int").alias("pub_year"), "n_records",
        F.coalesce("n_readers", F.lit(0).cast("long")).alias("n_readers"), "mean_explicit"), table, mode="overwrite")
    load_table(books.where("isbn13 IS NULL").drop("isbn13"), books_quarantine, mode="overwrite")
    load_table(ratings.where("known IS NULL").drop("known"), ratings_quarantine, mode="overwrite")
    return spark.table(table)


def _vote_sql(c: str, value: str) -> str:
    return f"""(SELECT value FROM (SELECT {value} AS value, count(*) AS n FROM known k WHERE k.isbn13 = b.isbn13 GROUP BY 1)
     WHERE trim(value, ' ') <> '' ORDER BY n DESC, value DESC LIMIT 1) AS {c}"""


BOOK_MASTER_RECORDS_SQL = f"""
WITH known AS (SELECT * FROM (SELECT *, {_ISBN13.format("plain")} AS isbn13 FROM (SELECT *, {_PLAIN} AS plain FROM books)) WHERE isbn13 IS NOT NULL
), rated AS (SELECT *, {_ISBN13.format("plain")} AS isbn13 FROM (SELECT *, {_PLAIN} AS plain FROM ratings WHERE rating IS NOT NULL)
), current AS (
  SELECT isbn13, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY isbn13, user_id ORDER BY rated_at DESC, ingested_at DESC, rating DESC) AS rn FROM rated) WHERE rn = 1
), readers AS (SELECT isbn13, count(*) AS n, avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS mean FROM current GROUP BY isbn13)
SELECT b.isbn13, {", ".join(_vote_sql(c, c) for c in TEXT_FIELDS)},
       CAST({_vote_sql("y", "CASE WHEN regexp_full_match(year_text, '[0-9]{4}') THEN year_text END").removesuffix(" AS y")} AS INTEGER) AS pub_year,
       count(*) AS n_records, coalesce(any_value(r.n), 0) AS n_readers, any_value(r.mean) AS mean_explicit
FROM known b LEFT JOIN readers r ON r.isbn13 = b.isbn13 GROUP BY b.isbn13
"""
