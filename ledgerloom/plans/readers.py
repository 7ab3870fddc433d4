"""What readers have in common, and how they come back.

Input: ``ratings`` (see ``ledgerloom.plans.books``).  One reader holds a fiftieth of all rows and
one book a tenth, so every job reduces ratings on the mappers before it joins or compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_quotes
from ledgerloom.operators.pairs import owned_together
from ledgerloom.session import fresh_dir, read_input, stage

MIN_READERS = 3
HEAVY_RATINGS = 10


def books_rated_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """All pairs of books that three or more readers have rated from 1 to 10, and how alike their readers are."""
    rated = read_input(spark, input_dir, "ratings").where(F.col("rating").between(1, 10))
    pairs = owned_together(rated.select("user_id", strip_quotes("isbn").alias("isbn")), "user_id", "isbn", MIN_READERS)
    either = F.col("n_a") + F.col("n_b") - F.col("n_both")
    return pairs.select(F.col("item_a").alias("isbn_a"), F.col("item_b").alias("isbn_b"), F.col("n_both").alias("n_readers"),
                        (F.col("n_both") / either).alias("similarity"))


BOOKS_RATED_TOGETHER_SQL = """
WITH read AS (
  SELECT DISTINCT user_id, replace(isbn, '"', '') AS isbn FROM ratings WHERE rating BETWEEN 1 AND 10
), books AS (SELECT isbn, count(*) AS n FROM read GROUP BY isbn
), pairs AS (
  SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(*) AS n_readers
  FROM read a JOIN read b ON a.user_id = b.user_id AND a.isbn < b.isbn GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT isbn_a, isbn_b, n_readers, n_readers / (a.n + b.n - n_readers) AS similarity
FROM pairs JOIN books a ON a.isbn = isbn_a JOIN books b ON b.isbn = isbn_b
"""


def ratings_by_reader_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readers by activity (implicit only, light, heavy), with the number and mean of their ratings."""
    explicit = F.col("rating").between(1, 10)
    readers = read_input(spark, input_dir, "ratings").where(F.col("rating").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(explicit).alias("n_explicit"), F.sum("rating").alias("total"),
        F.coalesce(F.sum(F.when(explicit, F.col("rating"))), F.lit(0)).alias("total_explicit"))
    segment = (F.when(F.col("n_explicit") == 0, "implicit_only").when(F.col("n_explicit") < HEAVY_RATINGS, "light").otherwise("heavy"))
    groups = readers.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("n_readers"), F.sum("n").alias("n_ratings"), F.sum("n_explicit").alias("n_explicit"),
        F.sum("total").alias("total"), F.sum("total_explicit").alias("total_explicit"))
    return groups.select(
        "segment", "n_readers", "n_ratings", "n_explicit", (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
        F.when(F.col("n_explicit") > 0, F.col("total_explicit") / F.col("n_explicit")).alias("mean_explicit"))


RATINGS_BY_READER_SEGMENT_SQL = """
WITH readers AS (
  SELECT user_id, count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS e FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
)
SELECT CASE WHEN e = 0 THEN 'implicit_only' WHEN e < 10 THEN 'light' ELSE 'heavy' END AS segment,
       count(DISTINCT user_id) AS n_readers, count(*) AS n_ratings, count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_explicit,
       avg(rating) AS mean_rating, avg(rating) FILTER (WHERE rating BETWEEN 1 AND 10) AS mean_explicit
FROM ratings JOIN readers USING (user_id) WHERE rating IS NOT NULL GROUP BY 1
"""


def reader_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each month's new readers, the share that still rates books in every later month.

    Ratings shrink to one row per reader and month at once; what follows has a row per cohort and month.
    """
    out = fresh_dir(spark, "reader_retention")
    month = (F.year("rated_at") * 12 + F.month("rated_at") - 1).alias("month")
    active = stage(read_input(spark, input_dir, "ratings").select("user_id", month).distinct(), f"{out}/active")
    cohorts = stage(active.groupBy("user_id").agg(F.min("month").alias("cohort")), f"{out}/cohorts")
    counts = stage(active.join(cohorts, "user_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active")), f"{out}/counts")
    last = counts.agg(F.max("month").alias("last"))
    grid = (counts.where("month = cohort").select("cohort", F.col("n_active").alias("n_readers"))
            .join(F.broadcast(last))  # a single row
            .select("cohort", "n_readers", F.explode(F.sequence("cohort", "last")).alias("month")))
    n_active = F.coalesce("n_active", F.lit(0).cast("long"))
    return grid.join(counts, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "n_readers", n_active.alias("n_active"),
        (n_active / F.col("n_readers")).alias("retention"))


READER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ratings
), cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id
), sizes AS (SELECT cohort, count(*) AS n_readers FROM cohorts GROUP BY cohort
), grid AS (
  SELECT cohort, n_readers, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes
), counts AS (SELECT cohort, month, count(*) AS n FROM active JOIN cohorts USING (user_id) GROUP BY ALL)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, n_readers,
       coalesce(n, 0) AS n_active, coalesce(n, 0) / n_readers AS retention
FROM grid LEFT JOIN counts USING (cohort, month)
"""
