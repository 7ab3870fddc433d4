"""Person record jobs.

Input: ``people`` (``person_id`` plus text fields as read from delimited files).
``age`` and ``score`` are raw text: mostly integers, also empty, words,
negatives, fractions, ``NaN``, padded with spaces or NULL; ``gender`` comes in
many spellings; ``nick_name`` often starts with a space.  Numbers are
recognised by shape (``ledgerloom.functions.numbers``), never by a lenient cast.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.numbers import integer_value
from ledgerloom.operators.aggregates import count_rows, profile_bands
from ledgerloom.operators.ranking import best_per_group, sort_by_key, take_rows
from ledgerloom.operators.rows import (
    apply_function,
    band,
    concat_fields,
    filter_numeric,
    parity_route,
)
from ledgerloom.session import fresh_dir, read_input
from ledgerloom.sources.sinks import read_delimited_folder, write_delimited, write_partitioned

# Age bands by inclusive upper bound.
AGE_BANDS = ((20, "le20"), (50, "le50"))
AGE_ABOVE = "gt50"
# Gender spellings accepted (compared ignoring case and surrounding spaces).
GENDERS = {"m": "M", "male": "M", "f": "F", "female": "F"}

PROJECTED_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
])
WINNER_SCHEMA = T.StructType([
    T.StructField("gender", T.StringType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("age", T.StringType()),
    T.StructField("band", T.StringType()),
])
ROUTED_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("score", T.StringType()),
    T.StructField("route", T.StringType()),
])


def _people(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "people")


def age_band(col: str = "age"):
    """'le20', 'le50', 'gt50' for whole-number ages; NULL for anything else."""
    return band(integer_value(col), AGE_BANDS, AGE_ABOVE)


def normalised_gender(col: str = "gender"):
    key = F.lower(F.trim(F.col(col)))
    expr = None
    for spelling, canon in GENDERS.items():
        expr = (F.when if expr is None else expr.when)(key == spelling, F.lit(canon))
    return expr


def people_project_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep id, name and city; store them as headerless TSV without trimming; read back."""
    out = fresh_dir(spark, "people_project_store")
    write_delimited(_people(spark, input_dir).select("person_id", "name", "city"), out, sep="\t")
    return read_delimited_folder(spark, out, PROJECTED_SCHEMA, sep="\t")


PEOPLE_PROJECT_STORE_SQL = "SELECT person_id, name, city FROM people"


def people_concat_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """One label per person: non-NULL name, degree and company joined by ', '."""
    people = _people(spark, input_dir)
    return concat_fields(people, ["name", "degree", "company"], "label", sep=", ").select(
        "person_id", "label"
    )


PEOPLE_CONCAT_FIELDS_SQL = "SELECT person_id, concat_ws(', ', name, degree, company) AS label FROM people"


def people_registered_function(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upper-case every name with a user function registered as ``to_upper``.

    The function is defined here so it travels to the Python workers by value,
    without the package having to be installed on the executors.
    """

    def to_upper(s: pd.Series) -> pd.Series:
        # Full Unicode upper case ('ß' -> 'SS'); NULL stays NULL.
        return s.str.upper()

    people = _people(spark, input_dir)
    upper = apply_function(people, "to_upper", to_upper, T.StringType(), ["name"], "name_upper")
    return upper.select("person_id", "name_upper")


def numeric_people_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Person rows whose age and score are both numbers, all columns unchanged."""
    return filter_numeric(_people(spark, input_dir), ["age", "score"])


NUMERIC_PEOPLE_ROWS_SQL = r"""
SELECT * FROM people
WHERE regexp_full_match(trim(age, ' '), '-?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(trim(score, ' '), '-?[0-9]+(\.[0-9]+)?')
"""


def score_parity_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Route every person to 'even', 'odd' or 'other' by score.

    One partitioned write fills a folder for each route (``route=even|odd|other``);
    the rows are read back from these folders.
    """
    routed = _people(spark, input_dir).select("person_id", "score", parity_route("score").alias("route"))
    out = fresh_dir(spark, "score_parity_split")
    write_partitioned(routed, out, ["route"])
    return spark.read.schema(ROUTED_SCHEMA).parquet(out)


SCORE_PARITY_SPLIT_SQL = """
SELECT person_id, score,
       CASE WHEN coalesce(regexp_full_match(trim(score, ' '), '-?[0-9]+'), false)
            THEN CASE WHEN CAST(right(trim(score, ' '), 1) AS INTEGER) % 2 = 0 THEN 'even' ELSE 'odd' END
            ELSE 'other' END AS route
FROM people
"""


def people_age_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every person with an age band: up to 20, 21 to 50, above 50 (NULL if age is not whole)."""
    return _people(spark, input_dir).select("person_id", "age", age_band("age").alias("band"))


_AGE_BAND_SQL = """
CASE WHEN coalesce(regexp_full_match(trim(age, ' '), '-?[0-9]+'), false) THEN
  CASE WHEN TRY_CAST(trim(age, ' ') AS HUGEINT) <= 20 THEN 'le20'
       WHEN TRY_CAST(trim(age, ' ') AS HUGEINT) <= 50 THEN 'le50' ELSE 'gt50' END
END"""

PEOPLE_AGE_BANDS_SQL = f"SELECT person_id, age, {_AGE_BAND_SQL} AS band FROM people"


def top_scorer_per_band_gender(spark: SparkSession, input_dir: str) -> DataFrame:
    """The highest scorer per age band and gender (ties to the smallest id).

    The winners are written partitioned into one folder per band and read back.
    """
    people = _people(spark, input_dir).select(
        age_band("age").alias("band"),
        normalised_gender("gender").alias("gender"),
        integer_value("score").alias("score"),
        "person_id", "name", "age",
    )
    eligible = people.where(
        F.col("band").isNotNull() & F.col("gender").isNotNull() & F.col("score").isNotNull()
    )
    winners = best_per_group(
        eligible, ["band", "gender"], [("score", "desc"), ("person_id", "asc")], ["name", "age"]
    )
    out = fresh_dir(spark, "top_scorer_per_band_gender")
    winners = winners.withColumn("score", F.col("score").try_cast("int"))
    write_partitioned(winners.select("band", "gender", "person_id", "name", "score", "age"), out, ["band"])
    back = spark.read.schema(WINNER_SCHEMA).parquet(out)
    return back.select("band", "gender", "person_id", "name", "score", "age")


TOP_SCORER_PER_BAND_GENDER_SQL = f"""
WITH p AS (
  SELECT {_AGE_BAND_SQL} AS band,
         CASE lower(trim(gender, ' ')) WHEN 'm' THEN 'M' WHEN 'male' THEN 'M'
              WHEN 'f' THEN 'F' WHEN 'female' THEN 'F' END AS gender,
         CASE WHEN coalesce(regexp_full_match(trim(score, ' '), '-?[0-9]+'), false)
              THEN TRY_CAST(trim(score, ' ') AS HUGEINT) END AS score,
         person_id, name, age
  FROM people
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY band, gender ORDER BY score DESC, person_id ASC) AS rn
  FROM p WHERE band IS NOT NULL AND gender IS NOT NULL AND score IS NOT NULL
)
SELECT band, gender, person_id, name, TRY_CAST(score AS INTEGER) AS score, age FROM ranked WHERE rn = 1
"""


def score_band_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole-number scores counted at most 10, at least 50 and in between (one row)."""
    scores = _people(spark, input_dir).select(integer_value("score").alias("v")).where("v IS NOT NULL")
    return profile_bands(scores, "v", low=10, high=50)


SCORE_BAND_PROFILE_SQL = """
WITH s AS (
  SELECT TRY_CAST(trim(score, ' ') AS HUGEINT) AS v FROM people
  WHERE coalesce(regexp_full_match(trim(score, ' '), '-?[0-9]+'), false)
)
SELECT count(*) FILTER (WHERE v <= 10) AS n_low, count(*) FILTER (WHERE v >= 50) AS n_high,
       count(*) FILTER (WHERE v > 10 AND v < 50) AS n_between
FROM s
"""


def people_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of person records (0 for an empty table)."""
    return count_rows(_people(spark, input_dir), "n_people")


PEOPLE_COUNT_SQL = "SELECT count(*) AS n_people FROM people"


def first_people(spark: SparkSession, input_dir: str) -> DataFrame:
    """The six people with the smallest ids, in id order."""
    people = _people(spark, input_dir).select("person_id", "name", "city")
    return take_rows(people, 6, order_by=["person_id"])


FIRST_PEOPLE_SQL = "SELECT person_id, name, city FROM people ORDER BY person_id LIMIT 6"


def people_per_city_sorted(spark: SparkSession, input_dir: str) -> DataFrame:
    """People per city text, in byte order of the city."""
    counts = _people(spark, input_dir).groupBy("city").agg(F.count(F.lit(1)).alias("n_people"))
    return sort_by_key(counts, ["city"])


PEOPLE_PER_CITY_SORTED_SQL = "SELECT city, count(*) AS n_people FROM people GROUP BY city ORDER BY city"


def people_parity_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the even, odd and other score sets as three folders in one pass; count what each holds."""
    return score_parity_split(spark, input_dir).groupBy("route").agg(F.count(F.lit(1)).alias("n_people"))


PEOPLE_PARITY_SETS_SQL = """
SELECT CASE WHEN coalesce(regexp_full_match(trim(score, ' '), '-?[0-9]+'), false)
            THEN CASE WHEN CAST(right(trim(score, ' '), 1) AS INTEGER) % 2 = 0 THEN 'even' ELSE 'odd' END
            ELSE 'other' END AS route,
       count(*) AS n_people
FROM people GROUP BY 1
"""
