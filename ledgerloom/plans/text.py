"""Plain text file jobs: line counts, word counts, long lines, frequent words.

Input: ``text_lines`` (``file_name, line_no, value``), one row per raw line.
Words are the non-empty pieces between runs of space, tab, line feed, carriage
return and form feed; case, punctuation and non-Latin letters are kept.  Word
frequencies are heavily skewed (a few words make up a large share), which the
partial aggregation of ``word_count`` absorbs on the mappers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.text import strip_trailing_cr, words
from ledgerloom.operators.aggregates import count_rows, word_count as count_words, word_index
from ledgerloom.operators.ranking import in_input_order, top_n
from ledgerloom.operators.rows import filter_by_length
from ledgerloom.operators.sketches import heavy_hitters
from ledgerloom.session import fresh_dir, read_input
from ledgerloom.sources.files import read_text_files
from ledgerloom.sources.sinks import read_delimited_folder, write_delimited, write_text_files

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
LINE_COUNT_SCHEMA = T.StructType([T.StructField("n_lines", T.LongType())])


def _lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "text_lines")


def line_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of lines (blank ones included), written as a headerless text folder."""
    counted = count_rows(_lines(spark, input_dir), "n_lines")
    out = fresh_dir(spark, "line_count")
    write_delimited(counted, out, sep="\t")
    return read_delimited_folder(spark, out, LINE_COUNT_SCHEMA, sep="\t")


LINE_COUNT_SQL = "SELECT count(*) AS n_lines FROM text_lines"


def word_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Occurrences of each word, written as a headerless tab-separated folder."""
    counts = count_words(_lines(spark, input_dir), "value", "word", "n")
    out = fresh_dir(spark, "word_count")
    write_delimited(counts, out, sep="\t")
    return read_delimited_folder(spark, out, WORD_COUNT_SCHEMA, sep="\t")


_WORDS_SQL = r"""
WITH words AS (
  SELECT w AS word FROM (
    SELECT unnest(string_split_regex(value, '[ \t\n\r\f]+')) AS w FROM text_lines
  ) WHERE w <> ''
)"""

WORD_COUNT_SQL = _WORDS_SQL + "\nSELECT word, count(*) AS n FROM words GROUP BY word"


def long_lines_in_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines longer than 15 bytes (without a trailing CR), in file and line order."""
    lines = _lines(spark, input_dir).withColumn("value", strip_trailing_cr("value"))
    return in_input_order(filter_by_length(lines, "value", longer_than=15))


LONG_LINES_IN_ORDER_SQL = r"""
SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value FROM text_lines
WHERE strlen(regexp_replace(value, '\r$', '')) > 15
ORDER BY file_name, line_no
"""


def top_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty most frequent words with their rank; ties by word."""
    counts = count_words(_lines(spark, input_dir), "value", "word", "n")
    return top_n(counts, 20, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n")


TOP_WORDS_SQL = _WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM words GROUP BY word)
ORDER BY n DESC, word ASC LIMIT 20
"""


def approx_frequent_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words making up more than 0.1% of all words, with their counts."""
    w = _lines(spark, input_dir).select(F.explode(words("value")).alias("word"))
    return heavy_hitters(w, "word", 0.001, "approx_n")


def approx_distinct_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact number of words and an HLL estimate of distinct words, in one aggregation."""
    w = _lines(spark, input_dir).select(F.explode(words("value")).alias("word"))
    return w.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", 14)).cast("long").alias("approx_distinct"),
    )


def text_files_word_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which text files hold each word, and how often; made from the files, which are written first."""
    out = fresh_dir(spark, "text_files_word_index")
    write_text_files(_lines(spark, input_dir), f"{out}/text")
    return word_index(read_text_files(spark, f"{out}/text"), out)


TEXT_FILES_WORD_INDEX_SQL = r"""
WITH words AS (
  SELECT file_name, unnest(string_split_regex(value, '[ \t\n\r\f]+')) AS word FROM text_lines
)
SELECT word, file_name, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files
FROM words WHERE word <> '' GROUP BY word, file_name
"""
